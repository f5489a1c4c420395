"""Configuration tables: applications, groups and the rule catalog.

Configuration arrives two ways: as the stored tables, or as delimited text
files (``~`` between fields, no quoting) exported from a spreadsheet or written
by hand.  Both pass through the same typed normalisation:

* every field is trimmed and a blank field becomes NULL;
* ids and integers must be whole numbers, dates ``yyyy-MM-dd`` or ``M/d/yyyy``;
* equal rows count once, and among differing rows of one id the latest
  ``last_updt_dt`` wins; differing rows tied at the latest date reject the id.

Everything here is DataFrame code, so a large catalog or a folder of many rule
files is parsed by the executors, not the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

# Field kinds: s text, i integer, f decimal number, d date.
APP_FIELDS = (
    ("dq_app_name", "s"),
    ("dq_app_id", "i"),
    ("active_flag", "s"),
    ("last_updt_dt", "d"),
)
GROUP_FIELDS = (
    ("dq_grp_name", "s"),
    ("dq_grp_id", "i"),
    ("dq_app_id", "i"),
    ("schema_name", "s"),
    ("table_nm", "s"),
    ("filter", "s"),
    ("active_flag", "s"),
    ("last_updt_dt", "d"),
)
RULE_FIELDS = (
    ("dq_check_id", "i"),
    ("dq_check_nm", "s"),
    ("dq_group_id", "i"),
    ("dq_app_id", "i"),
    ("src_schema", "s"),
    ("src_tbl", "s"),
    ("src_col", "s"),
    ("rowkey", "s"),
    ("filter", "s"),
    ("dq_threshold_per", "f"),
    ("null_chk", "s"),
    ("dup_chk", "s"),
    ("len_chk", "s"),
    ("lov_chk", "s"),
    ("data_type_chk", "s"),
    ("format_chk", "s"),
    ("ref_chk_schema", "s"),
    ("ref_chk_tbl", "s"),
    ("ref_chk_col", "s"),
    ("ref_chk_filter", "s"),
    ("custom_chk", "s"),
    ("error_rec_limit", "i"),
    ("active_flag", "s"),
    ("last_updt_dt", "d"),
)


@dataclass(frozen=True)
class ConfigKind:
    """One kind of config file: its name prefix, header marker, fields and id."""

    prefix: str
    header: str
    fields: tuple[tuple[str, str], ...]
    id_field: str


APPS = ConfigKind("dq_app_config", "dq_app_name", APP_FIELDS, "dq_app_id")
GROUPS = ConfigKind("dq_group_config", "dq_grp_name", GROUP_FIELDS, "dq_grp_id")
RULES = ConfigKind("dq_chk_master", "dq_check_id", RULE_FIELDS, "dq_check_id")
KINDS = (APPS, GROUPS, RULES)

_SPARK_TYPES = {"s": "string", "i": "int", "f": "double", "d": "date"}
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def blank_to_null(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def parse_date(text: Column) -> Column:
    """A date written ``yyyy-MM-dd`` or ``M/d/yyyy``; anything else is NULL."""
    t = F.trim(text)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def _convert(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for one trimmed text field that may be NULL."""
    if kind == "s":
        return text, F.lit(True)
    if kind == "i":
        value = F.when(text.rlike(_INT), text.try_cast("int"))
    elif kind == "f":
        value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    else:
        value = parse_date(text)
    ok = text.isNull() | value.isNotNull()
    return value.cast(_SPARK_TYPES[kind]), ok


def _typed(texts: dict[str, Column], kind: ConfigKind, numbers: Collection[str] = ()) -> tuple[list[Column], Column]:
    """Typed values of a row and whether all convert; ``numbers`` come from number columns, in any notation."""
    values, oks = [], []
    for name, k in kind.fields:
        value, ok = (texts[name].cast("double"), F.lit(True)) if k == "f" and name in numbers else _convert(texts[name], k)
        values.append(value.alias(name))
        oks.append(ok)
    ok = F.lit(True)
    for o in oks:
        ok = ok & o
    return values, ok & texts[kind.id_field].isNotNull()


def normalize_table(df: DataFrame, kind: ConfigKind) -> DataFrame:
    """Stored config rows, typed and trimmed, with equal rows counted once.

    The stored rule table spells the threshold ``dq_thrshold_per``; it is read
    under its corrected name.  Rows whose values do not convert are dropped.
    """
    renames = {"dq_thrshold_per": "dq_threshold_per"}
    texts, numbers = {}, set()
    present = {renames.get(c, c): c for c in df.columns}
    for name, _ in kind.fields:
        src = present.get(name)
        texts[name] = blank_to_null(F.col(src).cast("string")) if src else F.lit(None).cast("string")
        if src and isinstance(df.schema[src].dataType, FractionalType):
            numbers.add(name)
    values, ok = _typed(texts, kind, numbers)
    return df.select(*values, ok.alias("_ok")).where("_ok").drop("_ok").distinct()


def resolve_versions(rows: DataFrame, kind: ConfigKind) -> tuple[DataFrame, DataFrame]:
    """Split distinct typed rows into (accepted rows, conflicting ids).

    Per id the rows at the latest ``last_updt_dt`` are kept (NULL dates rank
    lowest); one such row is accepted, several differing ones are a conflict.
    Config tables are small, so the per-id window is cheap.
    """
    key = kind.id_field
    w = Window.partitionBy(key)
    ranked = (
        rows.withColumn("_latest", F.max("last_updt_dt").over(w))
        .where(F.col("last_updt_dt").eqNullSafe(F.col("_latest")))
        .withColumn("_n", F.count(F.lit(1)).over(w))
    )
    accepted = ranked.where("_n = 1").drop("_latest", "_n")
    conflicts = ranked.where("_n > 1").select(key, F.col("_latest").alias("last_updt_dt")).distinct()
    return accepted, conflicts


def rule_catalog(df: DataFrame) -> DataFrame:
    """The stored rule catalog, normalised and version-resolved."""
    accepted, _ = resolve_versions(normalize_table(df, RULES), RULES)
    return accepted


def rule_conflicts(df: DataFrame) -> DataFrame:
    """Rule ids of the stored catalog whose latest versions disagree."""
    _, conflicts = resolve_versions(normalize_table(df, RULES), RULES)
    return conflicts.select(RULES.id_field)


def app_table(df: DataFrame) -> DataFrame:
    accepted, _ = resolve_versions(normalize_table(df, APPS), APPS)
    return accepted


def group_table(df: DataFrame) -> DataFrame:
    """The stored groups; rows that differ in nothing but the group's name are one group."""
    rows = normalize_table(df, GROUPS)
    others = [c for c in rows.columns if c != "dq_grp_name"]
    named = rows.groupBy(*others).agg(F.min("dq_grp_name").alias("dq_grp_name")).select(*rows.columns)
    accepted, _ = resolve_versions(named, GROUPS)
    return accepted


# ---------------------------------------------------------------------------
# Delimited config files, one row per physical line.


def parse_lines(lines: DataFrame, kind: ConfigKind) -> DataFrame:
    """Classify every line of one kind of config file.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output adds ``status``
    (``skip``, ``reject`` or ``ok``), ``reason`` for rejects, and the typed
    fields of ``kind``.
    """
    n = len(kind.fields)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    parts = F.transform(F.split(text, "~", -1), lambda x: F.trim(x))
    df = lines.where(F.col("file_name").startswith(kind.prefix)).withColumn("_f", parts)
    size = F.size("_f")
    all_blank = F.forall("_f", lambda x: x == F.lit(""))
    header = F.col("_f")[0] == F.lit(kind.header)
    count_ok = (size == F.lit(n)) | ((size == F.lit(n + 1)) & (F.element_at("_f", n + 1) == F.lit("")))
    texts = {
        name: F.when(F.get(F.col("_f"), i) == F.lit(""), F.lit(None).cast("string")).otherwise(F.get(F.col("_f"), i))
        for i, (name, _) in enumerate(kind.fields)
    }
    values, ok = _typed(texts, kind)
    status = F.when(all_blank | header, F.lit("skip")).when(~count_ok | ~ok, F.lit("reject")).otherwise(F.lit("ok"))
    reason = F.when(status != F.lit("reject"), F.lit(None).cast("string")).when(~count_ok, F.lit("field_count")).otherwise(
        F.lit("bad_value")
    )
    return df.select("file_name", "line_no", "line", status.alias("status"), reason.alias("reason"), *values)


@dataclass
class LoadedConfig:
    """Outcome of loading one kind of config file."""

    rows: DataFrame
    rejects: DataFrame


def load_config(lines: DataFrame, kind: ConfigKind) -> LoadedConfig:
    """Load every file of ``kind`` among ``lines`` into typed, resolved rows."""
    parsed = parse_lines(lines, kind)
    names = [name for name, _ in kind.fields]
    good = parsed.where("status = 'ok'")
    accepted, conflicts = resolve_versions(good.select(*names).distinct(), kind)
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (kind.id_field, "last_updt_dt")]
    conflict_lines = good.alias("g").join(conflicts.alias("c"), same, "left_semi").select(
        "file_name", "line_no", "line", F.lit("conflict").alias("reason")
    )
    bad = parsed.where("status = 'reject'").select("file_name", "line_no", "line", "reason")
    return LoadedConfig(rows=accepted, rejects=bad.unionByName(conflict_lines))


def load_all_rejects(lines: DataFrame, kinds: Sequence[ConfigKind] = KINDS) -> DataFrame:
    out = None
    for kind in kinds:
        r = load_config(lines, kind).rejects
        out = r if out is None else out.unionByName(r)
    return out


def merge_rules(loaded: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert loaded rules into the normalised catalog by rule id.

    Loaded rules replace existing ones with the same id; other existing rules
    stay.  Existing ids whose versions conflict are dropped.
    """
    current = rule_catalog(existing)
    kept = current.join(loaded.select(RULES.id_field), RULES.id_field, "left_anti")
    return loaded.unionByName(kept)


def read_config_files(spark, paths: str | Sequence[str]) -> DataFrame:
    """Config files as lines: ``file_name``, ``line_no`` (1-based) and ``line``.

    Each file is read whole (config files are small) and split on LF, so a
    CRLF line keeps its ``\\r`` for the parser to remove.  Files of all three
    kinds may be mixed; the file name decides the kind.
    """
    files = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    named = files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    lines = named.select("file_name", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line"))
    # A final newline ends the last line rather than starting an empty one.
    last = F.max("_pos").over(Window.partitionBy("file_name"))
    return (
        lines.withColumn("_last", last)
        .where(~((F.col("_pos") == F.col("_last")) & (F.col("line") == F.lit(""))))
        .select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    )
