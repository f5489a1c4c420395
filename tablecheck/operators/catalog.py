"""Choosing and validating the rules that run.

The catalog, groups and applications are configuration: a few rows per rule.
They are read with Spark and normalised there; only the (small) resolved rule
list reaches the driver, where each rule is analysed against the schemas of
its tables before any source row is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from ..functions import checks
from ..rules import (
    Rule,
    RuleError,
    parse_columns,
    parse_length,
    parse_pattern,
    parse_type,
    parse_value_list,
    rule_from_row,
)
from ..sources import config
from ..sources.tables import TableResolver, UnknownTable


class ConfigError(LookupError):
    """Configuration that stops a run: unknown application, missing group, empty table."""


def _trimmed_yes(c) -> F.Column:
    return F.coalesce(F.trim(c) == F.lit("Y"), F.lit(False))


def active_rules(apps: DataFrame, groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules whose own, group and application flags are all ``Y`` after trimming.

    Columns: ``dq_check_id``, ``dq_group_id`` and the group's ``dq_app_id``.
    """
    rules = config.rule_catalog(catalog).where(_trimmed_yes(F.col("active_flag")))
    grp = config.group_table(groups).where(_trimmed_yes(F.col("active_flag"))).select(
        F.col("dq_grp_id").alias("dq_group_id"), F.col("dq_app_id").alias("grp_app_id")
    )
    app = config.app_table(apps).where(_trimmed_yes(F.col("active_flag"))).select(F.col("dq_app_id").alias("grp_app_id"))
    return (
        rules.join(grp, "dq_group_id")
        .join(app, "grp_app_id")
        .select("dq_check_id", "dq_group_id", F.col("grp_app_id").alias("dq_app_id"))
    )


VALIDATION_SCHEMA = StructType(
    [
        StructField("dq_check_id", IntegerType()),
        StructField("valid", BooleanType()),
        StructField("reason", StringType()),
    ]
)


def _has_column(df: DataFrame, name: str) -> bool:
    """Whether ``name`` resolves in ``df``; names compare case-insensitively, as in Spark."""
    if not name:
        return False
    if "." not in name and "`" not in name:
        return name.lower() in {c.lower() for c in df.columns}
    try:
        df.select(F.col(name)).schema
        return True
    except (AnalysisException, ParseException):
        return False


def _is_predicate(df: DataFrame, text: str) -> bool:
    """Whether ``text`` is a boolean over single rows of ``df``; aggregates and windows aren't."""
    try:
        dtype = df.where(F.expr(text)).select(F.expr(text).alias("_p")).schema.fields[0].dataType
    except (AnalysisException, ParseException):
        return False
    return isinstance(dtype, BooleanType)


def _one_row(df: DataFrame) -> DataFrame:
    """A row that Spark evaluates while planning, without a job."""
    return df.sparkSession.sql("SELECT * FROM VALUES ('') AS one(text)")


def _is_pattern(df: DataFrame, pattern: str) -> bool:
    try:
        _one_row(df).select(F.col("text").rlike(pattern)).first()
    except PySparkException:
        return False
    return True


def _list_fits(df: DataFrame, name: str, literals: Sequence[str]) -> bool:
    """Whether every value of the column can be compared with every literal.

    Text compares with quoted literals only: as a number, other text would stop
    the whole run.
    """
    dtype = df.select(checks.column(name)).schema.fields[0].dataType
    if isinstance(dtype, StringType):
        return all(t.startswith("'") for t in literals)
    try:
        return all(_one_row(df).select(*[F.expr(t).try_cast(dtype).isNotNull() for t in literals]).first())
    except AnalysisException:
        return False


def rule_problem(row: Mapping[str, object], groups: Mapping[int, Mapping[str, object]], tables: TableResolver) -> str | None:
    """First reason a catalog row cannot run, or None when it is valid.

    Reasons in order: unknown_group, unknown_column, bad_length, bad_list,
    bad_type, bad_format, bad_reference, bad_predicate.  (Version conflicts are
    found before a row reaches here.)  A duplicate check on the row key needs
    one, else the column is unknown.
    """
    group = groups.get(row.get("dq_group_id"))
    if group is None:
        return "unknown_group"
    try:
        source = tables(group.get("schema_name"), group.get("table_nm"))
    except UnknownTable:
        return "unknown_column"
    dup = config_text(row.get("dup_chk"))
    dup_cols = () if dup is None or dup.upper() in ("Y", "N") else parse_columns(dup)
    needed = [config_text(row.get("src_col")) or "", *parse_columns(row.get("rowkey")), *dup_cols]
    if any(not _has_column(source, c) for c in needed):
        return "unknown_column"
    if dup is not None and dup.upper() != "N" and not (dup_cols or parse_columns(row.get("rowkey"))):
        return "unknown_column"
    try:
        if config_text(row.get("len_chk")) is not None:
            parse_length(row["len_chk"])
    except RuleError:
        return "bad_length"
    try:
        if config_text(row.get("lov_chk")) is not None:
            if not _list_fits(source, config_text(row["src_col"]), parse_value_list(row["lov_chk"])):
                return "bad_list"
    except RuleError:
        return "bad_list"
    try:
        if config_text(row.get("data_type_chk")) is not None:
            parse_type(row["data_type_chk"])
    except RuleError:
        return "bad_type"
    if config_text(row.get("format_chk")) is not None and not _is_pattern(source, parse_pattern(row["format_chk"])):
        return "bad_format"
    lookup = None
    if config_text(row.get("ref_chk_col")) is not None:
        try:
            lookup = tables(config_text(row.get("ref_chk_schema")), config_text(row.get("ref_chk_tbl")) or "")
        except UnknownTable:
            return "bad_reference"
        if not _has_column(lookup, config_text(row.get("ref_chk_col"))):
            return "bad_reference"
    for text, table in ((row.get("filter"), source), (row.get("custom_chk"), source), (row.get("ref_chk_filter"), lookup)):
        text = config_text(text)
        if text is None:
            continue
        if table is None or not _is_predicate(table, text):
            return "bad_predicate"
    if lookup is None and config_text(row.get("ref_chk_filter")) is not None:
        return "bad_predicate"
    return None


def config_text(value) -> str | None:
    if value is None:
        return None
    text = str(value).strip()
    return text or None


def validate_rules(spark: SparkSession, catalog: DataFrame, groups: DataFrame, tables: TableResolver) -> DataFrame:
    """One row per rule id: ``dq_check_id``, ``valid`` and the first ``reason``.

    The catalog is a few rows per rule, so the resolved rows are brought to the
    driver and each is analysed against its tables' schemas; no data is read.
    """
    resolved = [r.asDict() for r in config.rule_catalog(catalog).collect()]
    conflicts = [r["dq_check_id"] for r in config.rule_conflicts(catalog).collect()]
    group_rows = {r["dq_grp_id"]: r.asDict() for r in config.group_table(groups).collect()}
    out = [(cid, False, "conflict") for cid in conflicts]
    for row in resolved:
        reason = rule_problem(row, group_rows, tables)
        out.append((row["dq_check_id"], reason is None, reason))
    return spark.createDataFrame(out, VALIDATION_SCHEMA)


@dataclass
class ConfigSnapshot:
    """Normalised, version-resolved configuration rows held on the driver.

    Configuration is a few rows per rule, so a job takes one snapshot and
    reuses it for every step instead of re-reading the tables.
    """

    apps: dict[int, dict]
    groups: dict[int, dict]
    rules: list[dict]

    @classmethod
    def take(cls, apps: DataFrame, groups: DataFrame, catalog: DataFrame) -> "ConfigSnapshot":
        """Normalise the three tables and bring them to the driver in one Spark job."""
        parts = {
            "app": (config.app_table(apps), config.APPS),
            "group": (config.group_table(groups), config.GROUPS),
            "rule": (config.rule_catalog(catalog), config.RULES),
        }
        union = None
        for kind, (df, _) in parts.items():
            tagged = df.withColumn("_kind", F.lit(kind))
            union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)
        rows: dict[str, list[dict]] = {kind: [] for kind in parts}
        for r in union.collect():
            d = r.asDict()
            kind = d.pop("_kind")
            names = [n for n, _ in parts[kind][1].fields]
            rows[kind].append({n: d.get(n) for n in names})
        return cls(
            apps={r["dq_app_id"]: r for r in rows["app"]},
            groups={r["dq_grp_id"]: r for r in rows["group"]},
            rules=rows["rule"],
        )

    def application_id(self, app_name: str) -> int:
        """The single application id whose trimmed name is ``app_name``."""
        ids = sorted({k for k, v in self.apps.items() if (v["dq_app_name"] or "") == app_name.strip()})
        if len(ids) != 1:
            raise ConfigError(
                f"application {app_name!r} matches {len(ids)} application ids" if ids else f"unknown application {app_name!r}"
            )
        return ids[0]


def resolve_application(apps: DataFrame, app_name: str) -> int:
    """The single application id whose trimmed name is ``app_name``."""
    ids = [
        r["dq_app_id"]
        for r in config.app_table(apps).where(F.col("dq_app_name") == F.lit(app_name.strip())).select("dq_app_id").distinct().collect()
    ]
    if len(ids) != 1:
        raise ConfigError(
            f"application {app_name!r} matches {len(ids)} application ids" if ids else f"unknown application {app_name!r}"
        )
    return int(ids[0])


def resolve_rules(apps: DataFrame, groups: DataFrame, catalog: DataFrame, app_name: str, table: str) -> DataFrame:
    """Rules of ``app_name``'s groups on ``table`` whose schema and table match the group.

    Raises ``ConfigError`` for an unknown application or when it has no group
    on the table.
    """
    app_id = resolve_application(apps, app_name)
    grp = config.group_table(groups).where(
        (F.col("dq_app_id") == F.lit(app_id)) & (F.col("table_nm") == F.lit(table.strip()))
    )
    if grp.limit(1).count() == 0:
        raise ConfigError(f"application {app_name!r} has no group on table {table!r}")
    rules = config.rule_catalog(catalog)
    return rules.join(
        grp.select(
            F.col("dq_grp_id").alias("dq_group_id"),
            F.col("schema_name").alias("src_schema"),
            F.col("table_nm").alias("src_tbl"),
        ),
        ["dq_group_id", "src_schema", "src_tbl"],
    ).select("dq_check_id", "dq_check_nm", "dq_group_id", "src_schema", "src_tbl", "src_col", "active_flag")


@dataclass
class Group:
    """One active group: its source table, filter and runnable rules."""

    group_id: int
    app_id: int
    schema: str
    table: str
    filter: str | None
    rules: tuple[Rule, ...]
    invalid: dict[int, str]


def runnable_groups(
    spark: SparkSession,
    apps: DataFrame,
    groups: DataFrame,
    catalog: DataFrame,
    tables: TableResolver,
    app_id: int | None = None,
    table: str | None = None,
    group_ids: tuple[int, ...] | None = None,
    snapshot: ConfigSnapshot | None = None,
) -> list[Group]:
    """Active groups (optionally of one application or table) with their valid, active rules."""
    snap = snapshot or ConfigSnapshot.take(apps, groups, catalog)
    app_rows, group_rows, resolved = snap.apps, snap.groups, snap.rules

    def yes(flag) -> bool:
        return flag is not None and str(flag).strip() == "Y"

    app_ok = {k for k, v in app_rows.items() if yes(v["active_flag"])}
    live_groups = [g for g in group_rows.values() if yes(g["active_flag"]) and g["dq_app_id"] in app_ok]
    active = {r["dq_check_id"] for r in resolved if yes(r["active_flag"]) and r["dq_group_id"] in {g["dq_grp_id"] for g in live_groups}}
    out = []
    for g in sorted(live_groups, key=lambda r: r["dq_grp_id"]):
        if app_id is not None and g["dq_app_id"] != app_id:
            continue
        if table is not None and g["table_nm"] != table:
            continue
        if group_ids is not None and g["dq_grp_id"] not in group_ids:
            continue
        rules, invalid = [], {}
        for row in sorted(resolved, key=lambda r: r["dq_check_id"]):
            if row["dq_group_id"] != g["dq_grp_id"] or row["dq_check_id"] not in active:
                continue
            reason = rule_problem(row, group_rows, tables)
            if reason is None:
                try:
                    rules.append(replace(rule_from_row(row), app_id=g["dq_app_id"]))
                except RuleError as exc:
                    invalid[row["dq_check_id"]] = exc.reason
            else:
                invalid[row["dq_check_id"]] = reason
        out.append(
            Group(
                group_id=g["dq_grp_id"],
                app_id=g["dq_app_id"],
                schema=g["schema_name"],
                table=g["table_nm"],
                filter=g["filter"],
                rules=tuple(rules),
                invalid=invalid,
            )
        )
    return out


def group_by_id(groups: list[Group], group_id: int) -> Group:
    for g in groups:
        if g.group_id == group_id:
            return g
    raise ConfigError(f"group {group_id} is not active or does not exist")
