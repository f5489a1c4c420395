"""Evaluating every rule of a table together.

``evaluate`` turns a source ``DataFrame`` and a list of rules into a *flag
frame*: the source rows (never multiplied, never dropped) with one struct
column per rule holding its scope, row-key label, value as text, eight flags
and whether the row failed.  From it:

* ``summary_counts`` aggregates all rules in a single pass (one scan of the
  source however many rules there are);
* ``failing_detail`` emits one row per rule and failing source row, generating
  rows only for failures;
* ``row_flags`` gives one rule's flags on every row.

Shared work is planned once: one lookup join per distinct (column, lookup,
filter) and one duplicate aggregate per distinct (key, rule filter).  Lookups
are reduced to their distinct non-NULL keys first, so a lookup with repeated
keys never multiplies source rows.  Duplicate keys are counted with a grouped
aggregate (map-side combined, so a hot key costs one partial row per task) and
joined back NULL-safely; AQE splits a skewed join partition at run time.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ..functions import checks
from ..rules import COUNT_NAMES, FLAG_NAMES, Rule
from ..sources.tables import TableResolver
from ..sources.warehouse import settled

PREFIX = "__tc_"

# Lookups of more rows are hashed part by part, where Spark would sort both sides.
SORTED_LOOKUP_ROWS = 500_000


@dataclass(frozen=True)
class RunInfo:
    """Labels of one run: batch id and the run's clock as text."""

    batch_id: int
    run_dt: str
    run_time: str
    load_time: str
    clock: Callable[[], datetime] | None = None

    @classmethod
    def at(cls, when: datetime, batch_id: int | None = None, clock: Callable[[], datetime] | None = None) -> "RunInfo":
        """Labels for a run at ``when`` (UTC); the batch id defaults to its epoch seconds.

        ``clock`` is read again when something completes; without it the run
        ends at the time it started, which keeps repeated runs equal.
        """
        if when.tzinfo is None:
            when = when.replace(tzinfo=timezone.utc)
        when = when.astimezone(timezone.utc)
        return cls(
            batch_id=int(when.timestamp()) if batch_id is None else int(batch_id),
            run_dt=when.strftime("%Y%m%d"),
            run_time=when.strftime("%Y%m%d%H%M"),
            load_time=when.strftime("%Y%m%d%H%M%S"),
            clock=clock,
        )

    def now(self) -> "RunInfo":
        """The same run with the present time as its run time."""
        return self if self.clock is None else replace(self, run_time=self.at(self.clock()).run_time)


@dataclass
class FlagFrame:
    """Source rows plus lookup and duplicate hits, and each rule's expressions.

    ``exprs[i]`` maps ``in_scope``, ``failed``, ``rowkeyval``, ``src_value`` and
    the eight flag names to Column expressions over ``df``.  Outputs use them
    directly inside one aggregate or generator, so no wide intermediate
    projection is materialised.
    """

    df: DataFrame
    rules: tuple[Rule, ...]
    exprs: tuple[dict[str, Column], ...]
    source: DataFrame | None = None
    lookup: TableResolver | None = None
    with_duplicates: bool = True

    def rule_exprs(self, check_id: int) -> dict[str, Column]:
        for r, e in zip(self.rules, self.exprs):
            if r.check_id == check_id:
                return e
        raise KeyError(check_id)


# A rule's eight flags packed into one integer, two bits per flag in
# FLAG_NAMES order: 0 when the flag is NULL (check off or row out of scope),
# 1 when the row passed, 2 when it failed.
FAILED_BITS = sum(2 << (2 * i) for i in range(len(FLAG_NAMES)))


def _flag_mask(flags: Sequence[Column | None]) -> Column:
    mask = F.lit(0)
    for i, f in enumerate(flags):
        if f is None:
            continue
        mask = mask + F.coalesce((f + F.lit(1)) * F.lit(1 << (2 * i)), F.lit(0))  # names the flag once, so it is evaluated once
    return mask


def flag_from_mask(mask: Column, i: int) -> Column:
    """Flag ``i`` (in ``FLAG_NAMES`` order) unpacked from a rule's flag mask."""
    code = F.shiftright(mask, 2 * i).bitwiseAND(F.lit(3))
    return F.when(code == 2, F.lit(1)).when(code == 1, F.lit(0)).otherwise(F.lit(None).cast("int"))


def _and_all(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def _or_all(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, conds)


def _column_type(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    try:
        return df.select(F.col(name)).schema.fields[0].dataType
    except Exception:
        return None


def lookup_keys(
    lookup: DataFrame, column: str, predicate: str | None, alias: str
) -> DataFrame:
    """Distinct non-NULL values of a lookup column where ``predicate`` is true."""
    if predicate:
        lookup = lookup.where(F.expr(predicate))
    return lookup.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def join_reference_hit(
    df: DataFrame, column: str, keys: DataFrame, key: str, hit: str
) -> DataFrame:
    """Left join adding boolean ``hit`` (NULL when the value is missing from ``keys``).

    Values are compared in their own type when both sides agree, else as text,
    so a mismatched lookup cannot raise a cast error mid-job.
    """
    left_type = _column_type(df, column)
    right_type = keys.schema[key].dataType
    if left_type == right_type:
        cond = F.col(column) == F.col(key)
    else:
        cond = F.col(column).cast("string") == F.col(key).cast("string")
    return df.join(keys.withColumn(hit, F.lit(True)), cond, "left").drop(key)


def duplicate_key_counts(
    df: DataFrame, key: Sequence[str], aliases: Sequence[str] | None = None
) -> DataFrame:
    """Keys held by two or more rows, with their row counts as ``cnt``.

    NULL is a key value like any other; values are compared exactly.
    """
    aliases = list(aliases) if aliases is not None else list(key)
    return (
        df.groupBy(*[F.col(k).alias(a) for k, a in zip(key, aliases)])
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def join_duplicate_hit(
    df: DataFrame, base: DataFrame, key: Sequence[str], hit: str
) -> DataFrame:
    """Left join adding boolean ``hit`` for rows whose key repeats within ``base``."""
    aliases = [f"{hit}_k{j}" for j in range(len(key))]
    repeated = duplicate_key_counts(base, key, aliases).select(*aliases, F.lit(True).alias(hit))
    cond = _and_all([F.col(k).eqNullSafe(F.col(a)) for k, a in zip(key, aliases)])
    return df.join(repeated, cond, "left").drop(*aliases)


def evaluate(
    source: DataFrame,
    rules: Sequence[Rule],
    lookup: TableResolver | None = None,
    keep: Sequence[str] = (),
    with_duplicates: bool = True,
) -> FlagFrame:
    """Flag frame of ``rules`` over ``source`` (already limited by any group filter).

    With ``with_duplicates=False`` duplicate checks are left out of the row
    flags (their flag is NULL and does not count towards ``failed``); the
    summary uses this to count duplicates with grouped aggregates instead of
    joining repeated keys back to every row.
    """
    rules = tuple(rules)
    df = source
    ref_hits: dict[tuple, str] = {}
    dup_hits: dict[tuple, str] = {}
    for r in rules:
        if r.reference is not None:
            ref_hits.setdefault((r.column, r.reference), f"{PREFIX}ref{len(ref_hits)}")
        if r.duplicate_key is not None and with_duplicates:
            dup_hits.setdefault((r.duplicate_key, r.filter), f"{PREFIX}dup{len(dup_hits)}")
    for (column, ref), hit in ref_hits.items():
        if lookup is None:
            raise ValueError("a reference check needs a table resolver")
        table = lookup(ref.schema, ref.table)
        keys = lookup_keys(table, ref.column, ref.filter, hit + "_key")
        if table.count() > SORTED_LOOKUP_ROWS:
            keys = keys.hint("shuffle_hash")
        df = join_reference_hit(df, column, keys, hit + "_key", hit)
    for (key, scope), hit in dup_hits.items():
        base = source if scope is None else source.where(F.expr(scope))
        df = join_duplicate_hit(df, base, key, hit)

    # Column objects are shared across rules: building each one is a round
    # trip to the JVM, and rules often share columns, keys and scopes.
    off = checks.OFF()
    true = F.lit(True)
    false = F.lit(False)
    cols: dict[str, Column] = {}
    texts: dict[str, Column] = {}
    keys: dict[tuple[str, ...], Column] = {}
    scopes: dict[str | None, Column] = {}
    exprs = []
    for r in rules:
        if r.column not in cols:
            cols[r.column] = checks.column(r.column)
            texts[r.column] = checks.as_text(cols[r.column])
        c = cols[r.column]
        if r.row_key not in keys:
            keys[r.row_key] = checks.row_key_text(r.row_key)
        if r.filter not in scopes:
            scopes[r.filter] = true if r.filter is None else F.coalesce(F.expr(r.filter), false)
        scope = scopes[r.filter]
        raw = [
            checks.null_flag(c, _column_type(source, r.column)) if r.null else None,
            checks.duplicate_flag(F.col(dup_hits[(r.duplicate_key, r.filter)]))
            if r.duplicate_key is not None and with_duplicates
            else None,
            checks.length_flag(c, *r.length) if r.length is not None else None,
            checks.values_flag(c, r.values) if r.values is not None else None,
            checks.type_flag(c, r.data_type) if r.data_type is not None else None,
            checks.format_flag(c, r.pattern) if r.pattern is not None else None,
            checks.reference_flag(F.col(ref_hits[(r.column, r.reference)])) if r.reference is not None else None,
            checks.custom_flag(r.custom) if r.custom is not None else None,
        ]
        if r.filter is None:
            flags = [off if f is None else f for f in raw]
        else:
            flags = [off if f is None else F.when(scope, f) for f in raw]
        enabled = [f for f, on in zip(flags, raw) if on is not None]
        failed = F.coalesce(_or_all([f == 1 for f in enabled]), false) if enabled else false
        e = {
            "in_scope": scope,
            "failed": failed,
            "rowkeyval": keys[r.row_key],
            "src_value": texts[r.column],
            "mask": _flag_mask([f if on is not None else None for f, on in zip(flags, raw)]),
        }
        e.update(zip(FLAG_NAMES, flags))
        exprs.append(e)
    needed = list(dict.fromkeys([*source.columns, *keep]))
    hit_cols = [*ref_hits.values(), *dup_hits.values()]
    return FlagFrame(df.select(*needed, *hit_cols), rules, tuple(exprs), source, lookup, with_duplicates)


# ---------------------------------------------------------------------------
# Outputs of a flag frame.


def summary_counts(ff: FlagFrame, failing: DataFrame | None = None, totals: Mapping[int, int] | None = None) -> DataFrame:
    """One row per rule: ``dq_check_id``, ``tot_rec``, eight counts, ``failed_rows``.

    A run that has stored the rules' failing rows passes them as ``failing``, with
    the ``totals`` of their scopes: they are counted and no rule is evaluated again.

    All rules are aggregated in one pass; a count is NULL when its check is off.
    Duplicate checks never join back to the rows here: for each distinct
    (key, rule filter) one grouped aggregate over a narrow projection gives,
    per key, its row count and how many of its rows fail the rule's other
    checks, so that

        dup_chk_cnt  = rows whose key is held by two or more rows
        failed_rows  = rows failing other checks + dup_chk_cnt
                       - rows doing both

    The summary therefore reads the source without shuffling its rows.
    """
    if failing is not None:
        return _failing_counts(ff, failing, totals)
    dup_rules = [r for r in ff.rules if r.duplicate_key is not None]
    if dup_rules and ff.with_duplicates and ff.source is not None:
        light = evaluate(ff.source, ff.rules, ff.lookup, with_duplicates=False)
    else:
        light = ff
    base = _row_counts(light)
    if not dup_rules:
        return base
    dup = _duplicate_counts(light)
    # One row per rule with a duplicate check: a size known up front.
    joined = base.join(F.broadcast(dup), "dq_check_id", "left")
    has_dup = F.col("_dup_rows").isNotNull()
    return joined.select(
        "dq_check_id",
        "tot_rec",
        *[
            (F.when(has_dup, F.col("_dup_rows")).otherwise(F.col(c)) if c == "dup_chk_cnt" else F.col(c)).alias(c)
            for c in COUNT_NAMES
        ],
        F.when(has_dup, F.col("failed_rows") + F.col("_dup_rows") - F.col("_both")).otherwise(F.col("failed_rows")).alias(
            "failed_rows"
        ),
    )


def _failing_counts(ff: FlagFrame, failing: DataFrame, totals: Mapping[int, int]) -> DataFrame:
    """The summary counts, from every failing row of the rules (flags as numbers or text)."""
    counts = failing.groupBy("dq_check_id").agg(
        *[F.count_if(F.col(flag).cast("string") == "1").alias(cnt) for flag, cnt in zip(FLAG_NAMES, COUNT_NAMES)],
        F.count(F.lit(1)).alias("failed_rows"),
    )
    rules = ff.df.sparkSession.createDataFrame(
        [(r.check_id, totals[r.check_id], *r.enabled) for r in ff.rules],
        ", ".join(["dq_check_id int, tot_rec bigint", *[f"{flag} boolean" for flag in FLAG_NAMES]]),
    )
    return rules.join(F.broadcast(counts), "dq_check_id", "left").select(
        "dq_check_id",
        "tot_rec",
        *[F.when(F.col(flag), F.coalesce(F.col(cnt), F.lit(0))).alias(cnt) for flag, cnt in zip(FLAG_NAMES, COUNT_NAMES)],
        F.coalesce(F.col("failed_rows"), F.lit(0)).alias("failed_rows"),
    )


def scope_counts(ff: FlagFrame) -> DataFrame:
    """One row per rule: ``dq_check_id`` and ``tot_rec``, the rows in its scope.

    Reads only the columns that rule filters name, and looks nothing up.
    """
    scopes = {r.filter: e["in_scope"] for r, e in zip(ff.rules, ff.exprs)}
    names = {scope: f"n{i}" for i, scope in enumerate(scopes)}
    one = ff.source.agg(*[F.count_if(scopes[scope]).alias(n) for scope, n in names.items()])
    rows = [
        F.struct(F.lit(r.check_id).cast("int").alias("dq_check_id"), F.col(names[r.filter]).alias("tot_rec"))
        for r in ff.rules
    ]
    return one.select(F.inline(F.array(*rows)))


def _row_counts(ff: FlagFrame) -> DataFrame:
    """Per-rule counts from one aggregate over the flag frame's own flags."""
    aggs = []
    for i, (r, e) in enumerate(zip(ff.rules, ff.exprs)):
        aggs.append(F.count_if(e["in_scope"]).alias(f"t{i}"))
        for flag, on in zip(FLAG_NAMES, r.enabled):
            if on:
                aggs.append(F.count_if(e[flag] == 1).alias(f"c{i}_{flag}"))
        aggs.append(F.count_if(e["failed"]).alias(f"f{i}"))
    one = ff.df.agg(*aggs)
    rows = []
    off = F.lit(None).cast("bigint")
    for i, r in enumerate(ff.rules):
        counts = [
            (F.col(f"c{i}_{flag}") if on else off).alias(cnt)
            for flag, cnt, on in zip(FLAG_NAMES, COUNT_NAMES, r.enabled)
        ]
        rows.append(
            F.struct(
                F.lit(r.check_id).cast("int").alias("dq_check_id"),
                F.col(f"t{i}").alias("tot_rec"),
                *counts,
                F.col(f"f{i}").alias("failed_rows"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def _duplicate_counts(light: FlagFrame) -> DataFrame:
    """Per rule with a duplicate check: ``_dup_rows`` and ``_both`` (also failing other checks).

    One grouped aggregate per distinct (key, rule filter), over the key and one
    boolean per rule; Spark combines it on the map side, so a hot key costs a
    partial row per task.
    """
    specs: dict[tuple, list[int]] = {}
    for i, r in enumerate(light.rules):
        if r.duplicate_key is not None:
            specs.setdefault((r.duplicate_key, r.filter), []).append(i)
    out = None
    for (key, scope), members in specs.items():
        base = light.df if scope is None else light.df.where(light.exprs[members[0]]["in_scope"])
        per_key = base.groupBy(*[F.col(k) for k in key]).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(light.exprs[i]["failed"]).alias(f"_a{i}") for i in members],
        )
        totals = per_key.where(F.col("_n") > 1).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_dup_rows"),
            *[F.coalesce(F.sum(f"_a{i}"), F.lit(0)).alias(f"_b{i}") for i in members],
        )
        rows = totals.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(light.rules[i].check_id).cast("int").alias("dq_check_id"),
                            F.col("_dup_rows").cast("bigint").alias("_dup_rows"),
                            F.col(f"_b{i}").cast("bigint").alias("_both"),
                        )
                        for i in members
                    ]
                )
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def failing_detail(ff: FlagFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per rule and failing source row: id, label, value and flags.

    A narrow projection first computes each rule's packed flag mask once per
    row, with each distinct checked value and row-key label; a generator then
    emits small rows only for the rules a row fails, and the flags are unpacked
    on those rows alone.  This keeps every step within whole-stage code
    generation however many rules there are.
    """
    values: dict[str, str] = {}
    labels: dict[tuple[str, ...], str] = {}
    projected = [F.col(k) for k in keep]
    for r, e in zip(ff.rules, ff.exprs):
        if r.column not in values:
            values[r.column] = f"{PREFIX}v{len(values)}"
            projected.append(e["src_value"].alias(values[r.column]))
        if r.row_key not in labels:
            labels[r.row_key] = f"{PREFIX}k{len(labels)}"
            projected.append(e["rowkeyval"].alias(labels[r.row_key]))
    masks = [f"{PREFIX}m{i}" for i in range(len(ff.rules))]
    projected += [e["mask"].alias(m) for e, m in zip(ff.exprs, masks)]
    narrow = ff.df.select(*projected)
    items = F.array(
        *[
            F.when(
                F.col(m).bitwiseAND(F.lit(FAILED_BITS)) != 0,
                F.struct(
                    F.lit(r.check_id).cast("int").alias("dq_check_id"),
                    F.col(m).alias("mask"),
                    F.col(labels[r.row_key]).alias("rowkeyval"),
                    F.col(values[r.column]).alias("src_value"),
                ),
            )
            for r, m in zip(ff.rules, masks)
        ]
    )
    rows = narrow.select(*keep, F.explode(items).alias("_d")).where(F.col("_d").isNotNull())
    return rows.select(
        *keep,
        F.col("_d.dq_check_id").alias("dq_check_id"),
        F.col("_d.rowkeyval").alias("rowkeyval"),
        F.col("_d.src_value").alias("src_value"),
        *[flag_from_mask(F.col("_d.mask"), i).alias(f) for i, f in enumerate(FLAG_NAMES)],
    )


def row_flags(ff: FlagFrame, check_id: int) -> DataFrame:
    """One rule on every row: ``rowkeyval``, ``src_value`` and the eight flags."""
    e = ff.rule_exprs(check_id)
    return ff.df.select(e["rowkeyval"].alias("rowkeyval"), e["src_value"].alias("src_value"), *[e[f].alias(f) for f in FLAG_NAMES])


def failed_rule_ids(ff: FlagFrame) -> Column:
    """Ascending ids of the rules a row fails (empty when clean).

    Built by concatenating one-element arrays in rule-id order, which stays in
    generated code (no per-row lambda) and needs no sort.
    """
    empty = F.array().cast("array<int>")
    if not ff.exprs:
        return empty
    order = sorted(range(len(ff.rules)), key=lambda i: ff.rules[i].check_id)
    parts = [
        F.when(ff.exprs[i]["failed"], F.array(F.lit(ff.rules[i].check_id).cast("int"))).otherwise(empty) for i in order
    ]
    return F.array_distinct(F.concat(*parts)) if len(parts) > 1 else parts[0]


def failed_rule_count(ff: FlagFrame) -> Column:
    """Number of rules a row fails."""
    if not ff.exprs:
        return F.lit(0)
    return functools.reduce(
        lambda a, b: a + b,
        [F.when(e["failed"], F.lit(1)).otherwise(F.lit(0)) for e in ff.exprs],
    )


# ---------------------------------------------------------------------------
# Labels, verdicts and caps.

LABEL_SCHEMA = StructType(
    [
        StructField("dq_check_id", IntegerType()),
        StructField("dq_check_nm", StringType()),
        StructField("src_schema", StringType()),
        StructField("src_tbl", StringType()),
        StructField("src_col", StringType()),
        StructField("dq_group_id", IntegerType()),
        StructField("dq_app_id", IntegerType()),
        StructField("rowkeynm", StringType()),
        StructField("dq_threshold_per", DoubleType()),
        StructField("error_rec_limit", IntegerType()),
    ]
)


def rule_labels(spark, rules: Sequence[Rule]) -> DataFrame:
    """Small frame of rule labels; one row per rule, so its size is known."""
    rows = [
        (
            r.check_id,
            r.name,
            r.schema,
            r.table,
            r.column,
            r.group_id,
            r.app_id,
            r.label,
            float(r.threshold) if r.threshold is not None else 0.0,
            r.error_limit,
        )
        for r in rules
    ]
    return spark.createDataFrame(rows, LABEL_SCHEMA)


def verdict(failed_rows: Column, tot_rec: Column, threshold: Column) -> Column:
    """FAIL when the failed share is above the threshold percent, else PASS."""
    thr = F.coalesce(threshold, F.lit(0.0))
    return F.when(F.lit(100) * failed_rows > thr * F.coalesce(tot_rec, F.lit(0)), F.lit("FAIL")).otherwise(F.lit("PASS"))


def failed_pct(failed_rows: Column, tot_rec: Column) -> Column:
    return F.when((tot_rec.isNull()) | (tot_rec == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * failed_rows / tot_rec
    )


SUMMARY_COLUMNS = (
    "dq_batch_id",
    "dq_run_dt",
    "dq_check_id",
    "dq_check_nm",
    "src_schema",
    "src_tbl",
    "src_col",
    "dq_group_id",
    "dq_app_id",
    "rowkeynm",
    "tot_rec",
    *COUNT_NAMES,
    "failed_rows",
    "failed_pct",
    "dq_threshold_per",
    "verdict",
    "load_time",
)

DETAIL_COLUMNS = (
    "dq_batch_id",
    "dq_run_dt",
    "dq_check_id",
    "dq_check_nm",
    "src_schema",
    "src_tbl",
    "src_col",
    "dq_group_id",
    "dq_app_id",
    "rowkeynm",
    "rowkeyval",
    "src_value",
    "dq_threshold_per",
    "tot_rec",
    *FLAG_NAMES,
    "dq_run_time",
)


def labelled_summary(counts: DataFrame, labels: DataFrame, run: RunInfo) -> DataFrame:
    """Summary rows with labels, percentages and verdicts, in the published layout."""
    df = counts.join(F.broadcast(labels), "dq_check_id")
    return df.select(
        F.lit(run.batch_id).cast("bigint").alias("dq_batch_id"),
        F.lit(run.run_dt).alias("dq_run_dt"),
        "dq_check_id",
        "dq_check_nm",
        "src_schema",
        "src_tbl",
        "src_col",
        "dq_group_id",
        "dq_app_id",
        "rowkeynm",
        F.col("tot_rec").cast("bigint").alias("tot_rec"),
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_NAMES],
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        failed_pct(F.col("failed_rows"), F.col("tot_rec")).alias("failed_pct"),
        F.col("dq_threshold_per").cast("double").alias("dq_threshold_per"),
        verdict(F.col("failed_rows"), F.col("tot_rec"), F.col("dq_threshold_per")).alias("verdict"),
        F.lit(run.load_time).alias("load_time"),
    )


def labelled_detail(detail: DataFrame, labels_with_totals: DataFrame, run: RunInfo) -> DataFrame:
    """Detail rows with labels and totals, in the staged layout.

    ``labels_with_totals`` has one row per rule, so broadcasting it is safe.
    """
    df = detail.join(F.broadcast(labels_with_totals), "dq_check_id")
    return df.select(
        F.lit(run.batch_id).cast("bigint").alias("dq_batch_id"),
        F.lit(run.run_dt).alias("dq_run_dt"),
        "dq_check_id",
        "dq_check_nm",
        "src_schema",
        "src_tbl",
        "src_col",
        "dq_group_id",
        "dq_app_id",
        "rowkeynm",
        "rowkeyval",
        "src_value",
        F.col("dq_threshold_per").cast("double").alias("dq_threshold_per"),
        F.col("tot_rec").cast("bigint").alias("tot_rec"),
        *[F.col(f).cast("int").alias(f) for f in FLAG_NAMES],
        F.lit(run.run_time).alias("dq_run_time"),
    )


DETAIL_ORDER = ("rowkeyval", "src_value", *FLAG_NAMES)


def cap_detail(detail: DataFrame, limits: dict[int, int | None]) -> DataFrame:
    """Keep at most ``limits[id]`` detail rows per rule, first in ``DETAIL_ORDER``.

    Rules without a limit keep every row and take no part in the ranking.  The
    others' rows are ranked within each partition first, so that only the first
    rows of each partition meet in one task, however many rows a rule reports.
    """
    capped = {k: max(v, 0) for k, v in limits.items() if v is not None}
    if not capped:
        return detail
    detail = settled(detail)  # evaluated once, read for both kinds of rules
    order = [F.col(c).asc_nulls_first() for c in DETAIL_ORDER]
    limit = F.create_map(*[F.lit(x) for pair in capped.items() for x in pair])[F.col("dq_check_id")]
    in_part = Window.partitionBy("dq_check_id", "_part").orderBy(*order)
    in_rule = Window.partitionBy("dq_check_id").orderBy(*order)
    kept = F.col("_rn") <= F.col("_limit")
    first = (
        detail.withColumns({"_limit": limit, "_part": F.spark_partition_id()})
        .where(F.col("_limit").isNotNull())
        .withColumn("_rn", F.row_number().over(in_part))
        .where(kept)
        .withColumn("_rn", F.row_number().over(in_rule))
        .where(kept)
        .drop("_limit", "_part", "_rn")
    )
    return detail.where(limit.isNull()).unionByName(first)


__all__ = [
    "RunInfo",
    "FlagFrame",
    "evaluate",
    "summary_counts",
    "scope_counts",
    "failing_detail",
    "row_flags",
    "rule_labels",
    "labelled_summary",
    "labelled_detail",
    "cap_detail",
    "verdict",
    "failed_pct",
    "lookup_keys",
    "duplicate_key_counts",
]
