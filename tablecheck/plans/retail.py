"""Jobs on the retail sale lines (``retail_raw.cust_prod_detl``).

Single checks show each check on one column; the suite jobs run every valid,
active rule of a group at once.  Each function takes the session and the
folder holding the tables and returns a ``DataFrame``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions import checks
from ..operators import relational, repair
from ..operators.catalog import runnable_groups
from ..operators.hotspots import failure_hotspots as hotspots
from ..operators.suite import (
    cap_detail,
    evaluate,
    failed_rule_count,
    failed_rule_ids,
    row_flags,
    summary_counts,
)
from ..rules import FLAG_NAMES, parse_length, parse_value_list, rule_from_row
from ..sources import config as config_tables
from ..sources.warehouse import Warehouse
from .common import LOOKUP_TABLE, RUN, SOURCE_TABLE, config, group, read
from .jobs import check_group, group_source

KEY = ("sales_id", "load_date")
ORIGIN = ("cust_region", "country_cd", "prod_type", "cust_sex", "cust_title", "load_date")


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, SOURCE_TABLE)


# ---------------------------------------------------------------------------
# Single checks on one column.


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing customer ages: NULL or exactly ''."""
    src = _source(spark, folder)
    flag = checks.null_flag(F.col("cust_age"), src.schema["cust_age"].dataType)
    return src.select(*KEY, "cust_age", flag.alias("nullchk"))


def length_check(spark: SparkSession, folder: str) -> DataFrame:
    """State codes whose length is outside (2,2)."""
    low, high = parse_length("(2,2)")
    return _source(spark, folder).select(*KEY, "state_cd", checks.length_flag(F.col("state_cd"), low, high).alias("lenchk"))


def values_check(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes outside ('USA','IND'), compared exactly."""
    values = parse_value_list("('USA','IND')")
    return _source(spark, folder).select(*KEY, "country_cd", checks.values_flag(F.col("country_cd"), values).alias("lovchk"))


def format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids where the regex ``[^0-9]`` matches nowhere (all-digit ids fail)."""
    return _source(spark, folder).select(*KEY, checks.format_flag(F.col("sales_id"), "[^0-9]").alias("formatchk"))


def type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ages whose text does not convert to tinyint."""
    return _source(spark, folder).select(*KEY, "cust_age", checks.type_flag(F.col("cust_age"), "tinyint").alias("datatypechk"))


def custom_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where ``prod_price >= 0`` is false; unknown (NULL) passes."""
    src = _source(spark, folder)
    predicate = "prod_price >= 0"
    try:
        kind = src.select(F.expr(predicate).alias("p")).schema["p"].dataType
    except AnalysisException as exc:
        raise ValueError(f"custom check does not analyze: {predicate}") from exc
    if not isinstance(kind, BooleanType):
        raise ValueError(f"custom check is not a predicate: {predicate}")
    return src.select(*KEY, "prod_price", checks.custom_flag(predicate).alias("customchk"))


def row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row-key label of each row: sale id and load date joined by '~'."""
    return _source(spark, folder).select(*KEY, checks.row_key_text(KEY).alias("rowkeyval"))


def reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes missing from the lookup's country codes."""
    src = _source(spark, folder)
    lookup = read(spark, folder, LOOKUP_TABLE)
    hits = relational.reference_hits(src, "country_cd", lookup, "country_cd")
    return hits.select(*KEY, "country_cd", checks.reference_flag(F.col(relational.HIT)).alias("refchk"))


def reference_filter_check(spark: SparkSession, folder: str) -> DataFrame:
    """State codes missing from the lookup rows whose population is positive."""
    src = _source(spark, folder)
    lookup = read(spark, folder, LOOKUP_TABLE)
    hits = relational.reference_hits(src, "state_cd", lookup, "state_cd", "population > 0")
    return hits.select(*KEY, "state_cd", checks.reference_flag(F.col(relational.HIT)).alias("refchk"))


def duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every row whose (sale id, load date) is held by two or more rows."""
    src = _source(spark, folder)
    hits = relational.duplicate_hits(src, KEY)
    return hits.select(*KEY, checks.duplicate_flag(F.col(relational.HIT)).alias("dupchk"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (sale id, load date) keys with their row counts."""
    return relational.duplicate_keys(_source(spark, folder), KEY)


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys split into resent copies and conflicting versions."""
    return relational.duplicate_versions(_source(spark, folder), KEY)


# ---------------------------------------------------------------------------
# One catalog rule on every row.


def _catalog_rule(spark: SparkSession, folder: str, check_id: int):
    cfg = config(spark, folder)
    rows = config_tables.rule_catalog(cfg.catalog).where(F.col("dq_check_id") == check_id).collect()
    if not rows:
        raise LookupError(f"rule {check_id} is not in the catalog")
    return cfg, rule_from_row(rows[0].asDict())


def rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 8 (country code) on every row: label, value and all eight flags."""
    cfg, rule = _catalog_rule(spark, folder, 8)
    ff = evaluate(cfg.tables(rule.schema, rule.table), [rule], cfg.tables)
    return row_flags(ff, rule.check_id)


def failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 8's rows that fail at least one enabled check."""
    flags = rule_flags(spark, folder)
    return flags.where(F.greatest(*[F.coalesce(F.col(f), F.lit(0)) for f in FLAG_NAMES]) == 1)


def lookup_orphan_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of rules 8 and 9 missing from their lookups, with row counts."""
    cfg = config(spark, folder)
    out = None
    for check_id in (8, 9):
        rows = config_tables.rule_catalog(cfg.catalog).where(F.col("dq_check_id") == check_id).collect()
        rule = rule_from_row(rows[0].asDict())
        ref = rule.reference
        orphans = relational.orphan_values(
            cfg.tables(rule.schema, rule.table), rule.column, cfg.tables(ref.schema, ref.table), ref.column, ref.filter
        ).select(F.lit(check_id).alias("dq_check_id"), "src_value", "row_count")
        out = orphans if out is None else out.unionByName(orphans)
    return out


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 16 alone: duplicate sale ids among rows whose country is 'USA'."""
    cfg, rule = _catalog_rule(spark, folder, 16)
    ff = evaluate(cfg.tables(rule.schema, rule.table), [rule], cfg.tables)
    return summary_counts(ff).select("dq_check_id", "tot_rec", "dup_chk_cnt")


# ---------------------------------------------------------------------------
# Whole group suites.

GROUP = 1
DAILY_GROUP = 4


def suite_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing row of every rule of group 1, labelled with rule and batch."""
    cfg, g = group(spark, folder, GROUP)
    return check_group(spark, cfg, g, RUN).detail


def suite_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule of group 1: failing rows per check, total, percentage and verdict."""
    cfg, g = group(spark, folder, GROUP)
    return check_group(spark, cfg, g, RUN).summary


def threshold_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """PASS or FAIL per rule of group 1 against its threshold."""
    return suite_summary(spark, folder).select(
        "dq_check_id", "tot_rec", "failed_rows", "failed_pct", "dq_threshold_per", "verdict"
    )


def error_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Group 1's detail with each rule capped at its error record limit."""
    cfg, g = group(spark, folder, GROUP)
    detail = check_group(spark, cfg, g, RUN).detail
    return cap_detail(detail, {r.check_id: r.error_limit for r in g.rules})


def group_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Group 4's rules over its filtered rows: total and failed rows per rule."""
    cfg, g = group(spark, folder, DAILY_GROUP)
    return check_group(spark, cfg, g, RUN).summary.select("dq_check_id", "tot_rec", "failed_rows")


def top_failing_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent failing values of each rule of group 1."""
    cfg, g = group(spark, folder, GROUP)
    detail = check_group(spark, cfg, g, RUN).detail
    return relational.top_values(detail, "dq_check_id", "src_value", 5)


def row_failure_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many source rows fail exactly k rules of group 1, for each k."""
    cfg, g = group(spark, folder, GROUP)
    ff = evaluate(group_source(cfg, g), g.rules, cfg.tables)
    return (
        ff.df.groupBy(failed_rule_count(ff).cast("int").alias("failed_rules"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule of group 1 and load date: rows in scope, failed rows, percentage.

    Flags are computed over each rule's whole scope first; the per-date counts
    are one grouped aggregate over the flag frame, unpivoted per rule.
    """
    cfg, g = group(spark, folder, GROUP)
    ff = evaluate(group_source(cfg, g), g.rules, cfg.tables, keep=("load_date",))
    aggs = []
    for i, e in enumerate(ff.exprs):
        aggs.append(F.count_if(e["in_scope"]).alias(f"n{i}"))
        aggs.append(F.count_if(e["failed"]).alias(f"f{i}"))
    per_day = ff.df.groupBy("load_date").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.check_id).cast("int").alias("dq_check_id"),
                F.col(f"n{i}").alias("rows"),
                F.col(f"f{i}").alias("failed_rows"),
            )
            for i, r in enumerate(ff.rules)
        ]
    )
    out = per_day.select("load_date", F.inline(rows)).where(F.col("rows") > 0)
    return out.select(
        "dq_check_id",
        "load_date",
        "rows",
        "failed_rows",
        (F.lit(100.0) * F.col("failed_rows") / F.col("rows")).alias("failed_pct"),
    )


def failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Countries, load dates and the like, alone or in pairs, where group 1's failures concentrate."""
    cfg, g = group(spark, folder, GROUP)
    return hotspots(evaluate(group_source(cfg, g), g.rules, cfg.tables), ORIGIN)


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Group 1's source rows with the ids of the rules they fail and their ``part``: clean or quarantined."""
    cfg, g = group(spark, folder, GROUP)
    source = group_source(cfg, g)
    ff = evaluate(source, g.rules, cfg.tables, keep=tuple(source.columns))
    tagged = ff.df.select(*source.columns, failed_rule_ids(ff).alias("failed_rules"))
    return tagged.withColumn("part", F.when(F.size("failed_rules") > 0, "quarantined").otherwise("clean"))


def value_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines whose values differ from an accepted one in case or surrounding spaces only, repaired.

    Accepted values are those that pass group 1's list and lookup checks.  The
    repaired table and a log of the repairs are written; the source stays.
    """
    cfg, g = group(spark, folder, GROUP)
    source = cfg.tables(g.schema, g.table)
    accepted = repair.accepted_spellings(source, g.rules, cfg.tables)
    wh = Warehouse.fresh(spark, "repair")
    wh.write_plain("repairs", repair.repair_log(source, accepted))
    wh.write_plain(g.table, repair.repair_values(source, accepted))
    return wh.read_plain(g.table)


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rules and enabled checks per column of the sale lines, zero when uncovered."""
    cfg = config(spark, folder)
    groups = runnable_groups(spark, cfg.apps, cfg.groups, cfg.catalog, cfg.tables, table=SOURCE_TABLE)
    rules = [r for g in groups if g.schema == "retail_raw" for r in g.rules]
    source = cfg.tables("retail_raw", SOURCE_TABLE)
    names = spark.createDataFrame([(c,) for c in source.columns], "column_name string")
    per_rule = spark.createDataFrame(
        [(r.column, sum(r.enabled)) for r in rules], "column_name string, checks int"
    )
    counts = per_rule.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rules"), F.sum("checks").cast("bigint").alias("checks")
    )
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the single checks return, over
# the tables registered as views under their names.

NULL_CHECK_SQL = """
SELECT sales_id, load_date, cust_age,
       CASE WHEN cust_age IS NULL OR cust_age = '' THEN 1 ELSE 0 END AS nullchk
FROM cust_prod_detl
"""

LENGTH_CHECK_SQL = """
SELECT sales_id, load_date, state_cd,
       CASE WHEN length(state_cd) < 2 OR length(state_cd) > 2 THEN 1 ELSE 0 END AS lenchk
FROM cust_prod_detl
"""

VALUES_CHECK_SQL = """
SELECT sales_id, load_date, country_cd,
       CASE WHEN country_cd IS NULL OR country_cd IN ('USA', 'IND') THEN 0 ELSE 1 END AS lovchk
FROM cust_prod_detl
"""

FORMAT_CHECK_SQL = """
SELECT sales_id, load_date,
       CASE WHEN regexp_matches(sales_id, '[^0-9]') THEN 0 ELSE 1 END AS formatchk
FROM cust_prod_detl
"""

TYPE_CHECK_SQL = """
SELECT sales_id, load_date, cust_age,
       CASE WHEN cust_age IS NULL THEN 0
            WHEN regexp_matches(trim(cust_age), '^[+-]?[0-9]+$')
                 AND TRY_CAST(trim(cust_age) AS TINYINT) IS NOT NULL THEN 0
            ELSE 1 END AS datatypechk
FROM cust_prod_detl
"""

CUSTOM_CHECK_SQL = """
SELECT sales_id, load_date, prod_price,
       CASE WHEN NOT (prod_price >= 0) THEN 1 ELSE 0 END AS customchk
FROM cust_prod_detl
"""

ROW_KEY_SQL = """
SELECT sales_id, load_date, concat_ws('~', sales_id, load_date) AS rowkeyval
FROM cust_prod_detl
"""

REFERENCE_CHECK_SQL = """
SELECT s.sales_id, s.load_date, s.country_cd,
       CASE WHEN k.v IS NULL THEN 1 ELSE 0 END AS refchk
FROM cust_prod_detl s
LEFT JOIN (SELECT DISTINCT country_cd AS v FROM country_state_dtl WHERE country_cd IS NOT NULL) k
       ON s.country_cd = k.v
"""

REFERENCE_FILTER_SQL = """
SELECT s.sales_id, s.load_date, s.state_cd,
       CASE WHEN k.v IS NULL THEN 1 ELSE 0 END AS refchk
FROM cust_prod_detl s
LEFT JOIN (SELECT DISTINCT state_cd AS v FROM country_state_dtl
           WHERE state_cd IS NOT NULL AND population > 0) k
       ON s.state_cd = k.v
"""

DUPLICATE_CHECK_SQL = """
SELECT sales_id, load_date,
       CASE WHEN count(*) OVER (PARTITION BY sales_id, load_date) > 1 THEN 1 ELSE 0 END AS dupchk
FROM cust_prod_detl
"""

DUPLICATE_KEYS_SQL = """
SELECT sales_id, load_date, count(*)::BIGINT AS cnt
FROM cust_prod_detl
GROUP BY sales_id, load_date
HAVING count(*) > 1
"""

DUPLICATE_KEY_GROUPS_SQL = """
WITH v AS (
  SELECT sales_id, load_date, count(*) AS n
  FROM cust_prod_detl
  GROUP BY sales_id, prod_price, prod_feat_1, prod_feat_2, cust_age, prod_feat_3, cust_region, country_cd, state_cd, prod_type, cust_sex, cust_title, feedback, load_tm, load_date
)
SELECT sales_id, load_date, sum(n)::BIGINT AS cnt, count(*)::BIGINT AS versions,
       CASE WHEN count(*) = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM v
GROUP BY sales_id, load_date
HAVING sum(n) > 1
"""

RULE_FILTER_SQL = """
WITH s AS (SELECT sales_id FROM cust_prod_detl WHERE country_cd = 'USA'),
c AS (SELECT sales_id, count(*) AS n FROM s GROUP BY sales_id)
SELECT 16 AS dq_check_id, (SELECT count(*) FROM s)::BIGINT AS tot_rec,
       coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS dup_chk_cnt
FROM c
"""

LOOKUP_ORPHAN_VALUES_SQL = """
SELECT 8 AS dq_check_id, country_cd AS src_value, count(*)::BIGINT AS row_count
FROM cust_prod_detl
WHERE country_cd IS NULL
   OR country_cd NOT IN (SELECT country_cd FROM country_state_dtl WHERE country_cd IS NOT NULL)
GROUP BY country_cd
UNION ALL
SELECT 9, state_cd, count(*)::BIGINT
FROM cust_prod_detl
WHERE state_cd IS NULL
   OR state_cd NOT IN (SELECT state_cd FROM country_state_dtl WHERE state_cd IS NOT NULL AND population > 0)
GROUP BY state_cd
"""
