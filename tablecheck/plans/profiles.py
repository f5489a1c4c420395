"""Profiling jobs on the sale lines, to help author and size rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import load_profiles, profile
from ..sources.warehouse import Warehouse
from .common import SOURCE_TABLE, read


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, SOURCE_TABLE)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact missing, empty, blank and distinct counts and length range per text column."""
    return profile.column_profile(_source(spark, folder))


def approx_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th length percentiles per text column."""
    return profile.length_percentiles(_source(spark, folder))


def approx_distinct_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (sale id, load date) keys and sale ids."""
    return profile.approx_distinct(_source(spark, folder), ("sales_id", "load_date"), "sales_id")


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column and load date: missing, empty and distinct shares and their change."""
    return profile.profile_drift(_source(spark, folder), "load_date")


def load_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each day's load against the median of the 28 days before."""
    return profile.load_volumes(_source(spark, folder), "load_date")


def profile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's profile, and that of all months, from profiles kept per load date."""
    source = _source(spark, folder)
    store = Warehouse.fresh(spark, "profiles").path("loads")
    load_profiles.store_loads(source, "load_date", store, [c for c in source.columns if c != "load_tm"])
    return load_profiles.profile_spans(spark, store, F.array(F.date_format("day", "yyyy-MM"), F.lit("all")))


def rule_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rules per text column (not-null, values, length, format) for review."""
    return profile.suggest_rules(_source(spark, folder))


# Reference SQL (DuckDB dialect): exact profile of the thirteen text columns.
TEXT_COLUMNS = (
    "sales_id", "prod_feat_1", "prod_feat_2", "cust_age", "prod_feat_3", "cust_region", "country_cd",
    "state_cd", "prod_type", "cust_sex", "cust_title", "feedback", "load_date",
)
COLUMN_PROFILE_SQL = (
    "WITH l AS ("
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cust_prod_detl" for c in TEXT_COLUMNS)
    + """)
SELECT column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE value = '')::BIGINT AS empties,
       count(*) FILTER (WHERE regexp_matches(value, '^\\s+$'))::BIGINT AS blanks,
       count(DISTINCT value)::BIGINT AS distinct_values,
       min(length(value))::INTEGER AS min_len, max(length(value))::INTEGER AS max_len
FROM l GROUP BY column_name
"""
)

LOAD_VOLUMES_SQL = """
WITH c AS (SELECT TRY_CAST(load_date AS DATE) AS load_date, count(*) AS n FROM cust_prod_detl
           WHERE regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(load_date AS DATE) IS NOT NULL
           GROUP BY 1),
a AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM c),
v AS (SELECT load_date, coalesce(n, 0)::BIGINT AS row_count FROM a LEFT JOIN c USING (load_date)),
t AS (SELECT *, median(row_count) OVER (ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS typical_rows FROM v)
SELECT load_date, row_count, typical_rows, row_count / nullif(typical_rows, 0) AS ratio FROM t
"""

PROFILE_DRIFT_SQL = (
    "WITH l AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, load_date, {c} AS value FROM cust_prod_detl" for c in TEXT_COLUMNS if c != "load_date"
    )
    + """),
d AS (SELECT column_name, load_date, count(*)::BIGINT AS rows,
             count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share,
             count(*) FILTER (WHERE value = '') / count(*) AS empty_share,
             count(DISTINCT value)::BIGINT AS distinct_values
      FROM l GROUP BY column_name, load_date)
SELECT column_name, load_date, rows, null_share, empty_share, distinct_values,
       null_share - lag(null_share) OVER w AS null_share_change,
       empty_share - lag(empty_share) OVER w AS empty_share_change
FROM d WINDOW w AS (PARTITION BY column_name ORDER BY load_date NULLS FIRST)
"""
)
