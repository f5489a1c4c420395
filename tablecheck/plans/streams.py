"""Streaming monitors on arriving sale lines.

Each job reads the sale-lines table as a stream, processes every row that has
arrived and stops; running it again with the same target resumes from its
checkpoint.  The returned frame is the monitor's current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ..streaming import monitors
from .common import SOURCE_TABLE, group, read

RULE_COUNTS = StructType(
    [
        StructField("dq_check_id", IntegerType()),
        StructField("load_date", StringType()),
        StructField("rows", LongType()),
        StructField("failed_rows", LongType()),
    ]
)
DUPLICATES = StructType(
    [StructField("sales_id", StringType()), StructField("load_date", StringType()), StructField("cnt", LongType())]
)
LATE = StructType(
    [
        StructField("load_date", DateType()),
        StructField("rows", LongType()),
        StructField("late_rows", LongType()),
        StructField("max_delay_days", IntegerType()),
    ]
)
FEED = ("country_cd", "state_cd")
SILENT_HOURS = 72


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read(spark, folder, SOURCE_TABLE).schema
    return monitors.arriving_rows(spark, folder, SOURCE_TABLE, schema)


def rule_counts(spark: SparkSession, folder: str, target: monitors.StreamTarget | None = None) -> DataFrame:
    """Per rule of group 1 and load date: rows in scope and failed rows, kept current."""
    cfg, g = group(spark, folder, 1)
    target = target or monitors.StreamTarget.fresh(spark, "rule_counts")
    updates = monitors.rule_counts(_stream(spark, folder), g.rules, cfg.tables)
    monitors.run_until_caught_up(updates, target)
    return monitors.current(spark, target, ("dq_check_id", "load_date"), RULE_COUNTS).select(
        "dq_check_id", "load_date", F.col("rows").cast("bigint"), F.col("failed_rows").cast("bigint")
    )


def duplicate_keys(spark: SparkSession, folder: str, target: monitors.StreamTarget | None = None) -> DataFrame:
    """(sale id, load date) keys seen in two or more arriving rows, with their counts."""
    target = target or monitors.StreamTarget.fresh(spark, "duplicate_keys")
    updates = monitors.duplicate_keys(_stream(spark, folder), ("sales_id", "load_date"))
    monitors.run_until_caught_up(updates, target)
    return monitors.current(spark, target, ("sales_id", "load_date"), DUPLICATES)


def late_rows(spark: SparkSession, folder: str, target: monitors.StreamTarget | None = None) -> DataFrame:
    """Per business date: rows, late rows and the longest delay in days."""
    target = target or monitors.StreamTarget.fresh(spark, "late_rows")
    updates = monitors.late_rows(_stream(spark, folder))
    monitors.run_until_caught_up(updates, target)
    return monitors.current(spark, target, ("load_date",), LATE)


def feed_silence(spark: SparkSession, folder: str, target: monitors.StreamTarget | None = None) -> DataFrame:
    """States whose feed sent nothing for more than three days, whether or not it has resumed."""
    target = target or monitors.StreamTarget.fresh(spark, "feed_silence")
    rows = _stream(spark, folder)
    arrivals = monitors.feed_arrivals(rows, FEED, "load_tm", SILENT_HOURS)
    monitors.run_until_caught_up(arrivals, target, report=lambda a: monitors.silences(a, FEED, SILENT_HOURS))
    time = rows.schema["load_tm"].dataType
    schema = StructType(
        [*[StructField(c, StringType()) for c in FEED], StructField("last_seen", time), StructField("resumed_at", time)]
    )
    return monitors.latest_report(spark, target, schema)


# Reference SQL (DuckDB dialect).
FEED_SILENCE_SQL = """
WITH a AS (SELECT country_cd, state_cd, load_tm AS last_seen,
                  lead(load_tm) OVER (PARTITION BY country_cd, state_cd ORDER BY load_tm) AS resumed_at,
                  max(load_tm) OVER () AS latest
           FROM cust_prod_detl WHERE load_tm IS NOT NULL)
SELECT country_cd, state_cd, last_seen, resumed_at FROM a
WHERE coalesce(resumed_at, latest) > last_seen + INTERVAL 72 HOURS
"""
