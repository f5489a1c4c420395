"""Checking values against lookup entries that start and expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import settled

# Entries and dates meet in spans of so many days.
SPAN_DAYS = 365


def _disjoint(periods: DataFrame) -> DataFrame:
    """Periods per value with overlapping and adjoining ones joined, so that a date lies in one at most."""
    before = Window.partitionBy("value").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("first") > F.max("end").over(before), F.lit(True))
    so_far = Window.partitionBy("value").orderBy("first", "end")
    runs = periods.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(so_far))
    return runs.groupBy("value", "run").agg(F.min("first").alias("first"), F.max("end").alias("end")).drop("run")


def dated_reference(rows: DataFrame, column: str, date: str, lookup: DataFrame) -> DataFrame:
    """Values with rows that no lookup entry covers on the row's own date.

    ``lookup`` has ``value``, ``valid_from`` (its first day; NULL: always) and
    ``valid_to`` (the first day after it; NULL: no end).  Returns per failing value
    ``rows``, all rows of the value; ``unknown_rows``, those failing because the
    lookup lacks the value; and ``outdated_rows``, those failing although it has it.
    NULL values are unknown; a NULL date lies in no period.

    Rows are counted by value and date first, so a value of very many rows takes
    one row per date.  Periods and dates then meet by value and span of days.
    """
    counts = settled(
        rows.select(F.col(column).alias("value"), F.to_date(date).alias("day")).groupBy("value", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    known = lookup.select("value").where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    number = lambda d: F.datediff(d, F.lit("1970-01-01").cast("date"))
    span = lambda n: F.floor(n / SPAN_DAYS).cast("int")
    # Periods are cut to the dates that occur.
    earliest, latest = (F.lit(n).cast("int") for n in counts.agg(F.min(number("day")), F.max(number("day"))).first())
    periods = lookup.where("value IS NOT NULL").select(
        "value", F.greatest(number("valid_from"), earliest).alias("first"), F.least(number("valid_to"), latest + 1).alias("end")
    ).where(F.col("first") < F.col("end"))
    spans = _disjoint(periods).select("value", "first", "end", F.explode(F.sequence(span(F.col("first")), span(F.col("end") - 1))).alias("span"))
    # A lookup may have as many values as the table has rows, so neither join sends it whole to every task.
    dated = counts.withColumn("span", span(number("day"))).alias("r").join(
        spans.hint("merge").alias("p"),
        (F.col("r.value") == F.col("p.value")) & (F.col("r.span") == F.col("p.span")) & (number("day") >= F.col("first")) & (number("day") < F.col("end")),
        "left",
    )
    failing = dated.groupBy("r.value").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("first").isNull(), F.col("n")).otherwise(0)).alias("failing")
    ).where("failing > 0")
    part = lambda held: F.when(held, F.col("failing")).otherwise(0)
    return failing.join(known.hint("merge"), "value", "left").select(
        "value", "rows", part(F.col("known").isNull()).alias("unknown_rows"), part(F.col("known")).alias("outdated_rows")
    )
