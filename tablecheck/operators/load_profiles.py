"""Profiles kept per daily load, from which any span of loads is profiled without reading rows again.

Each load leaves one small row per column: exact counts, a HyperLogLog sketch of
its values and a KLL sketch of their sizes.  Sketches of several loads merge into
the sketch of all their rows, so a month costs as much as its days have columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Sketch sizes: about 0.8% error of distinct counts, and 0.3% of ranks.
DISTINCT_BITS = 14
RANK_SIZE = 1000

FRACTIONS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_loads(rows: DataFrame, date_column: str, path: str, columns: Sequence[str]) -> None:
    """Profile each load date in ``rows``, replacing what ``path`` holds of these dates.

    A load must be whole: all its rows at once.  Rows whose date isn't a real one
    written as ``yyyy-MM-dd`` are left out.  The size of a text is its length, that
    of a number the number itself.
    """
    text = F.col(date_column)
    day = F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    cells = []
    for field in (rows.schema[c] for c in columns):
        value = F.col(field.name)
        size = F.length(value) if isinstance(field.dataType, StringType) else value
        marked = F.concat(F.lit("="), value.cast("string"))  # sketches skip empty texts
        cells.append(F.struct(F.lit(field.name).alias("column_name"), marked.alias("value"), size.cast("double").alias("size")))
    profiles = (
        rows.select(day.alias("day"), F.inline(F.array(*cells))).where("day IS NOT NULL")
        .groupBy("day", "column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
            F.hll_sketch_agg("value", DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_double("size", RANK_SIZE).alias("sizes"),
        )
    )
    writer = profiles.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def profile_spans(spark: SparkSession, path: str, spans: Column) -> DataFrame:
    """Profiles of spans of loads from those stored in ``path``.

    ``spans`` is an array with the names of the spans that a ``day`` belongs to.
    Returns ``span``, ``column_name``, exact ``rows`` and ``nulls``, the estimated
    ``distinct_values`` and percentiles of the sizes, NULL where there is no value.
    """
    schema = "column_name string, rows bigint, nulls bigint, distinct binary, sizes binary, day date"
    merged = (
        spark.read.schema(schema).parquet(path).withColumn("span", F.explode(spans)).groupBy("span", "column_name")
        .agg(
            F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).cast("double").alias("distinct_values"),
            F.kll_merge_agg_double("sizes").alias("sizes"),
        )
    )
    some = F.col("rows") > F.col("nulls")
    percentiles = [F.when(some, F.kll_sketch_get_quantile_double("sizes", F.lit(f))).alias(name) for name, f in FRACTIONS.items()]
    return merged.select("span", "column_name", "rows", "nulls", "distinct_values", *percentiles)
