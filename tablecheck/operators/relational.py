"""Checks that need more than one row: reference lookups and duplicate keys.

Both are planned to survive skew and large lookups:

* a lookup is first reduced to its distinct non-NULL keys, so repeated lookup
  rows never multiply source rows; Spark broadcasts it only when its measured
  size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the join
  shuffles, and AQE splits a skewed source partition;
* duplicate keys are counted with a grouped aggregate, which combines rows on
  the map side, so a key held by a third of the table costs one partial row
  per task, then joined back NULL-safely.

Nothing here collects rows to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .suite import duplicate_key_counts, join_duplicate_hit, join_reference_hit, lookup_keys

HIT = "__tc_hit"


def reference_hits(
    source: DataFrame, column: str, lookup: DataFrame, lookup_column: str, lookup_filter: str | None = None
) -> DataFrame:
    """``source`` plus boolean ``HIT``: NULL when the value matches no lookup row."""
    keys = lookup_keys(lookup, lookup_column, lookup_filter, HIT + "_key")
    return join_reference_hit(source, column, keys, HIT + "_key", HIT)


def missing_from(source: DataFrame, column: str, lookup: DataFrame, lookup_column: str) -> DataFrame:
    """Source rows whose value equals no lookup value (NULL values included)."""
    keys = lookup_keys(lookup, lookup_column, None, HIT + "_key")
    return source.join(keys, F.col(column) == F.col(HIT + "_key"), "left_anti")


def duplicate_hits(source: DataFrame, key: Sequence[str], scope: str | None = None) -> DataFrame:
    """``source`` plus boolean ``HIT``: set on rows whose key repeats within ``scope``."""
    base = source if scope is None else source.where(F.expr(scope))
    return join_duplicate_hit(source, base, key, HIT)


def duplicate_keys(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with ``cnt`` rows each; NULL equals NULL."""
    return duplicate_key_counts(source, key).select(*key, F.col("cnt").cast("bigint").alias("cnt"))


def duplicate_versions(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repeated keys with the number of distinct whole rows among them.

    ``kind`` is ``copies`` when all rows of the key are identical, else
    ``conflict``.  Repeated keys are found first with a narrow aggregate; only
    their rows (a semi join, map-side when the key set is small enough to
    broadcast) are then grouped by key and whole row, which Spark combines on
    the map side.
    """
    aliases = [f"{HIT}_k{j}" for j in range(len(key))]
    repeated = duplicate_key_counts(source, key, aliases).select(*aliases)
    cond = functools.reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(key, aliases)]
    )
    rows = source.join(repeated, cond, "left_semi")
    whole = F.struct(*[F.col(c) for c in source.columns])
    versions = (
        rows.groupBy(*key, whole.alias("_row"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.sum("_n").cast("bigint").alias("cnt"), F.count(F.lit(1)).cast("bigint").alias("versions"))
    )
    return versions.select(
        *key,
        "cnt",
        "versions",
        F.when(F.col("versions") == 1, F.lit("copies")).otherwise(F.lit("conflict")).alias("kind"),
    )


def orphan_values(
    source: DataFrame,
    column: str,
    lookup: DataFrame,
    lookup_column: str,
    lookup_filter: str | None = None,
) -> DataFrame:
    """Distinct source values missing from the lookup, with ``row_count`` rows each.

    The source is first reduced to distinct values with counts, so the join
    runs on distinct values only.
    """
    values = source.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("row_count"))
    keys = lookup_keys(lookup, lookup_column, lookup_filter, HIT + "_key")
    left_type = values.schema["_v"].dataType
    if left_type == keys.schema[HIT + "_key"].dataType:
        cond = F.col("_v") == F.col(HIT + "_key")
    else:
        cond = F.col("_v").cast("string") == F.col(HIT + "_key").cast("string")
    return values.join(keys, cond, "left_anti").select(
        F.col("_v").cast("string").alias("src_value"), F.col("row_count").cast("bigint").alias("row_count")
    )


def top_values(rows: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The ``k`` most frequent values per group, ties by value (NULL first).

    Counts come from a grouped aggregate; the literal rank bound lets Spark
    keep only ``k`` candidates per group in each task before the shuffle.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy(group).orderBy(F.col("failures").desc(), F.col(value).asc_nulls_first())
    ranked = counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= F.lit(k))
    return ranked.select(group, value, F.col("failures").cast("bigint").alias("failures"), F.col("rnk").cast("int").alias("rnk"))
