"""Proposing the intended lookup value for a misspelt one.

Two texts that differ by one inserted, deleted or replaced character become equal
when each loses at most one character, and likewise for two.  So both sides are
indexed by what is left after deletions; only texts that share such a rest are
compared, and no text meets the whole lookup.  Most misspelt values are one
character off, so two deletions are tried only for values that found nothing nearer.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import settled

FARTHEST = 2


def _rests(text: Column, deletions: int) -> Column:
    """Digests of ``text`` without any choice of at most so many characters."""

    def shortened(texts: Column) -> Column:
        without = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without))))

    texts = functools.reduce(lambda t, _: shortened(t), range(deletions), F.array(text))
    return F.transform(texts, lambda t: F.xxhash64(t))


def _nearest(asked: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """For each ``text`` of ``asked`` with a text of ``known`` in reach: ``distance``, ``candidates`` and ``suggestion``."""
    rests = lambda df: df.select("text", F.explode(_rests(F.col("text"), distance)).alias("rest"))
    pairs = rests(asked).join(rests(known).withColumnRenamed("text", "known"), "rest").select("text", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "known", distance)).where("distance >= 0")
    # Of the nearest texts, all spellings in the lookup count.
    spelt = near.join(known.withColumnRenamed("text", "known"), "known").groupBy("text", "distance")
    counted = spelt.agg(F.sum("spellings").alias("candidates"), F.min("value").alias("value"))
    best = counted.groupBy("text").agg(F.min(F.struct("distance", "candidates", "value")).alias("best"))
    return best.select("text", "best.distance", "best.candidates", F.when(F.col("best.candidates") == 1, F.col("best.value")).alias("suggestion"))


def suggest_values(rows: DataFrame, column: str, lookup: DataFrame, lookup_column: str, farthest: int = FARTHEST) -> DataFrame:
    """``rows`` with the nearest value of the lookup: ``distance``, ``candidates`` and ``suggestion``.

    The distance is the number of characters to insert, delete or replace, letter
    case and surrounding spaces aside; values farther than ``farthest`` (0 to 2)
    have none.  ``candidates`` counts the lookup values at the smallest distance;
    only a single one is suggested, as the lookup spells it.  NULL values have no
    candidates.
    """
    if not 0 <= farthest <= 2:
        raise ValueError("farthest must be 0, 1 or 2")
    plain = lambda c: F.lower(F.trim(F.col(c)))
    values = lookup.select(F.col(lookup_column).alias("value")).where("value IS NOT NULL").distinct()
    known = settled(values.groupBy(plain("value").alias("text")).agg(F.count(F.lit(1)).alias("spellings"), F.min("value").alias("value")))
    open_ = settled(rows.select(plain(column).alias("text")).where("text IS NOT NULL").distinct())
    found = []
    for distance in range(min(farthest, 1), farthest + 1):
        found.append(settled(_nearest(open_, known, distance)))
        open_ = settled(open_.join(found[-1], "text", "left_anti"))
        if open_.isEmpty():
            break
    nearest = functools.reduce(DataFrame.unionByName, found).withColumnRenamed("text", "_text")
    return rows.join(nearest, plain(column) == F.col("_text"), "left").drop("_text").withColumn("candidates", F.coalesce("candidates", F.lit(0).cast("bigint")))
