"""Mixing sources to target weights, fitted to the word by subset sums.

Every source gets a target number of words: its weight's share of the budget,
but at most ``max_repeats`` times what it has; what a source can't take is
shared again among the others by weight.  A source's documents are taken whole:
as many full passes over all of them as fit, and then a selection for the rest.

The selection is planned on counts, not on documents.  Documents are counted by
exact length.  Most of the rest is spread over all lengths in proportion, so
that the selection keeps the source's mix of lengths; the last words are fitted
by a bounded-knapsack dynamic program over the counts that are left.  Which
documents of a length are taken is then decided by a seeded draw per id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.tables import read, settle

# Words of each source's selection left to the dynamic program.
FITTED_WORDS = 1 << 14

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, max_repeats: int = 3, budget: float | None = None) -> DataFrame:
    """``sizes(source, source_size, weight)`` with each source's ``target``; one row per source.

    Raising a common level ``x``, each source takes ``x * weight`` until it is
    full; the level at which all together take the budget is the largest one
    that any number of full sources implies.
    """
    full = max_repeats * F.col("source_size")
    fullest_first = Window.orderBy(full / F.col("weight"), "source")
    total = F.sum("source_size").over(Window.partitionBy()) if budget is None else F.lit(float(budget))
    full_before = F.coalesce(F.sum(full).over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    return (
        sizes.where("weight > 0")
        .withColumn("level", (total - full_before) / weight_left)
        .withColumn("target", F.least(full.cast("double"), level * F.col("weight")))
        .drop("level")
    )


def fit(sizes: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that they sum to ``budget``, or as near below it as can be.

    A bounded knapsack whose reachable sums are the bits of one integer.
    """
    taken = np.zeros(len(sizes), np.int64)
    usable = [i for i in np.argsort(sizes, kind="stable") if 0 < sizes[i] <= budget and available[i] > 0]
    if not usable:
        return taken
    goal = budget - budget % math.gcd(*(int(sizes[i]) for i in usable))
    mask, reach, steps = (1 << (goal + 1)) - 1, 1, []
    for i in usable:
        size, left, part = int(sizes[i]), min(int(available[i]), goal // int(sizes[i])), 1
        while left and not reach >> goal & 1:
            part = min(part, left)
            steps.append((i, part, reach))
            reach |= reach << part * size & mask
            left, part = left - part, 2 * part
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(sizes[i])
    return taken


def select_counts(sizes: np.ndarray, counts: np.ndarray, target: float, max_repeats: int) -> tuple[int, np.ndarray]:
    """Full passes over all documents, and how many documents of each size to take once more."""
    total = int((sizes * counts).sum())
    passes = min(max_repeats, int(target // total)) if total else 0
    extra = np.zeros(len(sizes), np.int64)
    rest = round(target - passes * total)
    if not total or passes == max_repeats or rest <= 0:
        return passes, extra
    if rest >= total:
        return passes + 1, extra
    share, carried = max(0, rest - FITTED_WORDS) / total, 0.0
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i]:
            carried += share * counts[i] * sizes[i]
            extra[i] = min(counts[i], int(carried // sizes[i]))
            carried -= extra[i] * sizes[i]
    return passes, extra + fit(sizes, counts - extra, rest - int((extra * sizes).sum()))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    seed: int = 42,
    max_repeats: int = 3,
    budget: float | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with the number of times the mix takes it.

    ``weights(source, weight)`` has a positive weight for each source to use;
    the null source is a source.  ``budget`` is the size of the mix, by default
    that of ``docs``.  Returns ``row`` (the row's columns as a struct), ``size``,
    ``source_size``, ``target`` (both of its source) and ``copies``.

    Rows without size are taken once: they cost nothing.  Rows of sources
    without a weight have a null target and no copies.  The same input and seed
    give the same mix; rows that share an id and a size are taken together.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) * F.lit(2.0**-53)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), draw.alias("draw")
    )
    lengths = settle(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weighed = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
    wanted = targets(weighed.select("t.source", "source_size", "weight"), max_repeats, budget)

    def plan(of_source: pd.DataFrame) -> pd.DataFrame:
        passes, extra = select_counts(
            of_source["size"].to_numpy(), of_source["n"].to_numpy(), float(of_source["target"].iloc[0]), max_repeats
        )
        return of_source.assign(passes=passes, extra=extra)

    source_type = docs.schema[source_col].dataType.simpleString()
    planned = settle(
        lengths.alias("l")
        .join(wanted.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
        .select("l.source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(plan, f"source {source_type}, size bigint, n bigint, source_size bigint, target double, passes int, extra bigint")
    )

    # The draw of the last document taken of a length: it lies within a few
    # standard deviations of the share taken, so only the draws there are gathered.
    share = F.col("extra") / F.col("n")
    width = 8 * F.sqrt((share * (1 - share) + 1 / F.col("n")) / F.col("n"))
    partial = planned.where("extra > 0 and extra < n").select("source", "size", "extra", (share - width).alias("low"), (share + width).alias("high"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source")) & (F.col(f"{a}.size") == F.col(f"{b}.size"))
    place = F.col("extra") - F.col("below")
    cuts = (
        rows.select("source", "size", "draw").alias("r")
        .join(partial.alias("p"), same("r", "p"))
        .groupBy("p.source", "p.size", "extra", "low", "high")
        .agg(
            F.count_if(F.col("draw") < F.col("low")).alias("below"),
            F.sort_array(F.collect_list(F.when(F.col("draw").between(F.col("low"), F.col("high")), F.col("draw")))).alias("near"),
        )
        .select(
            "source", "size",
            F.when(place <= 0, F.col("low")).when(place > F.size("near"), F.col("high")).otherwise(F.get("near", (place - 1).cast("int"))).alias("cut"),
        )
    )
    plan_rows = settle(
        planned.alias("p").join(cuts.alias("c"), same("p", "c"), "left")
        .select("p.*", F.when(F.col("extra") == F.col("n"), F.lit(1.0)).when(F.col("extra") == 0, F.lit(-1.0)).otherwise(F.col("cut")).alias("cut"))
    )
    copies = F.when(F.col("r.size") == 0, F.lit(1)).otherwise(F.col("passes") + (F.col("draw") <= F.col("cut")).cast("int"))
    return rows.alias("r").join(plan_rows.alias("p"), same("r", "p"), "left").select(
        "row", "r.size", "source_size", "target", F.when(F.col("target").isNull(), F.lit(0)).otherwise(copies).alias("copies")
    )


def cycling_weights(docs: DataFrame, cycle: int = 3, source_col: str = "source") -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code-point order, null last; one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select(F.col(source_col).alias("source")).distinct().withColumn("weight", (place - 1) % cycle + 1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes, its sources weighing 1, 2, 3 and so on."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", words(F.col("text")).alias("size"))
    return mix(docs, cycling_weights(docs), F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The rows of a mix of ``docs`` as large as ``docs``, with cycling weights; a row taken twice appears twice."""
    mixed = mix(docs, cycling_weights(docs), words(F.col("text")), seed)
    return mixed.select(F.inline(F.array_repeat("row", F.col("copies"))))
