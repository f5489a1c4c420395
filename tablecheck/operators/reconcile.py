"""Finding where a copy of a table differs from its source.

Rows fall into ranges by the hash of their key.  Each range has a checksum, the
sum of its rows' digests, which no order of rows changes.  Only ranges whose
checksums differ are looked at more closely: first in finer ranges, then row by
row.  Equal tables are thus compared by a few numbers, and the rows that are
shuffled are about as many as those that differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.digests import digest
from ..sources.warehouse import settled

# Bits of the key's hash that name a range, at each level.
LEVELS = (12, 24)

# Differing ranges beyond this number narrow nothing down, so their rows are compared at once.
MOST_RANGES = 100_000


def _range(bits: int) -> Column:
    return F.shiftrightunsigned("_place", 64 - bits)


def _differing(rows: DataFrame, bits: int) -> DataFrame:
    """The ranges in which the two sides' checksums or numbers of rows differ."""
    low = lambda part: F.col("_row")[part].bitwiseAND(F.lit(0xFFFFFFFF))
    high = lambda part: F.shiftrightunsigned(F.col("_row")[part], 32)
    sums = [F.sum(F.col("_sign") * half(part)).alias(f"{part}{i}") for part in "ab" for i, half in enumerate((low, high))]
    changed = " OR ".join(f"{part}{i} <> 0" for part in "ab" for i in (0, 1))
    return rows.groupBy(_range(bits).alias("range")).agg(F.sum("_sign").alias("rows"), *sums).where(f"rows <> 0 OR {changed}").select("range")


def reconcile(source: DataFrame, copy: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys whose rows, repeats counted, aren't the same in ``source`` and ``copy``.

    Returns the key columns, ``source_rows``, ``copy_rows`` and
    ``changed_columns``: in table order, those whose set of values for the key
    differs; none where one side lacks the key or only repeats differ.  Values
    compare exactly, NULL equals NULL.  Both tables must have the same columns.
    """
    if source.columns != copy.columns:
        raise ValueError("source and copy must have the same columns")
    columns = source.columns

    def side(df: DataFrame, sign: int) -> DataFrame:
        whole = digest(*[F.col(f"`{c}`") for c in columns])
        return df.select("*", digest(*[F.col(c) for c in key])["a"].alias("_place"), whole.alias("_row"), F.lit(sign).alias("_sign"))

    rows = side(source, 1).unionByName(side(copy, -1))
    for bits in LEVELS:
        ranges = settled(_differing(rows, bits))
        if ranges.count() > MOST_RANGES:
            break
        rows = rows.join(F.broadcast(ranges), _range(bits) == F.col("range"), "left_semi")

    cells = F.array(*[digest(F.col(f"`{c}`")) for c in columns])
    count = lambda sign: F.count_if(F.col("_sign") == sign)
    versions = settled(rows.groupBy(*key, cells.alias("_cells")).agg(count(1).alias("in_source"), count(-1).alias("in_copy")))
    per_key = versions.groupBy(*key).agg(
        F.sum("in_source").alias("source_rows"), F.sum("in_copy").alias("copy_rows"), F.max(F.col("in_source") != F.col("in_copy")).alias("_differs")
    )
    # A value held by one side only changes its column.
    held = versions.select(*key, F.posexplode("_cells").alias("_column", "_value"), "in_source", "in_copy").groupBy(*key, "_column", "_value").agg(
        (F.sum("in_source") > 0).alias("s"), (F.sum("in_copy") > 0).alias("c")
    )
    names = F.array(*[F.lit(c) for c in columns])
    changed = held.where("s <> c").groupBy(*key).agg(F.sort_array(F.collect_set("_column")).alias("_changed"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    both = (F.col("source_rows") > 0) & (F.col("copy_rows") > 0) & F.col("_changed").isNotNull()
    return per_key.where("_differs").alias("k").join(changed.alias("c"), same, "left").select(
        *[F.col(f"k.{c}") for c in key], "source_rows", "copy_rows",
        F.when(both, F.transform("_changed", lambda i: names[i])).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
