"""Sharding by extendible hashing.

A row's key is a string of hash bits, and a shard is a prefix of keys.  All rows
start in one shard; only a shard above the byte limit is split on one more bit,
until every shard fits.  The splits are planned on byte counts of key prefixes,
twelve bits at a time, so rows are read again only where shards are still too
large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tables import read, settle

# Bits of a key: most from the row's id, the last from its place in the input,
# which tell apart rows that share an id.
ID_BITS, PLACE_BITS = 36, 24
KEY_BITS = ID_BITS + PLACE_BITS
BITS_AT_ONCE = 12


def assign_shards(docs: DataFrame, max_bytes: int, size: Column, id_col: str = "doc_id") -> DataFrame:
    """``(id, bytes, shard, shard_bytes)`` for every row; ``shard`` is the prefix in binary digits.

    ``size`` gives a row's bytes; null counts 0.  A shard exceeds ``max_bytes``
    only if it is a single row that does.  The prefix is empty if everything
    fits one shard.  Shards cover all keys: an empty prefix next to a full one
    has no row and is not listed.
    """
    top = lambda of, bits: F.shiftrightunsigned(of, 64 - bits)
    key = F.shiftleft(top(F.xxhash64(F.col(id_col)), ID_BITS), PLACE_BITS).bitwiseOR(top(F.xxhash64(F.monotonically_increasing_id()), PLACE_BITS))
    rest = settle(docs.select(F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("bigint").alias("bytes"), key.alias("key")))
    placed = []
    for depth in range(0, KEY_BITS, BITS_AT_ONCE):
        reached = depth + BITS_AT_ONCE
        rest = rest.withColumn("prefix", F.shiftright("key", KEY_BITS - reached))
        counted = settle(rest.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
        levels = counted.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(reached)))).withColumn(
            "start", F.expr(f"shiftright(prefix, {reached} - depth)")
        )
        sums = levels.groupBy("depth", "start").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == KEY_BITS)
        shallowest = (
            levels.select("prefix", "depth", "start")
            .join(sums.where(fits).drop("n"), ["depth", "start"])
            .groupBy("prefix")
            .agg(F.min(F.struct("depth", "start", "shard_bytes")).alias("shard"))
        )
        directory = settle(counted.select("prefix").join(shallowest, "prefix", "left"))
        joined = rest.join(directory, "prefix")
        digits = F.expr("CASE WHEN shard.depth = 0 THEN '' ELSE lpad(bin(shard.start), shard.depth, '0') END")
        placed.append(joined.where("shard is not null").select("id", F.col("bytes"), digits.alias("shard"), "shard.shard_bytes"))
        if directory.where("shard is null").isEmpty():
            break
        rest = settle(joined.where("shard is null").select("id", "bytes", "key"))
    return reduce(DataFrame.unionByName, placed)


# Bytes of text in a shard of the document table.
SHARD_BYTES = 64 << 20


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each."""
    return assign_shards(read(spark, sf_dir, "documents"), SHARD_BYTES, F.octet_length("text")).withColumnRenamed("id", "doc_id")
