"""The prefix trie of all conversations: where they begin alike, and what sharing that saves.

Conversations become sequences of turn digests; equal sequences count as one with
several members.  In the order of their turns, sequences are cut into shards of
bounded size.  Each shard numbers its turns densely, packs them into a
double-array trie and walks it for the nodes' figures.

Only nodes on a shard's border can continue in another shard.  Each shard also
gets the last sequence before it and the first after it, without members, so it
knows which of its nodes began earlier and which leaves go on.  That makes all
figures of a node sums over its shards, and one aggregate merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.double_array import DoubleArray
from tablecheck.llm.tables import broadcast_below, settle

SHARD_TURNS = 1 << 18
BROADCAST_ROWS = 500_000

_NODES = (
    "key string, parent_key string, parent_id bigint, conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def _end_digests(members: DataFrame) -> DataFrame:
    """``(sequence, ends_sha256)``: the digest of each sequence's conversation ids, ascending, joined by commas.

    Rows of a sequence come sorted and are digested as they pass, so a sequence
    of very many conversations takes no more memory than any other.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            runs, ids, start = pc.run_end_encode(batch.column(0)), batch.column(1).cast(pa.string()).to_pylist(), 0
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                some = ",".join(ids[start:end]).encode()
                if key == current:
                    digest.update(b"," + some)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(some)
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["sequence", "ends_sha256"])
            done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["sequence", "ends_sha256"])

    ordered = members.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    return ordered.mapInArrow(digested, "sequence string, ends_sha256 string")


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard; those on its borders have keys, by which shards are merged."""
    turns = [list(t) for t in rows["turns"]]
    lengths = np.array([len(t) for t in turns], np.int64)
    digests, items = np.unique(np.array([d for t in turns for d in t], object), return_inverse=True)
    trie = DoubleArray(items + 1, lengths)
    sizes = np.array([s for some in rows["sizes"] for s in some], np.int64)
    members, ids, side = (rows[c].to_numpy() for c in ("members", "first_id", "side"))

    size = len(trie.check)
    depth, text_bytes, convs = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    least = np.full(size, np.iinfo(np.int64).max)
    ends = np.full(size, None, object)
    keys = np.full(size, None, object)
    earlier = np.zeros(size, bool)
    chain: dict[int, bytes] = {}
    levels = []
    for d, active, nodes in trie.walk():
        own = side[active] == 0
        depth[nodes] = d
        if d:
            text_bytes[nodes] = sizes[trie.starts[active] + d - 1]
        np.add.at(convs, nodes[own], members[active[own]])
        np.minimum.at(least, nodes[own], ids[active[own]])
        last = own & (lengths[active] == d)
        ends[nodes[last]] = rows["ends_sha256"].to_numpy()[active[last]]
        for i, node in zip(active[~own], nodes[~own]):  # two sequences at most
            chain[i] = hashlib.sha256(chain[i] + turns[i][d - 1].encode()).digest() if d else b""
            keys[node] = f"{d} {chain[i].hex()}"
            earlier[node] |= side[i] < 0
        levels.append(np.unique(nodes))
    childless = np.ones(size, bool)
    childless[trie.check[np.concatenate(levels[1:])] if len(levels) > 1 else []] = False

    begun = (convs > 0) & ~earlier  # nodes that no earlier shard has
    saved = np.where(convs > 0, convs - begun, 0) * text_bytes
    leaves = ((convs > 0) & childless).astype(np.int64)
    children = np.zeros(size, np.int64)
    for nodes in reversed(levels[1:]):
        for total, part in ((saved, saved), (leaves, leaves), (children, begun.astype(np.int64))):
            np.add.at(total, trie.check[nodes], part[nodes])
    held = np.concatenate(levels)
    held = held[convs[held] > 0]
    parents = trie.check[held]
    root = held == 0
    return pd.DataFrame({
        "key": keys[held], "parent_key": np.where(root, None, keys[parents]),
        "parent_id": pd.array(np.where(root, 0, least[parents]), "Int64"), "conv_id": least[held], "depth": depth[held], "n_convs": convs[held],
        "n_children": children[held], "n_leaves": leaves[held], "saved_tokens": saved[held], "ends_sha256": ends[held],
    })


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` that have no turns.  A node
    stands for all conversations that begin with the same ``depth`` turns, and is
    named by the smallest of them.  Returns ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of text that need no second computation when nodes
    below and at this one are computed once) and ``ends_sha256``, a digest of the
    conversations that end here.

    Null roles and texts are empty.  Turns are ordered with null first, equal ones
    by digest; rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("t")
    )
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(said.schema["t"].dataType).alias("t"))
        said = said.unionByName(silent)
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    members = settle(
        ordered.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.size").alias("sizes")).withColumn("sequence", F.md5(F.array_join("turns", "")))
    )
    if members.isEmpty():
        return _named(members.sparkSession.createDataFrame([], _NODES), members.sparkSession.createDataFrame([], _NODES))

    distinct = members.groupBy("sequence", "turns", "sizes").agg(F.count("*").alias("members"), F.min("conv_id").alias("first_id"))
    total = members.agg(F.sum(F.size("turns") + 1)).first()[0]
    sequences = settle(
        distinct.join(_end_digests(members), "sequence")
        .repartitionByRange(max(1, -(-total // SHARD_TURNS)), "turns").withColumn("shard", F.spark_partition_id()).withColumn("side", F.lit(0))
    )
    # The sequences next to each shard, without members.
    in_order = Window.orderBy("shard")  # a row per shard
    borders = sequences.groupBy("shard").agg(F.min(F.struct("turns", "sizes")).alias("first"), F.max(F.struct("turns", "sizes")).alias("last"))
    none = F.lit(0).cast("bigint")
    neighbours = borders.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    beside = neighbours.select("shard", F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias("side", "s")).where("s is not null")
    beside = beside.select("shard", "side", "s.turns", "s.sizes", none.alias("members"), none.alias("first_id"))
    shards = sequences.drop("sequence").unionByName(beside, allowMissingColumns=True)
    nodes = settle(shards.groupBy("shard").applyInPandas(_nodes, _NODES))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = settle(
        nodes.where("key is not null").groupBy("key").agg(
            F.max("parent_key").alias("parent_key"), F.min("parent_id").alias("parent_id"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            *sums, F.max("ends_sha256").alias("ends_sha256"),
        )
    )
    return _named(nodes.where("key is null").unionByName(shared), shared)


def _named(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Nodes with their parent's final name."""
    parents = broadcast_below(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_id")), BROADCAST_ROWS)
    parent = F.when(F.col("depth") > 0, F.coalesce("shared_id", "parent_id"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
