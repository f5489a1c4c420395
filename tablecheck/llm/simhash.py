"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits: a bit is 1 if it is set in over half of the
hashes of the text's word shingles.  Two fingerprints link at a small number of
differing bits, and linked texts form groups.

The links are found exactly without comparing all pairs.  A fingerprint is cut
into segments.  If two fingerprints differ in at most ``r`` bits, one of ``m``
segments differs in at most ``r // m`` bits, so each fingerprint looks up the
small Hamming ball around each of its segments in a table of all segments, and
the full distance decides.  Equal fingerprints are joined before that, so exact
copies cost one row however many there are.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.components import components
from tablecheck.llm.tables import read, settle

BITS = 64
SEED = 42

# Shingles hashed at a time: bounds the memory that a very long text takes.
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends))
    ones = np.zeros(BITS, np.int64)
    while len(some := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint bigint)`` for every row."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("string")).alias("fingerprint"))


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` ones."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def links(distinct: DataFrame, max_bits: int, segments: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints in ``distinct(fingerprint)`` at ``max_bits`` or fewer bits.

    With ``max_bits = r * m + s`` for ``m`` segments, a pair in reach differs in
    at most ``r`` bits in one of the first ``s + 1`` segments, or in at most
    ``r - 1`` bits in one of the others.  A pair may appear once per segment.
    """
    if not 0 <= max_bits < BITS or not 2 <= segments <= BITS:
        raise ValueError("max_bits must lie in 0..63 and segments in 2..64")
    radius, wide = divmod(max_bits, segments)

    def keys(masks_of) -> DataFrame:
        found = []
        for i, (low, width) in enumerate(_segments(segments)):
            value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
            found += [F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(m)).alias("value")) for m in masks_of(i, width)]
        return distinct.select("fingerprint", F.inline(F.array(*found)))

    table = keys(lambda i, width: [0]).withColumnRenamed("fingerprint", "b")
    probes = keys(lambda i, width: _ball(width, radius if i <= wide else radius - 1)).withColumnRenamed("fingerprint", "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        probes.alias("p").join(
            table.alias("t"),
            (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value")) & (F.col("a") < F.col("b")) & near,
        ).select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint bigint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.  Null and empty texts have fingerprint 0 and link like
    any other.  Rows with a null id take part; a group of null ids only has a
    null component.  Repeated rows are returned as often as they occur.
    """
    marked = settle(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = settle(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(links(firsts.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = settle(roots.join(firsts, "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    reached = linked.join(groups, "root").select("fingerprint", "group_id")
    named = firsts.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group: those with the group's smallest id.

    Rows that repeat an id stay or go together.  Rows without an id stay.
    """
    gone = near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where("id <> component_id").select(F.col("id").alias(id_col))
    return docs.join(gone.distinct(), id_col, "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 4-word shingles, links at 4 or fewer bits."""
    found = near_duplicates(read(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
