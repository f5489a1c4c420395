"""Exact BM25 top-k search with block-max pruning.

Documents are dealt into shards of bounded size.  Each shard builds an inverted
index whose postings are cut into blocks of neighbouring documents, with each
term's largest contribution per block.

A shard first bounds the scores of its documents for many queries at once, in
single precision.  Documents whose bound misses the k-th best score found so far
are skipped, and with them most shards for most queries.  The few others are
scored exactly.  Where many documents are left, as among copies, the sums of the
blocks' maxima bound every block: the most promising blocks are scored first, and
of the others only those whose bound reaches the k-th best score so far.  Words
found in many documents would let no block be skipped; their part of the score is
computed for all documents of the shard at once.  Scores use the collection's own
statistics, so the best of all shards' results are exactly the best of the whole
collection.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.tables import read, settle
from tablecheck.sources.warehouse import shared_folder

K1, B = 1.2, 0.75

BLOCK_DOCUMENTS = 32
SHARD_DOCUMENTS = 4096
GROUP_BYTES = 32 << 20  # of queries broadcast at a time

# A word is common when at least one document in this many holds it.
COMMON = 16

BATCH_QUERIES, BATCH_POSTINGS = 128, 1 << 20  # bounded at a time
MATRIX_WORDS = 1024  # the commonest ones; sums of so many in single precision are off by less than ROUNDING
ROUNDING = 1e-3


def terms(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, in order; none for null."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


ARRAYS = ("lengths", "doc", "count", "run", "terms", "term_run")


def index_arrays(documents: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The inverted index of some documents, given as arrays of terms; see ``ARRAYS``.

    Postings (``doc`` and ``count``) are ordered by term and document.  ``run``
    has the first posting of each term in each block, and ``term_run`` the first
    run of each of ``terms``.
    """
    lengths = np.array([len(d) for d in documents], np.int64)
    term = np.concatenate([np.zeros(0, np.int64), *documents])
    doc = np.repeat(np.arange(len(documents)), lengths)
    order = np.argsort(term, kind="stable")  # documents of a term stay in order
    term, doc = term[order], doc[order]
    first = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])][: len(term)])
    count = np.diff(np.r_[first, len(term)])
    term, doc = term[first], doc[first]
    block = doc // BLOCK_DOCUMENTS
    run = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])][: len(term)])
    terms, term_run = np.unique(term[run], return_index=True)
    return tuple(a.astype("i4") for a in (lengths, doc, count, run)) + (terms, term_run.astype("i4"))


class Queries:
    """Some queries, given as rows of id, terms, weights and whether each term is common."""

    def __init__(self, rows: list[tuple]):
        ids, terms, weights, common = zip(*rows)
        self.ids = list(ids)
        self.start = np.cumsum([0, *map(len, terms)])
        self.terms, word = np.unique(np.concatenate(terms), return_inverse=True)
        self.word, self.weight, self.common = word.astype("i4"), np.concatenate(weights), np.concatenate(common)

    def words(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One query's terms, weights and common terms."""
        own = slice(self.start[number], self.start[number + 1])
        return self.terms[self.word[own]], self.weight[own], self.common[own]


class Shard:
    """The inverted index of some documents, from the arrays of :func:`index_arrays`."""

    def __init__(self, arrays: Sequence[np.ndarray], mean_length: float):
        lengths, self.doc, count, self.run, self.terms, self.term_run = arrays
        self.documents, self.blocks = len(lengths), -(-len(lengths) // BLOCK_DOCUMENTS)
        self.impact = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[self.doc] / max(mean_length, 1e-9)))
        self.run_most = np.maximum.reduceat(self.impact, self.run) if len(self.run) else np.zeros(0)
        self.run_end = np.r_[self.run[1:], len(self.doc)][: len(self.run)]
        self.run_block = self.doc[self.run] // BLOCK_DOCUMENTS
        self.term_run_end = np.r_[self.term_run[1:], len(self.run)][: len(self.terms)]
        self.first = self.run[self.term_run].astype("i8")
        self.held = np.diff(np.r_[self.first, len(self.doc)])  # documents with each term
        by_doc = np.argsort(self.doc.astype("u2") if self.documents < 1 << 16 else self.doc, kind="stable")
        self.doc_terms, self.doc_impacts = np.repeat(np.arange(len(self.terms), dtype="i4"), self.held)[by_doc], self.impact[by_doc]
        self.doc_first = np.r_[0, np.cumsum(np.bincount(self.doc, minlength=self.documents))]
        self.asked = np.zeros(len(self.terms))
        self.common_impacts: dict[int, np.ndarray] = {}

    def find(self, asked: Queries, needed: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query that has any: its number, the ``k`` best documents that score what it ``needed``, and their scores."""
        for number, docs in self.within_reach(asked, needed, k):
            if len(docs) > 4 * k:
                docs, scores = self.best(*asked.words(number), k, needed[number])
            else:
                scores = self.scores(docs, *asked.words(number))
                order = np.argsort(-scores, kind="stable")[:k]
                order = order[scores[order] >= needed[number] * (1 - 1e-9)]
                docs, scores = docs[order], scores[order]
            if len(docs):
                yield number, docs, scores

    def within_reach(self, asked: Queries, needed: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """The numbers of queries, each with the documents that may be among its ``k`` best and score what it ``needed``.

        Common words are summed as a product of matrices, the others posting by posting.
        """
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, asked.terms), len(self.terms) - 1)
        first, held = self.first[at], np.where(self.terms[at] == asked.terms, self.held[at], 0)
        dense = np.flatnonzero(held * COMMON >= self.documents)
        dense = dense[np.argsort(-held[dense])[:MATRIX_WORDS]]
        row = np.full(len(at), -1)
        row[dense] = np.arange(len(dense))
        matrix, postings = np.zeros((len(dense), self.documents), "f4"), _ranges(first[dense], first[dense] + held[dense])
        matrix[np.repeat(row[dense], held[dense]), self.doc[postings]] = self.impact[postings]
        held[dense] = 0
        batch = np.arange(len(asked.ids)) // BATCH_QUERIES + np.r_[0, np.cumsum(held[asked.word])][asked.start[1:]] // BATCH_POSTINGS
        cuts = np.flatnonzero(np.diff(batch, prepend=-1, append=-1))
        least = np.maximum(needed * (1 - ROUNDING), np.finfo("f4").tiny).astype("f4")
        for begin, end in zip(cuts, cuts[1:]):
            own = slice(asked.start[begin], asked.start[end])
            word, weight = asked.word[own], asked.weight[own]
            query = np.repeat(np.arange(end - begin), np.diff(asked.start[begin : end + 1]))
            common = row[word] >= 0
            weights = np.zeros((end - begin, len(dense)), "f4")
            weights[query[common], row[word[common]]] = weight[common]
            times, postings = held[word], _ranges(first[word], first[word] + held[word])
            place, part = np.repeat(query * self.documents, times), np.repeat(weight, times)
            place += self.doc.take(postings)
            part *= self.impact.take(postings)
            scores = weights @ matrix
            scores += np.bincount(place, part, scores.size).reshape(scores.shape)
            reached = scores >= least[begin:end, None]
            for i in np.flatnonzero(reached.any(axis=1)):
                docs = np.flatnonzero(reached[i])
                if len(docs) > k:
                    some = scores[i, docs]
                    docs = docs[some >= np.partition(some, -k)[-k] * (1 - ROUNDING)]
                yield int(begin + i), docs

    def scores(self, docs: np.ndarray, query: np.ndarray, weights: np.ndarray, common: np.ndarray) -> np.ndarray:
        """The scores of some documents, summed in the order of :meth:`best`, so that equal texts get equal scores."""
        at, weights, common = self.known(query, weights, common)
        first, end = self.doc_first[docs], self.doc_first[docs + 1]
        doc, own = np.repeat(np.arange(len(docs)), end - first), _ranges(first, end)
        scores, term, impact = np.zeros(len(docs)), self.doc_terms[own], self.doc_impacts[own]
        for some in (common, ~common):
            self.asked[at[some]] = weights[some]
            scores += np.bincount(doc, self.asked[term] * impact, len(docs))
            self.asked[at[some]] = 0
        return scores

    def known(self, query: np.ndarray, weights: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places in ``terms`` of a query's terms that occur here, with their weights and whether they are common."""
        at = np.searchsorted(self.terms, query)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == query[known]
        return at[known], weights[known], common[known]

    def impacts(self, at: int) -> np.ndarray:
        """One term's contribution to every document, kept for the next query."""
        if at not in self.common_impacts:
            held = slice(self.run[self.term_run[at]], self.run_end[self.term_run_end[at] - 1])
            self.common_impacts[at] = np.bincount(self.doc[held], self.impact[held], self.documents)
        return self.common_impacts[at]

    def best(self, query: np.ndarray, weights: np.ndarray, common: np.ndarray, k: int, needed: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``needed``, the first of equal ones, and their scores."""
        at, weights, common = self.known(query, weights, common)
        scores, part = np.zeros(self.documents), np.empty(self.documents)
        for i, weight in zip(at[common], weights[common]):
            scores += np.multiply(self.impacts(i), weight, out=part)
        at, weights = at[~common], weights[~common]
        runs = _ranges(self.term_run[at], self.term_run_end[at])
        weight = np.repeat(weights, self.term_run_end[at] - self.term_run[at])
        blocks = self.run_block[runs]
        bound = np.maximum.reduceat(scores, np.arange(0, self.documents, BLOCK_DOCUMENTS))
        bound = bound + np.bincount(blocks, weight * self.run_most[runs], self.blocks)

        def score(chosen: np.ndarray) -> None:
            own = chosen[blocks]
            some = runs[own]
            postings = _ranges(self.run[some], self.run_end[some])
            weight_of = np.repeat(weight[own], self.run_end[some] - self.run[some])
            scores[:] += np.bincount(self.doc[postings], weight_of * self.impact[postings], self.documents)

        promising = np.zeros(self.blocks, bool)
        promising[np.argsort(-bound)[: 1 + -(-k // BLOCK_DOCUMENTS)]] = True
        score(promising)
        kth = lambda: max(needed * (1 - 1e-9), np.partition(scores, -k)[-k] if k <= self.documents else 0.0)
        score(~promising & (bound > 0) & (bound >= kth() * (1 - 1e-9)))
        least = kth()
        found = np.flatnonzero((scores > 0) & (scores >= least))
        found = found[np.argsort(-scores[found], kind="stable")[:k]]
        return found, scores[found]


def _store_index(docs: DataFrame, shards: int, path: str) -> int:
    """Write one row per shard, its documents' ids in order and the arrays of its index; returns the number of rounds."""
    id_type = docs.schema["id"].dataType.simpleString()

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", na_position="first")
        arrays = [a.tobytes() for a in index_arrays(list(rows["terms"]))]
        return pd.DataFrame([(max(0, int(rows["shard"].iloc[0] + 1).bit_length() - 3), rows["id"].tolist(), *arrays)], columns=["round", "ids", *ARRAYS])

    # By ranges, about one shard a partition: a task holds one index at a time.
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("id", F.size("terms")), F.lit(shards)).cast("int")).repartitionByRange(shards, "shard")
    schema = f"round int, ids array<{id_type}>, " + ", ".join(f"{name} binary" for name in ARRAYS)
    dealt.groupBy("shard").applyInPandas(built, schema).write.partitionBy("round").option("compression", "zstd").parquet(path)
    return max(1, shards.bit_length() - 2)


def _groups(queries: DataFrame) -> Iterator[Queries]:
    """The queries in groups of at most ``GROUP_BYTES``.

    The driver holds one group at a time.
    """
    size = F.sum(17 * F.size("terms") + 64).over(Window.partitionBy("part").orderBy("query_id").rowsBetween(Window.unboundedPreceding, 0))
    parts = max(1, math.ceil((queries.agg(F.sum(17 * F.size("terms") + 64)).first()[0] or 0) / (4 * GROUP_BYTES)))
    dealt = settle(
        queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")).withColumn("group", F.floor(size / GROUP_BYTES).cast("int"))
    )
    for part, group in dealt.select("part", "group").distinct().orderBy("part", "group").collect():  # a row per group
        rows = dealt.where((F.col("part") == part) & (F.col("group") == group)).select("query_id", "terms", "weights", "common").toPandas()
        yield Queries([(q, np.array(t, np.int64), np.array(w), np.array(c, bool)) for q, t, w, c in rows.itertuples(index=False)])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best rows of ``docs`` for each of ``queries(query_id, text)``: ``query_id``, id, ``score`` and ``rank``.

    Every word of a query counts as often as it occurs.  Equal scores are ranked
    by id.  Rows that share no word with a query are never found, so null and
    empty texts neither find nor are found.  Rows that repeat are found each.

    Each shard's index is stored once in the shared folder.  Queries go to the
    shards by broadcast, in groups of bounded size and in rounds of 7, 8, 16, ...
    shards: a round returns only what reaches the k-th best score of those before.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    query_type = queries.schema["query_id"].dataType.simpleString()
    indexed = docs.select(F.col(id_col).alias("id"), terms(F.col(text_col)).alias("terms"))
    total, mean_length = docs.select(F.size(terms(F.col(text_col))).alias("n")).agg(F.count("*"), F.avg("n")).first()
    path = f"{shared_folder(spark)}/search-{uuid.uuid4().hex}"
    rounds = _store_index(indexed, max(1, math.ceil(total / SHARD_DOCUMENTS)), path)

    asked = settle(
        queries.select("query_id", F.explode(terms(F.col("text"))).alias("term")).groupBy("query_id", "term").agg(F.count("*").alias("times"))
    )
    known = indexed.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    common = F.col("n") * COMMON >= total  # alike in all shards, so that equal texts get equal scores
    weighed = settle(
        asked.join(known, "term")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight"), common.alias("common")))).alias("words"))
        .select("query_id", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights"), F.col("words.common").alias("common"))
    )

    def finder(sent, needed):
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for ids, *arrays in rows.itertuples(index=False):
                    kinds = ("i8" if name == "terms" else "i4" for name in ARRAYS)
                    shard, ids = Shard([np.frombuffer(a, kind) for a, kind in zip(arrays, kinds)], mean_length or 0.0), np.array(ids)
                    least = np.array([needed.value.get(query, 0.0) for query in sent.value.ids])
                    best = list(shard.find(sent.value, least, k))
                    if best:
                        numbers, places, scores = zip(*best)
                        queries = np.repeat(np.array(sent.value.ids)[list(numbers)], [len(p) for p in places])
                        yield pd.DataFrame({"query_id": queries, "id": ids[np.concatenate(places)], "score": np.concatenate(scores)})

        return found

    schema = f"query_id {query_type}, id {id_type}, score double"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    index = spark.read.schema(f"ids array<{id_type}>, " + ", ".join(f"{name} binary" for name in ARRAYS) + ", round int").parquet(path)
    results = none = spark.createDataFrame([], f"{schema}, rank int")
    for group in _groups(weighed):
        sent, needed, best = spark.sparkContext.broadcast(group), {}, none
        for number in range(rounds):
            some = index.where(F.col("round") == number).drop("round").mapInPandas(finder(sent, spark.sparkContext.broadcast(needed)), schema)
            best = settle(best.drop("rank").unionByName(some).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
            needed = dict(best.where(F.col("rank") == k).select("query_id", "score").collect())  # a row per query of the group
        results = results.unionByName(best)
    return results


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document's whole text."""
    docs = read(spark, sf_dir, "documents")
    queries = docs.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries).withColumnRenamed("id", "doc_id")
