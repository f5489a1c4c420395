"""How word use differs between the sources of a language, from exact counts.

A first pass over the documents counts in how many of them each word occurs and
keeps a language's frequent words.  They are dealt into shards of bounded size,
each a minimal perfect hash table with its words stored for verification.  In a
second pass every task gets the tables by broadcast and adds up the words of each
source in dense arrays, one slot per word; tables that together exceed the
broadcast limit are taken in turns, with a pass for each turn.  Divergences are
then sums over blocks of slots that hold all sources of a language.

Shares of words are whole billionths and divergences whole numbers, so results
are equal wherever and however often they are computed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.perfect_hash import PerfectHash
from tablecheck.llm.tables import read, settle

SHARD_WORDS = 1 << 17
BROADCAST_BYTES = 32 << 20

# Slots whose counts of all sources are compared at once.
BLOCK_SLOTS = 1 << 13

# So many counts wait in a task before they are added up or passed on.
_WAITING = 1 << 20
_DENSE = 1 << 25

# Letters A-Z in lower case; all else below 128 that is no letter parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

BILLION = 10**9


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII in a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Language, source and text of each row."""
    return zip(*(batch.column(i).cast(pa.binary()).to_pylist() for i in range(3)))


def _frequent(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, word)``, the word as bytes, held by at least ``min_documents`` documents of the language."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, some in counts.items():
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(some), pa.binary()), "word": pa.array(some.keys(), pa.binary()), "n": pa.array(some.values(), pa.int64())}
                )
            counts.clear()

        for batch in batches:
            for lang, _, text in _texts(batch):
                counts[lang].update(set(words(text)))
                if sum(map(len, counts.values())) > _WAITING:
                    yield from counted()
        yield from counted()

    found = docs.mapInArrow(held, "lang binary, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= min_documents).select(F.col("lang").cast("string").alias("lang"), "word")


def _tables(frequent: DataFrame) -> DataFrame:
    """The words as perfect hash tables: ``lang``, ``part``, ``parts`` of the language, ``levels`` and ``words`` by slot."""
    sizes = frequent.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_WORDS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        table = PerfectHash.build(rows["word"].tolist())
        first = rows.iloc[0]
        levels = [level.tobytes() for level in table.levels]
        return pd.DataFrame([(first["lang"], first["part"], first["parts"], levels, table.keys.to_pylist())], columns=["lang", "part", "parts", "levels", "words"])

    dealt = frequent.join(F.broadcast(sizes), "lang").withColumn("part", part)  # a row per language
    return dealt.groupBy("lang", "part").applyInPandas(built, "lang string, part int, parts int, levels array<binary>, words array<binary>")


def _counts(docs: DataFrame, tables: DataFrame) -> Iterator[DataFrame]:
    """``(lang, source, part, slot, n)`` for every slot that a source fills, in as many passes as the tables need."""
    spark = docs.sparkSession
    size = F.aggregate("words", F.lit(0).cast("bigint"), lambda n, w: n + F.octet_length(w) + 16)
    sizes = tables.select("lang", "part", size.alias("bytes")).orderBy("lang", "part").collect()  # a row per shard
    turns, taken = [[]], 0
    for lang, part, some in sizes:
        if turns[-1] and taken + some > BROADCAST_BYTES:
            turns.append([])
            taken = 0
        turns[-1].append((lang, part))
        taken += some
    for turn in turns:
        chosen = spark.createDataFrame(turn, "lang string, part int")
        rows = tables.join(F.broadcast(chosen), ["lang", "part"]).toArrow().to_pylist() if turn else []
        sent = spark.sparkContext.broadcast([(r["lang"].encode(), r["part"], r["parts"], r["levels"], r["words"]) for r in rows])
        yield docs.mapInArrow(_recount(sent), "lang binary, source binary, part int, slot int, n bigint").groupBy("lang", "source", "part", "slot").agg(F.sum("n").alias("n"))


def _recount(sent):
    """The second pass of a task."""

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(list)
        for lang, part, parts, levels, keys in sent.value:
            tables[lang].append((part, parts, PerfectHash(levels, pa.array(keys, pa.binary()))))
        waiting: dict[tuple, Counter] = defaultdict(Counter)
        dense: dict[tuple, np.ndarray] = {}

        def add_up() -> None:
            for (lang, source), some in waiting.items():
                known, times = list(some), np.fromiter(some.values(), np.int64, len(some))
                for part, _, table in tables[lang]:
                    slots = table.slots(known)
                    held = slots >= 0
                    own = dense.setdefault((lang, source, part), np.zeros(len(table), np.int64))
                    own[slots[held]] += times[held]
            waiting.clear()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source, part), counts in dense.items():
                slots = np.flatnonzero(counts)
                same = lambda value, kind: pa.array([value] * len(slots), kind)
                yield pa.RecordBatch.from_arrays(
                    [same(lang, pa.binary()), same(source, pa.binary()), same(part, pa.int32()), pa.array(slots, pa.int32()), pa.array(counts[slots])],
                    names=["lang", "source", "part", "slot", "n"],
                )
            dense.clear()

        for batch in batches:
            for lang, source, text in _texts(batch):
                if lang in tables:
                    waiting[lang, source].update(words(text))
            if sum(map(len, waiting.values())) > _WAITING:
                add_up()
                if sum(map(len, dense.values())) > _DENSE:
                    yield from passed_on()
        add_up()
        yield from passed_on()

    return recount


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) for count <= total < 9 * 10^15, by long division in 64 bits."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Triangular discrimination of two shares, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compared(cells: pd.DataFrame, blocks: pd.DataFrame, top: int) -> pd.DataFrame:
    """One block of a language's words: divergences of all sources there, and each source's most typical words."""
    if blocks.empty or cells.empty:
        return pd.DataFrame({c: [] for c in ("lang", "source", "part", "item", "value")})
    block = blocks.iloc[0]
    sources, keys = list(block["sources"]), block["words"]
    number = {s: i for i, s in enumerate(sources)}
    counts = np.zeros((len(sources), len(keys)), np.int64)
    counts[cells["source"].map(number).to_numpy(), cells["slot"].to_numpy() % BLOCK_SLOTS] = cells["n"]
    totals = np.array(block["totals"], np.int64) + 2 * block["all_words"]
    shares = share(counts + 2, totals[:, None])
    usual = share(counts.sum(axis=0) + 2, totals.sum() - 2 * block["all_words"] * (len(sources) - 1))
    found = []
    for i, source in enumerate(sources):
        sums = divergence(shares[i], shares).sum(axis=1)
        found += [(source, "pair", other, int(sums[j])) for j, other in enumerate(sources) if j != i]
        above = np.flatnonzero((counts[i] > 0) & (shares[i] > usual))
        values = divergence(shares[i, above], usual[above])
        if len(above) > top:
            least = np.partition(values, -top)[-top]
            above, values = above[values >= least], values[values >= least]
        best = sorted(zip((-values).tolist(), (keys[j] for j in above)))[:top]
        found += [(source, "term", key.decode(), -value) for value, key in best]
    out = pd.DataFrame(found, columns=["source", "part", "item", "value"])
    out.insert(0, "lang", block["lang"])
    return out


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and the words most typical of it.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty texts.
    A word counts if at least ``min_documents`` documents of its language hold it.
    Its share in a source is (count + 2) / (all counts + 2 * number of words).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has a row per other source of the language with the sum of the
    divergences of all words, 0 if no word counts.  Part ``term`` has the ``top``
    words that are more usual in the source than in its language.  Equal values
    are ranked by item.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    tables = settle(_tables(_frequent(docs, min_documents)))
    cells = None
    for some in _counts(docs, tables):
        some = settle(some.withColumns({"lang": F.col("lang").cast("string"), "source": F.col("source").cast("string")}))
        cells = some if cells is None else cells.unionByName(some)

    groups = settle(
        docs.select("lang", "source").distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
    )
    kept = tables.groupBy("lang").agg(F.sum(F.size("words")).alias("all_words"))
    listed = F.sort_array(F.collect_list(F.struct("source", "total")))
    langs = groups.groupBy("lang").agg(listed.alias("g")).select("lang", F.col("g.source").alias("sources"), F.col("g.total").alias("totals"))
    numbers = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / BLOCK_SLOTS).cast("int"))
    blocks = (
        tables.select("lang", F.col("part").alias("shard"), "words", F.explode(numbers).alias("block"))
        .withColumn("words", F.slice("words", F.col("block") * BLOCK_SLOTS + 1, F.lit(BLOCK_SLOTS)))
        .join(langs, "lang").join(kept, "lang")
    )
    cells = cells.withColumnRenamed("part", "shard").withColumn("block", F.floor(F.col("slot") / BLOCK_SLOTS).cast("int"))
    keys = ["lang", "shard", "block"]
    compared = settle(
        cells.groupBy(*keys).cogroup(blocks.groupBy(*keys))
        .applyInPandas(lambda c, b: _compared(c, b, top), "lang string, source string, part string, item string, value bigint")
    )
    others = groups.select("lang", F.col("source").alias("item"))
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.select("lang", "source", "part", "item", "value").withColumn("rank", F.row_number().over(order))
    return ranked(pairs.na.fill(0, ["value"]).withColumn("part", F.lit("pair"))).unionByName(
        ranked(compared.where("part = 'term'")).where(F.col("rank") <= top)
    )


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return source_divergence(read(spark, sf_dir, "documents"))
