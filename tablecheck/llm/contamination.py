"""Finding passages of test items in training documents by a positional inverted index.

Test items are cut into windows of consecutive words.  The index stores where
the windows' rarest words stand in the documents: each posting has the word, the
document and the position.  A position less the word's place in its test item is
the place where the whole item would begin, so a window can only occur where the
lists of its two rarest words, adjusted that way, agree.  Postings of a window's
rarest word also keep the words around them; the full window is compared with
those, and no document is read again.

Words are the same everywhere: runs of digits, letters and characters beyond
ASCII, with A-Z in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tables import broadcast_below, read, settle

WINDOW_WORDS = 10

# Tables made from the test items are broadcast up to so many rows.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Naming the characters that belong to words is several times faster than naming the others.
    return F.regexp_extract_all(lower, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), F.lit(0))


def _windows(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``(item, at, words, rarest, second)`` for each window of ``items(item, words)`` whose words all occur.

    ``rarest`` and ``second`` are structs of a word's count in the documents, its
    place in the item, and the word.  A window of one word has it as both.
    """
    placed = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    last = F.greatest(F.col("n") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - window + 1, F.lit(0)), F.least("place", last))
    held = placed.join(counts, "word", "left").select("item", "place", "word", F.coalesce("count", F.lit(0)).alias("count"), F.explode(starts).alias("at"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "place", "word")))  # at most ``window`` words
    found = held.groupBy("item", "at").agg(in_order.alias("words"), by_rarity.alias("rare"))
    rare = F.col("rare")
    return found.where(rare[0]["count"] > 0).select(
        "item", "at", "words", rare[0].alias("rarest"), F.coalesce(F.get(rare, F.lit(1)), rare[0]).alias("second")
    )


def matches(
    docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS, slop: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Where windows of ``tests`` occur in ``docs``: ``id``, ``item_id``, ``start``, ``length`` and ``exact``.

    ``start`` is the number of words before the match and ``length`` its number
    of words: ``window``, or all words of a shorter item.  With ``slop`` above 0,
    proximity counts too: each word of the window may stand up to ``slop`` places
    from where the phrase has it.  ``exact`` tells the phrase itself.

    ``id`` is a struct of the document's id, so that null ids stay comparable.
    Null and empty texts match nothing.  Repeated rows give their matches once.
    """
    items = settle(
        tests.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("words")).distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    texts = docs.select(F.struct(F.col(id_col).alias("id")).alias("id"), words(F.col(text_col)).alias("words"))

    asked = broadcast_below(settle(items.select(F.explode("words").alias("word")).distinct()), BROADCAST_ROWS)
    counts = texts.select(F.explode("words").alias("word")).join(asked, "word", "left_semi").groupBy("word").count()
    windows = settle(_windows(items, settle(counts), window))

    # One row per test item and pair of rare words, with the windows that have this pair.
    pairs = settle(
        windows.groupBy("item", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"),
                        F.col("second.word").alias("other"), F.col("second.place").alias("other_place"))
        .agg(F.collect_list(F.struct("at", "words")).alias("windows"))
    )
    rarest = pairs.select("word", F.lit(True).alias("rarest"))
    needed = rarest.unionByName(pairs.select(F.col("other").alias("word"), F.lit(False).alias("rarest"))).groupBy("word").agg(F.max("rarest").alias("rarest"))
    reach = window - 1 + slop
    around = F.slice("words", F.greatest(F.col("position") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
    index = settle(
        texts.select("id", "words", F.posexplode("words").alias("position", "word"))
        .join(broadcast_below(settle(needed), BROADCAST_ROWS), "word")
        .select("word", "id", "position", F.when(F.col("rarest"), around).alias("around"))
    )

    # Both lists by where the item would begin, within the slop.
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    begins = lambda place: (F.col("position") - F.col(place) + F.col("shift")).alias("begin")
    first = (
        index.where("around is not null").join(broadcast_below(pairs, BROADCAST_ROWS), "word")
        .select("*", shifts.alias("shift")).select("id", "item", "other_place", "place", "position", "around", "windows", begins("place"))
    )
    seconds = settle(pairs.select("item", F.col("other").alias("word"), "other_place").distinct())
    second = (
        index.join(broadcast_below(seconds, BROADCAST_ROWS), "word")
        .select("*", shifts.alias("shift")).select("id", "item", "other_place", begins("other_place")).distinct()
    )
    both = first.join(second, ["id", "item", "other_place", "begin"])

    # The number of words in ``around`` before the place where the item would begin.
    offset = F.col("begin") - F.greatest(F.col("position") - reach, F.lit(0))

    def stands(w: Column, within: int) -> Column:
        """Whether every word of a window stands within so many places of its own."""

        def near(word: Column, i: Column) -> Column:
            place = offset + w["at"] + i
            low = F.greatest(place - within, F.lit(0))
            return F.array_contains(F.slice("around", low + 1, F.greatest(place + within + 1 - low, F.lit(0))), word)

        return F.forall(F.transform(w["words"], near), lambda ok: ok)

    found = both.select("id", "item", "begin", F.explode(
        F.transform(F.filter("windows", lambda w: (F.col("begin") + w["at"] >= 0) & stands(w, slop)),
                    lambda w: F.struct(w["at"].alias("at"), F.size(w["words"]).alias("length"), stands(w, 0).alias("exact")))
    ).alias("m"))
    return (
        found.join(broadcast_below(items.select("item", "item_id"), BROADCAST_ROWS), "item")
        .groupBy("id", "item_id", (F.col("begin") + F.col("m.at")).alias("start"), F.col("m.length").alias("length"))
        .agg(F.max("m.exact").alias("exact"))
    )


def contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside a window of a test item, and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the item ids in text order, joined by commas) and ``contaminated``.  Every row
    of ``docs`` is returned; rows that share an id are judged together.  An item
    without an id counts, but has no name in the checksum.
    """
    found = settle(matches(docs, tests, window))
    positions = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
    hit = found.select("id", "start", "length").distinct().select("id", positions.alias("position")).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    named = found.select("id", "item_id").distinct().groupBy("id").agg(
        F.count("*").alias("n_items"), F.array_join(F.sort_array(F.collect_list(F.col("item_id").cast("string"))), ",").alias("items")
    )
    found = settle(hit.join(named, "id"))
    own = docs.select("doc_id", F.struct(F.col("doc_id").alias("id")).alias("id"), F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return own.join(broadcast_below(found, BROADCAST_ROWS), "id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the benchmark passages of ten words or more that they hold."""
    return contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
