"""Passages of test items in documents, against a search of every window."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tablecheck.llm import contamination

# Made-up texts.
PHRASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
ITEMS = [(1, PHRASE), (1, PHRASE), (2, "the " * 12), (10, "Short item"), (3, None), (None, "")]
TEXTS = [
    None, "", "...", PHRASE.upper(), f"x, {PHRASE}; {PHRASE}!", PHRASE.replace("zeta", "z"), "the " * 500, "a SHORT-item here",
    "short\nitem " + " ".join(PHRASE.split()[1:]), PHRASE[:20], "Ünïcode ß 日本語 text " * 50,
]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _every_window(window):
    for item, text in ITEMS:
        own = _words(text)
        for i in range(max(0, len(own) - window) + 1 if own else 0):
            yield str(item), own[i : i + window]


def test_equals_a_search_of_every_window(spark):
    docs = spark.createDataFrame([(i or None, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, word string, item string")
    tests = spark.createDataFrame(ITEMS, "item_id int, text string")
    expected = set()
    for i, text in enumerate(TEXTS):
        own, hit, items = _words(text), set(), set()
        for item, asked in _every_window(10):
            for at in range(len(own)):
                if own[at : at + len(asked)] == asked:
                    hit.update(range(at, at + len(asked)))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.add((i or None, len(own), len(hit), len(items), digest, bool(hit)))
    assert {tuple(r) for r in contamination.contamination(docs, tests).collect()} == expected
    assert contamination.contamination(docs.limit(0), tests).count() == 0
    assert contamination.contamination(docs, tests.limit(0)).where("contaminated").count() == 0


def test_words_may_stand_some_places_off(spark):
    docs = spark.createDataFrame([(1, "x a b d c e y"), (2, "a b c d e"), (3, "a b x y c d e")], "doc_id int, text string")
    tests = spark.createDataFrame([(7, "a b c d e")], "item_id int, text string")
    found = {s: {(r["id"][0], r["exact"]) for r in contamination.matches(docs, tests, window=5, slop=s).collect() if r["start"] < 2} for s in (0, 1)}
    assert found == {0: {(2, True)}, 1: {(1, False), (2, True), (2, False), (3, False)}}


def test_words_are_split_at_the_same_characters(spark):
    text = "a".join(map(chr, [*range(1, 0x180), 0x2028, 0xD7FF, 0xE000, 0xFFFD, 0x1F600, 0x10FFFF]))
    found = spark.createDataFrame([(text,)], "text string").select(contamination.words(F.col("text"))).first()[0]
    assert found == _words(text)
