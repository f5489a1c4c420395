"""Source divergences against direct counts in exact arithmetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablecheck.llm import divergence
from tablecheck.llm.perfect_hash import PerfectHash

# Made-up texts by language and source.
ROWS = [("en", f"s{i % 3}", f"Common word{i % 7} café {'rare' * i} {'often ' * (i % 3)}", "clash") for i in range(60)]
ROWS += [(None, None, None, "clash"), ("", "s1", "", "clash"), ("de", "only", "wörter " * 5000, "clash"), ("en", "silent", "1 2 3", "clash")] * 2


def _directly(rows, min_documents, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        own = [w.lower() for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(own)
        held[lang or ""].update(set(own))
    for lang, documents in held.items():
        kept = [w for w, n in documents.items() if n >= min_documents]
        sources = [s for key, s in counts if key == lang]
        every = sum((counts[lang, s] for s in sources), Counter())
        share = lambda c: [1 + 10**9 * (c[w] + 2) // (sum(c[v] for v in kept) + 2 * len(kept)) for w in kept]
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            own = share(counts[lang, s])
            pairs = [(-sum(map(apart, own, share(counts[lang, o]))), o) for o in sources if o != s]
            terms = [(-apart(p, q), w) for w, p, q in zip(kept, own, share(every)) if counts[lang, s][w] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("shard_words,broadcast_bytes", [(divergence.SHARD_WORDS, divergence.BROADCAST_BYTES), (3, 100)])
def test_equals_direct_counts(spark, monkeypatch, shard_words, broadcast_bytes):
    monkeypatch.setattr(divergence, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", broadcast_bytes)
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string, word string")
    found = [tuple(r) for r in divergence.source_divergence(docs, min_documents=2, top=4).collect()]
    assert sorted(found) == sorted(_directly(ROWS, 2, 4))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_gives_each_key_its_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert set(table.slots([b"x", b"", b"5000"])) == {-1}
    assert len(PerfectHash.build([]).slots([b"x"])) == 1


def test_shares_are_exact_beyond_64_bits():
    count, total = np.array([0, 1, 3 * 10**14, 8 * 10**15 - 1]), 8 * 10**15
    assert divergence.share(count, np.int64(total)).tolist() == [1 + 10**9 * int(c) // total for c in count]
