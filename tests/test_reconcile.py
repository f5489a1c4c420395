"""Differences between a table and its copy against a comparison of all keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecheck.operators import reconcile


def _directly(source, copy):
    for key in {r[0] for r in source + copy}:
        a, b = (Counter(r for r in rows if r[0] == key) for rows in (source, copy))
        if a != b:
            changed = [n for i, n in enumerate(("id", "x", "y")) if {r[i] for r in a} != {r[i] for r in b}] if a and b else []
            yield key, a.total(), b.total(), tuple(changed)


@pytest.mark.parametrize("most_ranges", [reconcile.MOST_RANGES, 0])
def test_equals_a_comparison_of_all_keys(spark, monkeypatch, most_ranges):
    monkeypatch.setattr(reconcile, "MOST_RANGES", most_ranges)
    # Made-up rows: repeats, a NULL key, and values that trade places between rows of a key.
    same = [(i, "x", float(i)) for i in range(300)] + [(7, "twice", None)] * 2
    source = same + [(None, "a", 1.0), (500, None, 1.0), (501, "a", 1.0), (502, "a", 1.0), (502, "b", 2.0), (503, "gone", 0.0), (504, "r", 0.0)]
    copy = same + [(None, "a ", 1.0), (500, "", 1.0), (501, "a", 1.0), (502, "a", 2.0), (502, "b", 1.0), (505, "new", 0.0)] + [(504, "r", 0.0)] * 2
    a, b = (spark.createDataFrame(rows, "id bigint, x string, y double") for rows in (source, copy))
    found = lambda s, c: {(*r[:3], tuple(r[3])) for r in reconcile.reconcile(s, c, ["id"]).collect()}
    assert found(a, b) == set(_directly(source, copy))
    assert found(b, a) == {(k, c, s, changed) for k, s, c, changed in _directly(source, copy)}
    assert found(a, a.orderBy(F.rand(1))) == set() and found(a.limit(0), b.limit(0)) == set()
    assert len(found(a, b.limit(0))) == len({r[0] for r in source})
