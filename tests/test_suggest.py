"""Suggested lookup values against the distance to every lookup value."""

from __future__ import annotations

import random

from tablecheck.operators.suggest import suggest_values


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_are_the_nearest_values(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abÉß😀") for _ in range(draw.randrange(7)))
    # Made-up spellings, some equal but for case and spaces.
    lookup = [word() for _ in range(30)] + ["Madrid", "MADRID ", "Paris", "Parma", None, "", "Paris"]
    typed = [word() for _ in range(60)] + ["madrid", "Pari", "Prais", "Pxrxs", "Lisbon", None, "", "a", "  PARIS  ", "Pari"]
    rows = spark.createDataFrame(list(enumerate(typed)), "id int, city string")
    known = spark.createDataFrame([(v,) for v in lookup], "name string")
    found = {r["id"]: tuple(r)[1:] for r in suggest_values(rows, "city", known, "name").collect()}
    plain = lambda t: t.strip(" ").lower()
    for i, text in enumerate(typed):
        near = {v: _distance(plain(text), plain(v)) for v in set(lookup) - {None}} if text is not None else {}
        least = min(near.values(), default=3)
        best = [v for v, d in near.items() if d == least] if least <= 2 else []
        assert found[i] == (text, least if best else None, len(best), best[0] if len(best) == 1 else None), text
    assert suggest_values(rows, "city", known.limit(0), "name").where("candidates > 0").count() == 0
    assert suggest_values(rows.limit(0), "city", known, "name").count() == 0
