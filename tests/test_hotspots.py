"""Failure hotspots equal a count of every segment, one by one.

The rows are made up for the test.
"""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from tablecheck.operators.hotspots import failure_hotspots
from tablecheck.operators.suite import evaluate
from tablecheck.rules import Rule

from .conftest import rows_of

ATTRIBUTES = ("region", "kind", "day")
RULES = [
    Rule(check_id=1, column="price", row_key=("id",), null=True),
    Rule(check_id=2, column="kind", row_key=("id",), values=("'a'", "'b'")),
    Rule(check_id=3, column="id", row_key=("id",), duplicate_key=("id",), filter="region = 'N'"),
    Rule(check_id=4, column="id", row_key=("id",), custom="true"),
    Rule(check_id=5, column="id", row_key=("id",), custom="false"),
]


def _rows():
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        region, kind, day = rng.choice(["N", "S", "", None]), rng.choice(["a", "b", "c", None]), rng.choice(["1", "2", "3"])
        broken = rng.random() < (0.8 if (region, day) == ("S", "2") else 0.3 if kind == "a" else 0.1)
        rows.append((str(rng.randrange(250)), None if broken else "9", region, kind, day))
    return rows


def _expected(rows, top):
    ids = [r[0] for r in rows if r[2] == "N"]
    scope = {3: lambda r: r[2] == "N"}
    fails = {
        1: lambda r: r[1] is None,
        2: lambda r: r[3] == "c",
        3: lambda r: ids.count(r[0]) > 1,
        4: lambda r: False,
        5: lambda r: True,
    }
    out = []
    for rule in RULES:
        inside = [r for r in rows if scope.get(rule.check_id, lambda r: True)(r)]
        bad = [fails[rule.check_id](r) for r in inside]
        share = Fraction(sum(bad), len(inside))
        usable = [i for i, a in enumerate(ATTRIBUTES) if a != rule.column]
        found = {}
        for held in [*combinations(usable, 1), *combinations(usable, 2)]:
            for values in {tuple(r[2 + i] for i in held) for r in inside}:
                hits = [b for r, b in zip(inside, bad) if tuple(r[2 + i] for i in held) == values]
                found[tuple(zip(held, values))] = (len(hits), sum(hits), sum(hits) - len(hits) * share)
        kept = {s: c for s, c in found.items() if c[2] > 0 and (len(s) == 1 or all(c[2] > found[(part,)][2] for part in s))}
        ranked = sorted((c[2] for c in kept.values()), reverse=True)
        last = ranked[:top][-1] if ranked else None
        for s, (n, failed, excess) in kept.items():
            if excess >= last:
                named = [x for i, v in s for x in (ATTRIBUTES[i], v)] + [None, None] * (2 - len(s))
                out.append((rule.check_id, *named, n, failed, round(float(excess), 6)))
    return sorted(out, key=repr)


def test_segments_match_a_plain_count(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, price string, region string, kind string, day string")
    for top in (2, 10):
        got = rows_of(failure_hotspots(evaluate(df, RULES), ATTRIBUTES, top))
        assert got == _expected(rows, top)
        assert {r[0] for r in got} == {1, 2, 3}  # no segment where nothing or everything fails


def test_empty_table(spark):
    df = spark.createDataFrame([], "id string, price string, region string, kind string, day string")
    assert failure_hotspots(evaluate(df, RULES), ATTRIBUTES).count() == 0
