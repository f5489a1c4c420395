"""References checked on the row's own date, against a look at every period."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

from tablecheck.operators.dated import dated_reference


def test_equals_a_look_at_every_period(spark):
    draw = random.Random(11)
    day = lambda: date(2019, 1, 1) + timedelta(draw.randrange(1500))
    # Made-up entries: overlapping, adjoining, empty, reversed, and open on either side.
    periods = [(draw.randrange(12), draw.choice([None, day()]), draw.choice([None, day(), day()])) for _ in range(25)]
    periods += [(50, date(2020, 1, 1), date(2020, 6, 1)), (50, date(2020, 6, 1), date(2021, 1, 1)), (51, date(2020, 1, 1), date(2020, 1, 1)), (None, None, None)]
    rows = [(draw.randrange(15), day()) for _ in range(600)] + [(50, date(2020, 5, 31)), (50, date(2020, 6, 1)), (50, date(2021, 1, 1)), (51, date(2020, 1, 1)), (None, day()), (3, None)]
    expected = defaultdict(lambda: [0, 0, 0])
    for value, on in rows:
        own = [p for p in periods if p[0] == value and value is not None]
        valid = on is not None and any((a is None or a <= on) and (b is None or on < b) for _, a, b in own)
        counts = expected[value]
        counts[0] += 1
        counts[1] += not own
        counts[2] += bool(own) and not valid
    lookup = spark.createDataFrame(periods, "value bigint, valid_from date, valid_to date")
    checked = spark.createDataFrame(rows, "v bigint, d date")
    found = {r[0]: list(r)[1:] for r in dated_reference(checked, "v", "d", lookup).collect()}
    assert found == {v: c for v, c in expected.items() if c[1] or c[2]}
    assert dated_reference(checked.limit(0), "v", "d", lookup).count() == 0
    assert dated_reference(checked, "v", "d", lookup.limit(0)).agg({"unknown_rows": "sum"}).first()[0] == len(rows)


def test_the_lookup_is_never_sent_whole_to_every_task(spark, capsys):
    lookup = spark.range(100).selectExpr("id AS value", "DATE '2020-01-01' AS valid_from", "CAST(NULL AS DATE) AS valid_to")
    dated_reference(spark.range(200).selectExpr("id AS v", "DATE '2020-06-01' AS d"), "v", "d", lookup).explain()
    assert "Broadcast" not in capsys.readouterr().out
