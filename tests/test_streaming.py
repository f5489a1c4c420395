"""Streaming monitors equal their batch counterparts and survive restarts.

Arrival files in these tests are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from tablecheck.operators import relational
from tablecheck.operators.suite import evaluate
from tablecheck.plans import common, streams
from tablecheck.streaming import monitors

from .conftest import rows_of

SCHEMA = "sales_id string, load_tm timestamp_ntz, load_date string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_duplicate_keys_across_restarts(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    first = [
        ("1", dt.datetime(2025, 7, 2, 8), "2025-07-01"),
        ("2", dt.datetime(2025, 7, 2, 9), "2025-07-01"),
        (None, None, "2025-07-01"),
    ]
    # Later arrivals repeat keys of the first file, one of them weeks late.
    second = [
        ("1", dt.datetime(2025, 8, 20, 8), "2025-07-01"),
        (None, dt.datetime(2025, 7, 3, 1), "2025-07-01"),
        ("3", dt.datetime(2025, 7, 3, 1), "2025/07/01"),
    ]
    _rows(spark, first).coalesce(1).write.parquet(f"{folder}/cust_prod_detl_1.parquet")
    target = monitors.StreamTarget(checkpoint=str(tmp_path / "ckpt"), table=str(tmp_path / "out"))
    stream = monitors.arriving_rows(spark, folder, "cust_prod_detl", _rows(spark, first).schema)
    monitors.run_until_caught_up(monitors.duplicate_keys(stream, ("sales_id", "load_date")), target)
    assert monitors.current(spark, target, ("sales_id", "load_date"), streams.DUPLICATES).count() == 0
    _rows(spark, second).coalesce(1).write.parquet(f"{folder}/cust_prod_detl_2.parquet")
    for _ in range(2):  # a restart with nothing new changes nothing
        stream = monitors.arriving_rows(spark, folder, "cust_prod_detl", _rows(spark, first).schema)
        monitors.run_until_caught_up(monitors.duplicate_keys(stream, ("sales_id", "load_date")), target)
        got = rows_of(monitors.current(spark, target, ("sales_id", "load_date"), streams.DUPLICATES))
        everything = _rows(spark, first + second)
        assert got == rows_of(relational.duplicate_keys(everything, ("sales_id", "load_date")))
        assert got == sorted([("1", "2025-07-01", 2), (None, "2025-07-01", 2)], key=repr)


def test_late_rows(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    rows = [
        ("1", dt.datetime(2025, 7, 2, 23, 59), "2025-07-01"),
        ("2", dt.datetime(2025, 7, 3, 0, 0), "2025-07-01"),
        ("3", dt.datetime(2025, 7, 31, 5), "2025-07-01"),
        ("4", None, "2025-07-01"),
        ("5", dt.datetime(2025, 7, 3), "2025/07/01"),
    ]
    _rows(spark, rows).coalesce(1).write.parquet(f"{folder}/cust_prod_detl_1.parquet")
    target = monitors.StreamTarget(checkpoint=str(tmp_path / "ckpt"), table=str(tmp_path / "out"))
    stream = monitors.arriving_rows(spark, folder, "cust_prod_detl", _rows(spark, rows).schema)
    monitors.run_until_caught_up(monitors.late_rows(stream), target)
    got = monitors.current(spark, target, ("load_date",), streams.LATE).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 7, 1), 3, 2, 30)]


def test_rule_counts_equal_batch_counts(spark, data_root):
    folder = f"{data_root}/odd"
    got = rows_of(streams.rule_counts(spark, folder))
    cfg, g = common.group(spark, folder, 1)
    rules = [dataclasses.replace(r, duplicate_key=None) for r in g.rules]
    rules = [r for r in rules if any(r.enabled)]
    ff = evaluate(cfg.tables(g.schema, g.table), rules, cfg.tables)
    items = F.array(
        *[F.struct(F.lit(r.check_id).alias("id"), e["in_scope"].alias("s"), e["failed"].alias("f")) for r, e in zip(rules, ff.exprs)]
    )
    batch = (
        ff.df.select("load_date", F.inline(items))
        .where("s")
        .groupBy(F.col("id").cast("int").alias("dq_check_id"), "load_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("f").alias("failed_rows"))
    )
    assert got == rows_of(batch)


FEED_ROWS = "country_cd string, state_cd string, load_tm timestamp_ntz"


def _arrive(spark, folder, number, rows):
    spark.createDataFrame(rows, FEED_ROWS).coalesce(1).write.parquet(f"{folder}/cust_prod_detl_{number}.parquet")


def test_silent_feed_is_reported_before_and_after_it_resumes(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    start = dt.datetime(2025, 7, 1, 12)
    at = lambda hours: start + dt.timedelta(hours=hours)
    target = monitors.StreamTarget(checkpoint=str(tmp_path / "ckpt"), table=str(tmp_path / "out"))
    schema = spark.createDataFrame([], FEED_ROWS).schema
    feed = ("country_cd", "state_cd")

    def report():
        stream = monitors.arriving_rows(spark, folder, "cust_prod_detl", schema)
        arrivals = monitors.feed_arrivals(stream, feed, "load_tm", 72)
        monitors.run_until_caught_up(arrivals, target, report=lambda a: monitors.silences(a, feed, 72))
        columns = "country_cd string, state_cd string, last_seen timestamp_ntz, resumed_at timestamp_ntz"
        return rows_of(monitors.latest_report(spark, target, spark.createDataFrame([], columns).schema))

    _arrive(spark, folder, 1, [("USA", "NY", at(0)), ("USA", None, at(0)), ("USA", "NY", at(0)), ("USA", "CA", None)])
    assert report() == []
    # Exactly three days are no silence yet.
    _arrive(spark, folder, 2, [("USA", "NY", at(72))])
    assert report() == []
    _arrive(spark, folder, 3, [("USA", "NY", at(73))])
    assert report() == [("USA", None, at(0), None)]
    assert report() == [("USA", None, at(0), None)]  # a restart without new rows
    _arrive(spark, folder, 4, [("USA", None, at(80)), ("USA", "CA", at(80))])
    assert report() == [("USA", None, at(0), at(80))]
    # A row that was held up closes the gap, and the report is empty again.
    _arrive(spark, folder, 5, [("USA", None, at(40))])
    assert report() == []
