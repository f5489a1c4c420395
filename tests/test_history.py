"""Batch lifecycle: reruns replace, closes and publishes are idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablecheck.operators import history, suite
from tablecheck.operators.catalog import ConfigError
from tablecheck.operators.suite import RunInfo, evaluate
from tablecheck.plans import common
from tablecheck.plans.jobs import (
    Config,
    app_batch_run,
    batch_close,
    batch_open,
    batch_publish,
    check_group,
    nightly_run,
    publish_history,
    table_check_run,
)
from tablecheck.sources.tables import FunctionResolver
from tablecheck.sources.warehouse import Warehouse

from .conftest import rows_of

RUN = RunInfo.at(common.RUN_CLOCK, 1767225600)


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_check_rerun_replaces_its_partition(spark, small):
    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    first = table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    n = first.detail.count()
    second = table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    assert second.detail.count() == n
    _, g = common.group(spark, small, 1)
    live = check_group(spark, cfg, g, RUN).detail
    staged = second.detail.select("dq_check_id", "rowkeyval", "src_value", *history.FLAG_NAMES)
    expected = live.select(
        "dq_check_id", "rowkeyval", "src_value", *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in history.FLAG_NAMES]
    )
    assert rows_of(staged) == rows_of(expected)
    log = wh.read("dq_log_detl_stg")
    assert log.where("dq_run_status = 'STARTED'").count() == 2 * len(g.rules)
    assert log.where("dq_run_status = 'COMPLETED'").count() == 2 * len(g.rules)
    assert wh.read("dq_result_summary_stg").count() == len(g.rules)


def test_empty_result_clears_partition(spark):
    wh = Warehouse.fresh(spark, "test")
    schema = wh.schema("dq_result_detl_stg")
    row = tuple("x" if f.dataType.simpleString() == "string" else None for f in schema.fields)
    part = {"dq_batch_id": 1, "src_tbl": "t"}
    wh.replace_partition("dq_result_detl_stg", spark.createDataFrame([row, row], schema), part)
    wh.replace_partition("dq_result_detl_stg", spark.createDataFrame([row], schema), {"dq_batch_id": 2, "src_tbl": "t"})
    assert wh.read("dq_result_detl_stg").count() == 3
    wh.replace_partition("dq_result_detl_stg", spark.createDataFrame([], schema), part)
    left = wh.read("dq_result_detl_stg").collect()
    assert [(r["dq_batch_id"], r["src_tbl"]) for r in left] == [(2, "t")]


def test_batch_lifecycle(spark, small):
    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    summary = app_batch_run(spark, cfg, wh, "app_orders_dq", RUN)
    rows = rows_of(summary)
    assert {r[2] for r in rows} == {21, 22, 23, 24, 25, 26, 31, 32, 33}
    # Closing again appends nothing; one closing marker stays.
    assert batch_close(spark, cfg, wh, "app_orders_dq", RUN).count() == 0
    marks = history.markers(wh.read("dq_log_detl_stg")).where(F.col("dq_batch_id") == RUN.batch_id)
    assert marks.where("dq_run_status = 'COMPLETED'").count() == 1
    # Publishing again gives the same summary.
    again = batch_publish(spark, wh, 2, RUN.load_time, RUN.batch_id)
    assert rows_of(again) == rows
    # The batch id cannot be opened twice by the same application.
    with pytest.raises(ConfigError):
        batch_open(spark, cfg, wh, "app_orders_dq", RUN)
    # The live summary matches the suite run directly.
    _, g = common.group(spark, small, 2)
    live = check_group(spark, cfg, g, RUN).summary
    assert rows_of(live) == [r for r in rows if r[7] == 2]


def test_check_fails_clearly(spark, small):
    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    with pytest.raises(ConfigError, match="unknown application"):
        table_check_run(spark, cfg, wh, "no_such_app", "cust_prod_detl", RUN)
    with pytest.raises(ConfigError, match="no active group"):
        table_check_run(spark, cfg, wh, "app_retail_dq", "orders", RUN)
    real = cfg.tables

    def empty_source(schema, table):
        df = real(schema, table)
        return df.limit(0) if table == "cust_prod_detl" else df

    empty = Config(cfg.apps, cfg.groups, cfg.catalog, FunctionResolver(empty_source))
    with pytest.raises(ConfigError, match="empty"):
        table_check_run(spark, empty, wh, "app_retail_dq", "cust_prod_detl", RUN)


def test_final_log_rebuild_is_idempotent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/dq_log_detl_stg.parquet")
    once = history.rebuild_final_log(log)
    twice = history.rebuild_final_log(once)
    assert rows_of(once) == rows_of(twice)
    closes = history.markers(once).where("dq_run_status = 'COMPLETED'").groupBy("app", "dq_batch_id").count()
    assert closes.where("count > 1").count() == 0


def test_stopped_run_marks_rules_failed(spark, small):
    cfg = common.config(spark, small)

    class BrokenDetailStore(Warehouse):
        def replace_partition(self, table, df, values):
            if table == "dq_result_detl_stg":
                raise OSError("storage went away")  # made up for the test
            super().replace_partition(table, df, values)

    wh = BrokenDetailStore(spark, Warehouse.fresh(spark, "test").root)
    with pytest.raises(OSError):
        table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    statuses = {r["dq_run_status"]: r["n"] for r in wh.read("dq_log_detl_stg").groupBy("dq_run_status").agg(F.count("*").alias("n")).collect()}
    assert statuses.get("COMPLETED") is None
    assert statuses["STARTED"] == statuses["FAILED"] > 0


def test_resume_reruns_only_due_rules(spark, small):
    from tablecheck.plans.jobs import due_rules_from_log, resume_batches

    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    batch_open(spark, cfg, wh, "app_retail_dq", RUN)
    # The run stops after the first three rules have completed.
    table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN, due={RUN.batch_id: {1, 2, 3}})
    due = {r["dq_check_id"] for r in due_rules_from_log(spark, cfg, wh.read("dq_log_detl_stg"), 1).collect()}
    _, g = common.group(spark, small, 1)
    assert due == {r.check_id for r in g.rules} - {1, 2, 3}
    other = replace(RUN, batch_id=RUN.batch_id + 1)  # stopped before any rule ran
    batch_open(spark, cfg, wh, "app_retail_dq", other)
    resumed = resume_batches(spark, cfg, wh, "app_retail_dq", RUN)
    expected = {(RUN.batch_id, c) for c in due} | {(other.batch_id, r.check_id) for r in g.rules}
    assert {tuple(r) for r in resumed.collect()} == expected
    assert history.open_batches(wh.read("dq_log_detl_stg"), 1).count() == 0
    full = Warehouse.fresh(spark, "test")
    table_check_run(spark, cfg, full, "app_retail_dq", "cust_prod_detl", RUN)
    for table in ("dq_result_detl_stg", "dq_result_summary_stg"):
        whole = rows_of(full.read(table).drop("dq_batch_id"))
        for batch in (RUN.batch_id, other.batch_id):
            assert rows_of(wh.read(table).where(F.col("dq_batch_id") == batch).drop("dq_batch_id")) == whole
    started = wh.read("dq_log_detl_stg").where("dq_run_status = 'STARTED' AND dq_check_id IS NOT NULL")
    assert {r[0] for r in started.select("dq_check_id").distinct().collect()} == {r.check_id for r in g.rules}


def test_shared_batch_id_keeps_other_applications_rows(spark, small):
    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    # A staged row of another application that happens to use the same batch id.
    other = wh.conform(
        "dq_result_detl_stg",
        spark.createDataFrame(
            [(RUN.batch_id, "cust_prod_detl", "3", 41, "x~y")],
            "dq_batch_id bigint, src_tbl string, dq_app_id string, dq_check_id int, rowkeyval string",
        ),
    )
    wh.append("dq_result_detl_stg", other)
    table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    staged = wh.read("dq_result_detl_stg")
    assert staged.where("dq_app_id = '3'").count() == 1
    assert staged.where("dq_app_id = '1'").count() > 0


def test_nightly_run_fills_named_tables(spark, small, tmp_path):
    """Tables hold every run's batches; rules take as long as the (moving) clock says."""
    cfg = common.config(spark, small)
    wh = Warehouse.of_schema(spark, "nightly_test", str(tmp_path / "results"))
    ticks = iter(range(10_000))
    clock = lambda: common.RUN_CLOCK + timedelta(minutes=next(ticks))
    first = rows_of(nightly_run(spark, cfg, "nightly_test", wh, clock))
    assert {r[1] for r in first} == {1, 2, 3}
    assert all(started < ended for *_, started, ended in first)
    skipped = spark.table("nightly_test.dq_skipped_rules").select("dq_check_id", "reason")
    assert rows_of(skipped) == [(18, "bad_length"), (19, "unknown_column")]
    before = rows_of(spark.table("nightly_test.dq_result_summary"))
    second = rows_of(nightly_run(spark, cfg, "nightly_test", wh, clock))
    assert [r[:6] for r in second] == [r[:6] for r in first]
    after = rows_of(spark.table("nightly_test.dq_result_summary"))
    assert len(after) == 2 * len(before) and set(before) < set(after)
    detail = spark.table("nightly_test.dq_result_detl").groupBy("dq_batch_id", "dq_check_id").count()
    failed = spark.table("nightly_test.dq_result_summary").where("failed_rows > 0")
    assert rows_of(detail) == rows_of(failed.select("dq_batch_id", "dq_check_id", "failed_rows"))


def test_publish_history_leaves_open_batches_out(spark):
    wh = Warehouse.fresh(spark, "test")
    names = "dq_batch_id bigint, dq_app_id string, src_tbl string, dq_check_id int, dq_run_status string, dq_run_time string, tot_rec bigint"
    log = [
        (1, "1", history.MARKER_TABLE, None, "STARTED", "202601010000", None),
        (1, "1", history.MARKER_TABLE, None, "COMPLETED", "202601010200", None),
        (1, "1", "t", 7, "COMPLETED", "202601010100", 10),
        (1, "1", "t", 8, "COMPLETED", "202601010100", 10),
        (1, "2", history.MARKER_TABLE, None, "STARTED", "202601010000", None),  # shares the id, still open
        (1, "2", "t", 9, "COMPLETED", "202601010100", 10),
    ]
    detail = [(1, "1", "t", 7, "202601010100", "1"), (1, "2", "t", 9, "202601010100", "1")]
    wh.seed(
        spark.createDataFrame(log, names),
        spark.createDataFrame(detail, "dq_batch_id bigint, dq_app_id string, src_tbl string, dq_check_id int, dq_run_time string, nullchk string"),
    )
    for _ in range(2):
        published = publish_history(wh, RUN.load_time).select("dq_app_id", "dq_batch_id", "dq_check_id", "failed_rows", "verdict")
        assert rows_of(published) == [(1, 1, 7, 1, "FAIL"), (1, 1, 8, 0, "PASS")]
        assert [r["dq_check_id"] for r in wh.read("dq_result_detl").collect()] == [7]
        assert wh.read("dq_log_detl").count() == 4


def test_publishing_writes_detail_table_by_table(spark):
    together = []

    class Recording(Warehouse):
        def replace_partitions(self, table, df):
            together.append(table)
            super().replace_partitions(table, df)

    wh = Recording(spark, Warehouse.fresh(spark, "test").root)
    columns = "dq_batch_id bigint, src_tbl string, dq_app_id string, dq_check_id int, dq_run_time string, rowkeyval string"
    detail = lambda *rows: spark.createDataFrame([(5, table, "1", check, time, key) for table, check, time, key in rows], columns)
    wh.append("dq_result_detl", detail(("a", 1, "1", "old"), ("gone", 3, "1", "old")))
    wh.append("dq_result_detl_stg", detail(("a", 1, "1", "stale"), ("a", 1, "2", "x"), ("b", 2, "2", "y")))
    batch_publish(spark, wh, 1, RUN.load_time, 5)
    assert rows_of(wh.read("dq_result_detl").select("src_tbl", "rowkeyval")) == [("a", "x"), ("b", "y")]
    assert "dq_result_detl" not in together


def test_rows_that_count_are_found_without_sorting_the_detail(spark):
    wh = Warehouse.fresh(spark, "test")
    columns = "dq_app_id string, dq_batch_id bigint, dq_check_id int, dq_run_time string, rowkeyval string"
    rows = [("1", 5, 7, "202601010000", "old"), ("1", 5, 7, "202601010005", "new"), ("1", 5, 8, "202601010000", "only"), ("1", 5, 9, None, "untimed")]
    wh.write_plain("detail", spark.createDataFrame(rows, columns))
    counting = history.counting_detail(wh.read_plain("detail"))
    assert sorted(r["rowkeyval"] for r in counting.collect()) == ["new", "only"]
    assert "SortAggregate" not in counting._jdf.queryExecution().executedPlan().toString()


def test_a_batch_is_checked_in_one_evaluation_and_published_without_a_shuffle(spark, small, monkeypatch):
    evaluated = []
    monkeypatch.setattr(suite, "evaluate", lambda *args, **kwargs: evaluated.append(args) or evaluate(*args, **kwargs))
    cfg = common.config(spark, small)
    wh = Warehouse.fresh(spark, "test")
    run = table_check_run(spark, cfg, wh, "app_retail_dq", "cust_prod_detl", RUN)
    assert not evaluated  # the summary has no evaluation of its own
    failed = {r["dq_check_id"]: r["failed_rows"] for r in run.summary if r["failed_rows"]}
    assert failed == {r["dq_check_id"]: r["count"] for r in run.detail.groupBy("dq_check_id").count().collect()}

    staged = wh.read("dq_result_detl_stg")
    runs = staged.select("dq_app_id", "dq_batch_id", "dq_check_id", "dq_run_time").distinct()
    counting = history.counting_detail(staged, spark.createDataFrame(runs.collect(), runs.schema))
    assert "BroadcastHashJoin" in counting._jdf.queryExecution().executedPlan().toString()
    assert rows_of(counting) == rows_of(history.counting_detail(staged))
