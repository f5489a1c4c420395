"""Cases where a row, rule or failure could get lost without notice."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tablecheck.functions import checks
from tablecheck.operators import history
from tablecheck.operators.suite import DETAIL_ORDER, RunInfo, cap_detail
from tablecheck.sources import config
from tablecheck.sources.warehouse import Warehouse


def test_tiny_threshold_keeps_its_rule(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/dq_chk_master.parquet").where("dq_check_id = 3")
    small = stored.withColumn("dq_thrshold_per", F.lit(0.0005).cast("float"))
    assert [r["dq_threshold_per"] for r in config.rule_catalog(small).collect()] == [0.0005]


def test_groups_that_differ_in_name_only_are_one(spark, sf001):
    groups = spark.read.parquet(f"{sf001}/dq_group_config.parquet").where("dq_grp_id = 1")
    renamed = groups.withColumn("dq_grp_name", F.lit("another name"))
    assert config.group_table(groups.unionByName(renamed)).count() == 1


def test_conflict_without_dates_is_reported(spark):
    # Made-up config lines: one application id with two names and no date.
    lines = spark.createDataFrame(
        [("dq_app_config_a.txt", 1, "one~7~Y~"), ("dq_app_config_b.txt", 1, "two~7~Y~"), ("dq_app_config_b.txt", 2, "three~8~Y~2026-1-5")],
        "file_name string, line_no int, line string",
    )
    loaded = config.load_config(lines, config.APPS)
    assert loaded.rows.count() == 0
    assert sorted(r["reason"] for r in loaded.rejects.collect()) == ["bad_value", "conflict", "conflict"]


def test_trailing_newline_is_no_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in df.select(checks.type_flag(F.col("v"), "int")).collect()] == [0, 1]


def test_caps_of_any_size(spark):
    flags = [F.lit(1).alias(c) for c in DETAIL_ORDER[2:]]
    detail = spark.range(6000).select(
        (F.col("id") % 3).cast("int").alias("dq_check_id"), F.lpad(F.col("id").cast("string"), 5, "0").alias("rowkeyval"), F.lit("v").alias("src_value"), *flags
    )
    kept = cap_detail(detail, {0: 5, 1: 1500, 2: None}).groupBy("dq_check_id").agg(F.count("*"), F.max("rowkeyval")).collect()
    assert {r[0]: (r[1], r[2]) for r in kept} == {0: (5, "00012"), 1: (1500, "04498"), 2: (2000, "05999")}


def test_run_reads_its_clock_again():
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    assert RunInfo.at(start, clock=lambda: start + timedelta(minutes=5)).now().run_time == "202601010005"
    assert RunInfo.at(start).now().run_time == "202601010000"


def test_constant_rate_is_no_anomaly(spark):
    schema = Warehouse(spark, "unused").schema("dq_result_detl_stg")
    row = {f.name: None for f in schema.fields} | {f: "" for f in history.FLAG_NAMES} | {
        "dq_check_id": 1, "dq_app_id": "1", "dq_run_dt": "20260101", "dq_run_time": "202601010000", "src_tbl": "t", "tot_rec": 1000, "nullchk": "1"}
    rows = [tuple((row | {"dq_batch_id": b, "rowkeyval": str(k)}).get(f.name) for f in schema.fields) for b in range(12) for k in range(7)]
    assert history.failure_rate_anomaly(spark.createDataFrame(rows, schema)).count() == 0


def test_caps_do_not_depend_on_partitions(spark):
    flags = [F.lit(None).cast("int").alias(c) for c in DETAIL_ORDER[2:]]
    detail = spark.range(3000).select(
        (F.col("id") % 3).cast("int").alias("dq_check_id"), F.lpad(F.xxhash64("id").cast("string"), 25, "0").alias("rowkeyval"), F.lit("x").alias("src_value"), *flags
    )
    kept = [
        sorted(r["rowkeyval"] for r in cap_detail(detail.repartition(n), {0: 7, 1: None}).where("dq_check_id < 2").collect()) for n in (1, 40)
    ]
    assert kept[0] == kept[1] and len(kept[0]) == 1007
