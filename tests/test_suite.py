"""Suite invariants and plan shape on the sale-lines tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.suite import (
    RunInfo,
    cap_detail,
    evaluate,
    failing_detail,
    row_flags,
    scope_counts,
    summary_counts,
)
from tablecheck.plans import common
from tablecheck.plans.jobs import check_group, group_source
from tablecheck.rules import COUNT_NAMES, FLAG_NAMES, Rule

from .conftest import rows_of

RUN = RunInfo.at(common.RUN_CLOCK, 1767225600)


@pytest.fixture(scope="module")
def group1(spark, data_root):
    return common.group(spark, f"{data_root}/odd", 1)


def test_suite_equals_rules_run_singly(group1):
    cfg, g = group1
    source = group_source(cfg, g)
    together = {r["dq_check_id"]: r.asDict() for r in summary_counts(evaluate(source, g.rules, cfg.tables)).collect()}
    for rule in g.rules:
        (alone,) = summary_counts(evaluate(source, [rule], cfg.tables)).collect()
        assert alone.asDict() == together[rule.check_id]


def test_summary_equals_sums_over_detail(spark, group1):
    cfg, g = group1
    gc = check_group(spark, cfg, g, RUN)
    summary = {r["dq_check_id"]: r for r in gc.summary.collect()}
    sums = gc.detail.groupBy("dq_check_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f) == 1).alias(f) for f in FLAG_NAMES]
    )
    seen = set()
    for d in sums.collect():
        s = summary[d["dq_check_id"]]
        seen.add(d["dq_check_id"])
        assert s["failed_rows"] == d["rows"]
        for flag, cnt in zip(FLAG_NAMES, COUNT_NAMES):
            assert (s[cnt] or 0) == d[flag]
    for check_id, s in summary.items():
        if check_id not in seen:
            assert s["failed_rows"] == 0


def test_stored_failing_rows_give_the_summary(spark):
    source = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), (None, "toolong", 2), (None, "", None), ("b", "y", 3)], "k string, v string, n int")
    rules = [
        Rule(check_id=1, column="v", row_key=("k",), null=True, length=(0, 3), duplicate_key=("k",)),
        Rule(check_id=2, column="n", row_key=("k",), null=True, filter="n > 1"),
        Rule(check_id=3, column="k", row_key=("k",), duplicate_key=("k", "n")),
    ]
    ff = evaluate(source, rules)
    totals = {r["dq_check_id"]: r["tot_rec"] for r in scope_counts(ff).collect()}
    stored = failing_detail(ff).withColumn("dupchk", F.coalesce(F.col("dupchk").cast("string"), F.lit("")))
    counted = summary_counts(ff, stored, totals)
    assert counted.columns == summary_counts(ff).columns
    assert rows_of(counted) == rows_of(summary_counts(ff))
    assert totals == {1: 5, 2: 2, 3: 5}


def test_flagging_keeps_every_row(group1):
    cfg, g = group1
    source = group_source(cfg, g)
    ff = evaluate(source, g.rules, cfg.tables)
    assert ff.df.count() == source.count()
    assert row_flags(ff, 8).count() == source.count()


def test_inactive_rule_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cfg, g = common.group(spark, folder, 1)
    assert 17 not in {r.check_id for r in g.rules}
    assert 19 not in {r.check_id for r in g.rules}  # names a column the table lacks


def test_error_cap_keeps_first_rows_and_summary(spark, group1):
    cfg, g = group1
    gc = check_group(spark, cfg, g, RUN)
    limits = {r.check_id: r.error_limit for r in g.rules}
    capped = cap_detail(gc.detail, limits)
    per_rule = {r["dq_check_id"]: r["n"] for r in capped.groupBy("dq_check_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    full = {r["dq_check_id"]: r["n"] for r in gc.detail.groupBy("dq_check_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for check_id, n in full.items():
        limit = limits[check_id]
        assert per_rule.get(check_id, 0) == (n if limit is None else min(n, limit))
    # The kept rows are the first ones in label order.
    capped_ids = [k for k, v in limits.items() if v is not None and k in full]
    for check_id in capped_ids:
        order = [F.col(c).asc_nulls_first() for c in ("rowkeyval", "src_value", *FLAG_NAMES)]
        first = gc.detail.where(F.col("dq_check_id") == check_id).orderBy(*order).limit(limits[check_id])
        kept = capped.where(F.col("dq_check_id") == check_id)
        assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_source_scan_whatever_the_rule_count(spark, group1):
    cfg, g = group1
    source = group_source(cfg, g)
    few = summary_counts(evaluate(source, [r for r in g.rules if r.duplicate_key is None][:2], cfg.tables))
    many = summary_counts(evaluate(source, [r for r in g.rules if r.duplicate_key is None], cfg.tables))
    for df in (few, many):
        plan = _plan(df)
        assert plan.count("cust_prod_detl.parquet") == 1
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_detail_reads_the_source_once_and_narrow_columns_for_keys_and_totals(spark, group1):
    cfg, g = group1
    plan = _plan(check_group(spark, cfg, g, RUN).detail)
    keys = {(r.duplicate_key, r.filter) for r in g.rules if r.duplicate_key is not None}
    assert plan.count("cust_prod_detl.parquet") == len(keys) + 2
    assert plan.count("prod_price:double") == 1  # one scan of whole rows
    lookups = {(r.column, r.reference) for r in g.rules if r.reference is not None}
    assert plan.count("country_state_dtl.parquet") == len(lookups)


def test_detail_generates_rows_only_for_failures(spark, group1):
    cfg, g = group1
    ff = evaluate(group_source(cfg, g), g.rules, cfg.tables)
    detail = failing_detail(ff)
    assert detail.where(~F.greatest(*[F.coalesce(F.col(f), F.lit(0)) for f in FLAG_NAMES]).eqNullSafe(1)).count() == 0


def test_large_caps_use_an_ordered_limit(spark):
    rows = [(7, f"k{i:05d}", "v", 1, None, None, None, None, None, None, None) for i in range(1500)]
    rows += [(9, f"k{i:05d}", "v", 1, None, None, None, None, None, None, None) for i in range(30)]
    schema = "dq_check_id int, rowkeyval string, src_value string, " + ", ".join(f"{f} int" for f in FLAG_NAMES)
    detail = spark.createDataFrame(rows, schema)
    capped = cap_detail(detail, {7: 1200, 9: 10})
    kept7 = [r[0] for r in capped.where("dq_check_id = 7").select("rowkeyval").collect()]
    kept9 = [r[0] for r in capped.where("dq_check_id = 9").select("rowkeyval").collect()]
    assert sorted(kept7) == [f"k{i:05d}" for i in range(1200)]
    assert sorted(kept9) == [f"k{i:05d}" for i in range(10)]
    assert cap_detail(detail, {7: 0}).where("dq_check_id = 7").count() == 0


def test_summary_counts_duplicates_without_joining_back(spark, group1):
    cfg, g = group1
    assert any(r.duplicate_key is not None for r in g.rules)
    ff = evaluate(group_source(cfg, g), g.rules, cfg.tables)
    summary_plan = _plan(summary_counts(ff))
    assert "__tc_dup" not in summary_plan
    # The detail still needs per-row duplicate flags.
    assert "__tc_dup" in _plan(failing_detail(ff))


def test_quarantine_split_places_every_row_once(spark, data_root):
    from tablecheck.plans import retail

    folder = f"{data_root}/odd"
    rows = retail.split_rows(spark, folder)
    clean = rows.where("part = 'clean'").drop("part", "failed_rules")
    quarantined = rows.where("part = 'quarantined'").drop("part")
    source = spark.read.parquet(f"{folder}/cust_prod_detl.parquet")
    assert clean.count() + quarantined.count() == source.count()
    assert clean.columns == source.columns
    assert quarantined.where("size(failed_rules) = 0").count() == 0
    ids = [r[0] for r in quarantined.select("failed_rules").limit(200).collect()]
    assert all(list(x) == sorted(set(x)) for x in ids)
    # Together the two parts are the source, row for row.
    assert rows_of(clean.unionByName(quarantined.drop("failed_rules"))) == rows_of(source)
