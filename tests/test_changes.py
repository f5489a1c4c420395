"""Results after new rows or new configuration, with hand-written expectations."""

from __future__ import annotations

from tablecheck.operators.incremental import add_load, failing_rows, load_report
from tablecheck.operators.suite import evaluate, failing_detail
from tablecheck.plans import common
from tablecheck.plans.changes import compare_configs
from tablecheck.plans.jobs import Config
from tablecheck.rules import FLAG_NAMES, Rule
from tablecheck.sources.warehouse import Warehouse

from .conftest import rows_of

RULES = [
    Rule(1, "v", row_key=("id",), null=True, threshold=50.0),
    Rule(2, "v", row_key=("id",), duplicate_key=("id",), length=(0, 2)),
    Rule(3, "id", row_key=("id",), duplicate_key=("id", "v"), filter="v <> 'x'"),
]

# Three loads; id 1 and the NULL id come again later.
LOADS = [
    [(1, "a"), (2, "long"), (None, "b"), (3, None)],
    [(1, "a"), (4, "x"), (4, "x"), (2, "long")],
    [(None, "b"), (3, None), (5, "")],
]


def _frames(spark):
    return [spark.createDataFrame(rows, "id int, v string") for rows in LOADS]


def test_loads_add_up_to_a_whole_check(spark):
    store = Warehouse.fresh(spark, "test")
    seen = None
    for load, rows in enumerate(_frames(spark)):
        add_load(store, RULES, None, rows, load)
        seen = rows if seen is None else seen.unionByName(rows)
        whole = failing_detail(evaluate(seen, RULES))
        stored = failing_rows(store, RULES, load).select("dq_check_id", "rowkeyval", "src_value", *FLAG_NAMES)
        assert rows_of(stored) == rows_of(whole)


def test_report_of_a_load_applied_twice(spark):
    store = Warehouse.fresh(spark, "test")
    first, second, _ = _frames(spark)
    add_load(store, RULES, None, first, 0)
    for _ in range(2):
        add_load(store, RULES, None, second, 1)
        # Columns: rule, total, failed, verdict, failed before, arrived, failing of these, turned.
        assert rows_of(load_report(store, RULES, 1)) == [
            (1, 8, 1, "PASS", 1, 4, 0, 0),
            (2, 8, 6, "FAIL", 1, 4, 4, 1),
            (3, 5, 4, "FAIL", 0, 2, 2, 2),
        ]


def test_load_without_rows_changes_nothing(spark):
    store = Warehouse.fresh(spark, "test")
    first = _frames(spark)[0]
    add_load(store, RULES, None, first, 0)
    before = rows_of(failing_rows(store, RULES, 0))
    add_load(store, RULES, None, first.limit(0), 1)
    assert rows_of(failing_rows(store, RULES, 1)) == before


def test_load_stores_its_own_keys_only(spark):
    store = Warehouse.fresh(spark, "test")
    add_load(store, RULES, None, spark.range(1000).selectExpr("CAST(id AS int) AS id", "'a' AS v"), 0)
    add_load(store, RULES, None, _frames(spark)[1], 1)
    assert store.read_plain("keys-0/load=0").count() == 1000
    assert rows_of(store.read_plain("keys-0/load=1").select("k0", "n")) == [(1, 1), (2, 1), (4, 2)]


def test_single_failing_rows_are_found_without_grouping_all_keys(spark):
    store = Warehouse.fresh(spark, "test")
    rule = Rule(1, "v", row_key=("v",), duplicate_key=("id",), length=(0, 2))
    loads = [[(1, "long"), (None, "wide"), (3, "tall")], [(4, "deep"), (1, "a"), (1, "a")], [(None, "b"), (4, None)]]
    for load, rows in enumerate(loads):
        add_load(store, [rule], None, spark.createDataFrame(rows, "id int, v string"), load)
    found = failing_rows(store, [rule], 2)
    # Columns: value, repeated key, length, the load that brought the row and the one that made it fail.
    assert sorted(found.where("src_value IS NOT NULL").select("src_value", "dupchk", "lenchk", "arrived", "found").collect()) == [
        ("a", 1, 0, 1, 1),
        ("a", 1, 0, 1, 1),
        ("b", 1, 0, 2, 2),
        ("deep", 1, 1, 1, 1),
        ("long", 1, 1, 0, 0),
        ("tall", 0, 1, 0, 0),
        ("wide", 1, 1, 0, 0),
    ]
    assert found.count() == 8
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_changed_threshold_and_removed_rule(spark, data_root):
    old = common.config(spark, f"{data_root}/sf0.001")
    catalog = old.catalog.where("dq_check_id <> 21")
    catalog = catalog.selectExpr(
        *[
            "CAST(IF(dq_check_id = 22, 100, dq_thrshold_per) AS float) AS dq_thrshold_per" if c == "dq_thrshold_per" else c
            for c in catalog.columns
        ]
    )
    new = Config(old.apps, old.groups, catalog, old.tables)
    changed = {r["dq_check_id"]: r for r in compare_configs(spark, old, new).where("changed").collect()}
    assert set(changed) == {21, 22}
    assert changed[21]["old_verdict"] == "PASS" and changed[21]["new_verdict"] is None
    assert (changed[22]["old_verdict"], changed[22]["new_verdict"]) == ("FAIL", "PASS")
    assert changed[22]["old_failed_rows"] == changed[22]["new_failed_rows"] > 0
