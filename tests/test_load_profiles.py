"""Profiles of spans of loads against the rows themselves."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tablecheck.operators import load_profiles
from tablecheck.plans import profiles


def _agrees(found, values):
    held = [v for v in values if v is not None]
    sizes = sorted(len(v) if isinstance(v, str) else v for v in held)
    assert (found["rows"], found["nulls"]) == (len(values), len(values) - len(held))
    assert abs(found["distinct_values"] - len(set(held))) <= 0.05 * len(set(held))
    for name, f in load_profiles.FRACTIONS.items():
        value, slack = found[name], 0.01 * len(held) + 1
        assert (value is None) == (not held)
        assert not held or value in sizes and bisect_left(sizes, value) - slack <= f * len(held) <= bisect_right(sizes, value) + slack


def test_spans_agree_with_the_rows(spark, data_root):
    folder = f"{data_root}/odd"
    source = spark.read.parquet(f"{folder}/cust_prod_detl.parquet").where("load_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'").collect()
    found = profiles.profile_store(spark, folder).collect()
    assert {r["span"] for r in found} == {r["load_date"][:7] for r in source} | {"all"}
    for r in found:
        _agrees(r, [s[r["column_name"]] for s in source if r["span"] in ("all", s["load_date"][:7])])


def test_a_load_replaces_its_own_day_only(spark, tmp_path):
    path = f"{tmp_path}/loads"
    load = lambda rows: load_profiles.store_loads(spark.createDataFrame(rows, "d string, x string, n int"), "d", path, ["x", "n"])
    load([("2025-01-01", "a", 1), ("2025-01-02", None, None), ("2025-02-30", "never", 1), (None, "a", 1)])
    load([("2025-01-02", "b", 5), ("2025-01-02", "cc", 7)])
    load([("2025-01-02", "b", 5), ("2025-01-02", "cc", 7)])
    found = {r["column_name"]: tuple(r)[2:5] for r in load_profiles.profile_spans(spark, path, F.array(F.lit("all"))).collect()}
    assert found == {"x": (3, 0, 3.0), "n": (3, 0, 3.0)}
