"""Profiles against brute-force counts computed in Python."""

from __future__ import annotations

import pytest

from tablecheck.operators import profile

ODD_TEXT = ["A", "a", "A ", "", " ", "\t", " ", None, "é", "é", "\U0001F600x", "A"]


def test_column_profile_matches_brute_force(spark):
    df = spark.createDataFrame([(v, "x" if v else None) for v in ODD_TEXT], "c string, d string")
    got = {r["column_name"]: r.asDict() for r in profile.column_profile(df).collect()}
    for name, values in (("c", ODD_TEXT), ("d", ["x" if v else None for v in ODD_TEXT])):
        present = [v for v in values if v is not None]
        lengths = [len(v) for v in present]
        expected = {
            "column_name": name,
            "rows": len(values),
            "nulls": values.count(None),
            "empties": values.count(""),
            "blanks": sum(1 for v in present if v and v.isspace()),
            "distinct_values": len(set(present)),
            "min_len": min(lengths) if lengths else None,
            "max_len": max(lengths) if lengths else None,
        }
        assert got[name] == expected


def test_approx_distinct_within_five_percent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/cust_prod_detl.parquet")
    (row,) = profile.approx_distinct(df, ("sales_id", "load_date"), "sales_id").collect()
    exact_keys = df.select("sales_id", "load_date").distinct().count()
    exact_ids = df.where("sales_id IS NOT NULL").select("sales_id").distinct().count()
    assert row["rows"] == df.count()
    assert abs(row["approx_keys"] - exact_keys) <= 0.05 * exact_keys
    assert abs(row["approx_ids"] - exact_ids) <= 0.05 * exact_ids


def test_length_percentiles_within_rank_tolerance(spark, sf001):
    df = spark.read.parquet(f"{sf001}/cust_prod_detl.parquet")
    got = {r["column_name"]: r for r in profile.length_percentiles(df).collect()}
    for column in ("feedback", "sales_id", "prod_feat_3"):
        lengths = sorted(len(r[0]) for r in df.select(column).where(f"{column} IS NOT NULL").collect())
        n = len(lengths)
        assert got[column]["non_null"] == n
        for key, f in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[column][key]
            assert value in lengths
            # Some rank holding the value lies within 1% of n from f * n.
            first = lengths.index(value)
            last = n - 1 - lengths[::-1].index(value)
            target = f * n
            assert first - 0.01 * n <= target <= last + 1 + 0.01 * n


def test_empty_column_gives_null_percentiles(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    (row,) = profile.length_percentiles(df).collect()
    assert row["non_null"] == 0 and row["p50"] is None


@pytest.mark.parametrize("column,check", [("cust_region", "lov_chk"), ("sales_id", "null_chk")])
def test_rule_suggestions(spark, sf001, column, check):
    df = spark.read.parquet(f"{sf001}/cust_prod_detl.parquet")
    got = {(r["column_name"], r["check"]): r for r in profile.suggest_rules(df).collect()}
    assert (column, check) in got
    assert 0 < got[(column, check)]["support"] <= 1


def test_suggestions_for_a_small_table(spark):
    # Made up for the test: two colours and a misspelt one, dates, and a long text in most rows.
    rows = [("RED" if i % 2 else "BLUE", "2025-01-02", "x" * 100) for i in range(199)] + [("red ", None, "short")]
    got = {tuple(r)[:3]: round(r["support"], 3) for r in profile.suggest_rules(spark.createDataFrame(rows, "c string, d string, t string")).collect()}
    assert got == {
        ("c", "null_chk", "Y"): 1.0,
        ("c", "lov_chk", "('BLUE','RED')"): 0.995,
        ("c", "len_chk", "(3,4)"): 1.0,
        ("c", "format_chk", "'^[A-Z]+$'"): 0.995,
        ("d", "null_chk", "Y"): 0.995,
        ("d", "lov_chk", "('2025-01-02')"): 0.995,
        ("d", "len_chk", "(10,10)"): 0.995,
        ("d", "format_chk", "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"): 0.995,
        ("t", "null_chk", "Y"): 1.0,
        ("t", "len_chk", "(100,100)"): 0.995,
        ("t", "format_chk", "'^[A-Za-z]+$'"): 1.0,
    }
