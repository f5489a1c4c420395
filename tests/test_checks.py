"""Check semantics on small rows built here, including the odd edge values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablecheck.functions import checks
from tablecheck.operators.suite import evaluate, failing_detail, row_flags, summary_counts
from tablecheck.rules import FLAG_NAMES, Reference, Rule, RuleError, parse_length, parse_type, parse_value_list, rule_from_row
from tablecheck.sources.tables import FunctionResolver

from .conftest import rows_of

# Rows of the edge fixture: (sales_id, load_date, country_cd) and the expected
# flags null, dup, length, values, format, reference for the country-code rule.
EDGE = [
    ("1", "d1", "USA", 0, 0, 0, 0, 0, 0),
    ("2", "d1", "IND", 0, 1, 0, 0, 0, 0),
    ("2", "d1", "USA", 0, 1, 0, 0, 0, 0),
    ("3", "d1", "UK", 0, 0, 0, 1, 0, 0),
    ("4", "d1", None, 1, 0, 0, 0, 1, 1),
    ("5", "d1", "", 1, 0, 1, 1, 1, 1),
    ("6", "d1", "1234", 0, 0, 1, 1, 1, 1),
    ("7", "d1", " ", 0, 0, 1, 1, 0, 1),
    ("8", "d1", "usa", 0, 0, 0, 1, 0, 1),
    ("9", None, "IND", 0, 0, 0, 0, 0, 0),
    (None, "9", "IND", 0, 0, 0, 0, 0, 0),
]
LOOKUP = ["USA"] * 5 + ["IND"] * 3 + ["UK"] * 4

COUNTRY_RULE = Rule(
    check_id=8,
    column="country_cd",
    row_key=("sales_id", "load_date"),
    null=True,
    duplicate_key=("sales_id", "load_date"),
    length=(2, 3),
    values=("'USA'", "'IND'"),
    pattern="[^0-9]",
    reference=Reference(table="country_state_dtl", column="country_cd"),
)


@pytest.fixture(scope="module")
def edge(spark):
    source = spark.createDataFrame([r[:3] for r in EDGE], "sales_id string, load_date string, country_cd string")
    lookup = spark.createDataFrame([(v,) for v in LOOKUP], "country_cd string")
    return source, FunctionResolver(lambda schema, table: lookup)


def test_edge_fixture_flags(edge):
    source, lookup = edge
    ff = evaluate(source, [COUNTRY_RULE], lookup)
    got = rows_of(row_flags(ff, 8))
    expected = sorted(
        [
            (
                "~".join(p for p in (r[0], r[1]) if p is not None),
                r[2],
                r[3],
                r[4],
                r[5],
                r[6],
                None,
                r[7],
                r[8],
                None,
            )
            for r in EDGE
        ],
        key=repr,
    )
    assert got == expected
    assert len(got) == 11  # the lookup's repeated keys never multiply rows


def test_edge_fixture_totals(edge):
    source, lookup = edge
    ff = evaluate(source, [COUNTRY_RULE], lookup)
    (row,) = summary_counts(ff).collect()
    assert row["tot_rec"] == 11
    assert (row["null_chk_cnt"], row["dup_chk_cnt"], row["len_chk_cnt"]) == (2, 2, 3)
    assert (row["lov_chk_cnt"], row["format_chk_cnt"], row["ref_chk_cnt"]) == (5, 3, 5)
    assert row["data_type_chk_cnt"] is None and row["custom_chk_cnt"] is None
    assert row["failed_rows"] == 8
    assert failing_detail(ff).count() == 8


def test_duplicates_compare_columns_not_joined_text(spark):
    # ('9', NULL) and (NULL, '9') share the label '9' but are different keys;
    # 'a~b', NULL and 'a', 'b' share the label 'a~b'.
    df = spark.createDataFrame(
        [("9", None), (None, "9"), ("a~b", None), ("a", "b"), (None, None), (None, None)], "k1 string, k2 string"
    )
    rule = Rule(check_id=1, column="k1", row_key=("k1", "k2"), duplicate_key=("k1", "k2"))
    flags = {(r["rowkeyval"], r["dupchk"]) for r in row_flags(evaluate(df, [rule]), 1).collect()}
    assert flags == {("9", 0), ("a~b", 0), ("", 1)}


@pytest.mark.parametrize(
    "value,expected",
    [(" 34", 0), ("34 ", 0), ("+5", 0), ("-1", 0), ("127", 0), ("", 1), ("34.0", 1), ("250", 1), ("1e2", 1), ("unknown", 1), (None, 0)],
)
def test_type_check_tinyint(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(checks.type_flag(F.col("v"), "tinyint")).first()[0] == expected


def test_type_check_on_numbers(spark):
    df = spark.createDataFrame([(5,), (300,), (None,)], "v bigint")
    assert [r[0] for r in df.select(checks.type_flag(F.col("v"), "tinyint")).collect()] == [0, 1, 0]


def test_custom_check_null_passes(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-2.0,), (None,)], "prod_price double")
    assert [r[0] for r in df.select(checks.custom_flag("prod_price >= 0")).collect()] == [0, 0, 1, 0]


def test_null_check_on_non_text_column(spark):
    df = spark.createDataFrame([(1,), (None,)], "v int")
    assert [r[0] for r in df.select(checks.null_flag(F.col("v"), df.schema["v"].dataType)).collect()] == [0, 1]


def test_length_counts_code_points(spark):
    # An emoji outside the basic plane is one character.
    df = spark.createDataFrame([("ab\U0001F600",), ("QD ",), ("",)], "v string")
    assert [r[0] for r in df.select(checks.length_flag(F.col("v"), 3, 3)).collect()] == [0, 0, 1]


def test_rule_filter_scopes_totals_and_duplicates(spark):
    df = spark.createDataFrame(
        [("1", "USA"), ("1", "USA"), ("2", "USA"), ("2", "usa"), ("3", None), ("3", None)], "sales_id string, country_cd string"
    )
    rule = Rule(check_id=16, column="sales_id", row_key=("sales_id",), duplicate_key=("sales_id",), filter="country_cd = 'USA'")
    (row,) = summary_counts(evaluate(df, [rule])).collect()
    assert (row["tot_rec"], row["dup_chk_cnt"], row["failed_rows"]) == (3, 2, 2)


def test_parameter_validation():
    assert parse_length(" ( 2 , 3 ) ") == (2, 3)
    with pytest.raises(RuleError) as err:
        parse_length("(5,2)")
    assert err.value.reason == "bad_length"
    assert parse_value_list("('USA', 'IND')") == ("'USA'", "'IND'")
    for bad in ("('USA', NULL)", "USA,IND", "(upper(x))"):
        with pytest.raises(RuleError) as err:
            parse_value_list(bad)
        assert err.value.reason == "bad_list"
    assert parse_type("TINYINT") == "tinyint"
    with pytest.raises(RuleError) as err:
        parse_type("tinyinteger")
    assert err.value.reason == "bad_type"


def test_rule_from_catalog_row_switches():
    row = {
        "dq_check_id": 15,
        "src_col": "load_date    ",
        "rowkey": "sales_id ,load_date  ",
        "null_chk": "N",
        "dup_chk": "Y",
        "format_chk": "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'",
        "dq_app_id": " 1",
        "active_flag": "Y",
    }
    rule = rule_from_row(row)
    assert rule.column == "load_date"
    assert rule.row_key == ("sales_id", "load_date")
    assert rule.null is False
    assert rule.duplicate_key == ("sales_id", "load_date")
    assert rule.pattern == "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    assert rule.app_id == 1
    assert rule.enabled == (False, True, False, False, False, True, False, False)
    assert set(FLAG_NAMES) >= {"nullchk", "customchk"}


@pytest.mark.parametrize("cell,on", [(None, False), ("", False), ("   ", False), ("N", False), (" n ", False), ("Y", True), (" Y", True)])
def test_switch_cells(cell, on):
    rule = rule_from_row({"dq_check_id": 1, "src_col": "c", "null_chk": cell, "dup_chk": cell, "active_flag": "Y"})
    assert rule.null is on
    assert (rule.duplicate_key is not None) is on


def test_rule_with_empty_scope_passes(spark):
    from tablecheck.operators.suite import RunInfo, labelled_summary, rule_labels

    df = spark.createDataFrame([("a",), (None,)], "c string")
    rule = Rule(check_id=3, column="c", row_key=("c",), null=True, filter="c = 'zzz'", threshold=0.0)
    ff = evaluate(df, [rule])
    run = RunInfo.at(datetime(2026, 1, 1), 1)
    (row,) = labelled_summary(summary_counts(ff), rule_labels(spark, [rule]), run).collect()
    assert (row["tot_rec"], row["null_chk_cnt"], row["failed_rows"]) == (0, 0, 0)
    assert row["failed_pct"] is None and row["verdict"] == "PASS"
    assert row["load_time"] == "20260101000000"


def test_large_lookups_are_hashed_not_sorted(spark, capsys):
    rule = Rule(check_id=1, column="id", row_key=("id",), reference=Reference("known", "id"))
    flags = row_flags(evaluate(spark.range(600_010), [rule], lambda schema, table: spark.range(10, 600_010)), 1)
    flags.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert flags.where("refchk = 1").count() == 10


def test_integer_types_take_exactly_the_values_they_can_hold(spark):
    texts = ["127", "128", "-128", "-129", " +5 ", "1.0", "", None, "0" * 50 + "5", "9" * 50, str(2**63 - 1), str(2**63), str(-(2**63)), "2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = df.select("t", *[checks.type_flag(F.col("t"), name).alias(name) for name in ("tinyint", "int", "bigint")])

    def fails(text, bits):
        digits = text is not None and text.strip().lstrip("+-").isdigit()
        return int(text is not None and not (digits and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)))

    assert [tuple(r) for r in flags.collect()] == [(t, fails(t, 8), fails(t, 32), fails(t, 64)) for t in texts]
    # Casts to integer types raise an error inside Spark for each value that doesn't fit.
    assert "as tinyint)" not in flags._jdf.queryExecution().optimizedPlan().toString().lower()
