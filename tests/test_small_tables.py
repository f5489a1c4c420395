"""Packaged jobs on a few sale lines and rules made up for the test, with results written by hand."""

from __future__ import annotations

import pytest
from tablecheck.plans import retail

from .conftest import rows_of

SALES = [
    ("1", "2025-12-15", "USA", 5.0),
    ("1", "2025-12-15", "USA", 5.0),
    ("1", "2025-12-14", "USA", -1.0),
    ("2", "2025-12-15", None, 2.0),
    ("3", None, "usa", None),
    ("3", "2025-12-14", "", -1.0),
    ("4", "2025/12/15", "IND", 1.0),
]
APPS = [("app_retail_dq", 1, "Y"), ("app_orders_dq", 2, " Y"), ("app_retail_daily", 3, "Y"), ("app_old", 4, "N")]
GROUPS = [
    (" lines", 1, 1, "retail_raw", "cust_prod_detl", "", "Y"),
    ("orders", 2, 2, "tpch", "orders", None, "Y"),
    ("off", 3, 2, "tpch", "orders", None, "N"),
    ("daily", 4, 3, "retail_raw", "cust_prod_detl", "load_date = '2025-12-15'", "Y"),
    ("old", 5, 4, "retail_raw", "cust_prod_detl", None, "Y"),
]
RULE_FIELDS = (
    "dq_check_id int, dq_check_nm string, dq_group_id int, dq_app_id string, src_schema string, src_tbl string, "
    "src_col string, rowkey string, filter string, dq_thrshold_per float, null_chk string, dup_chk string, "
    "len_chk string, lov_chk string, data_type_chk string, format_chk string, ref_chk_schema string, "
    "ref_chk_tbl string, ref_chk_col string, ref_chk_filter string, custom_chk string, error_rec_limit int, "
    "active_flag string, last_updt_dt string"
)


def _rule(check_id, group, column, schema="retail_raw", active="Y", **params):
    values = {
        "dq_check_id": check_id,
        "dq_check_nm": f"rule {check_id} ",
        "dq_group_id": group,
        "src_schema": schema,
        "src_tbl": "cust_prod_detl",
        "src_col": f" {column}",
        "rowkey": "sales_id ,load_date",
        "active_flag": active,
        "last_updt_dt": "2025-06-01",
        **params,
    }
    return tuple(values.get(f.split()[0]) for f in RULE_FIELDS.split(", "))


RULES = [
    _rule(1, 1, "country_cd", null_chk="Y", lov_chk="('USA','IND')"),
    _rule(2, 1, "sales_id", dup_chk="Y", filter="country_cd = 'USA'"),
    _rule(3, 1, "sales_id", active="N", null_chk="Y"),
    _rule(4, 1, "prod_price", custom_chk="prod_price > 0"),
    _rule(9, 1, "sales_id", schema="elsewhere", active="N", null_chk="Y"),
    _rule(41, 4, "sales_id", dup_chk="sales_id"),
    _rule(42, 4, "country_cd", null_chk="Y"),
]


def _write(spark, folder, sales):
    tables = {
        "cust_prod_detl": (sales, "sales_id string, load_date string, country_cd string, prod_price double"),
        "country_state_dtl": ([("USA", "NY")], "country_cd string, state_cd string"),
        "orders": ([(1,), (2,), (2,)], "o_orderkey bigint"),
        "dq_app_config": (
            [(*a, "2025-06-01") for a in APPS],
            "dq_app_name string, dq_app_id int, active_flag string, last_updt_dt string",
        ),
        "dq_group_config": (
            [(*g, "2025-06-01") for g in GROUPS],
            "dq_grp_name string, dq_grp_id int, dq_app_id int, schema_name string, table_nm string, filter string, "
            "active_flag string, last_updt_dt string",
        ),
        "dq_chk_master": (RULES, RULE_FIELDS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("small"), SALES)


def _sorted(*rows):
    return sorted(rows, key=repr)


def test_group_filter(spark, folder):
    assert rows_of(retail.group_filter(spark, folder)) == [(41, 3, 2), (42, 3, 1)]


def test_suite_detail(spark, folder):
    flags = ("nullchk", "dupchk", "lovchk", "customchk")
    got = retail.suite_detail(spark, folder).select("dq_check_id", "rowkeyval", "src_value", "tot_rec", *flags)
    assert rows_of(got) == _sorted(
        (1, "2~2025-12-15", None, 7, 1, None, 0, None),
        (1, "3", "usa", 7, 0, None, 1, None),
        (1, "3~2025-12-14", "", 7, 1, None, 1, None),
        (2, "1~2025-12-15", "1", 3, None, 1, None, None),
        (2, "1~2025-12-15", "1", 3, None, 1, None, None),
        (4, "1~2025-12-14", "-1.0", 7, None, None, None, 1),
        (4, "3~2025-12-14", "-1.0", 7, None, None, None, 1),
    )


def test_row_failure_count(spark, folder):
    assert rows_of(retail.row_failure_count(spark, folder)) == [(0, 1), (1, 5), (2, 1)]


def test_daily_failure_rates(spark, folder):
    assert rows_of(retail.daily_failure_rates(spark, folder)) == _sorted(
        (1, "2025-12-15", 3, 1, 33.333333),
        (1, "2025-12-14", 2, 1, 50.0),
        (1, "2025/12/15", 1, 0, 0.0),
        (1, None, 1, 1, 100.0),
        (2, "2025-12-15", 2, 2, 100.0),
        (2, "2025-12-14", 1, 0, 0.0),
        (4, "2025-12-15", 3, 0, 0.0),
        (4, "2025-12-14", 2, 2, 100.0),
        (4, "2025/12/15", 1, 0, 0.0),
        (4, None, 1, 0, 0.0),
    )


def test_top_failing_values(spark, folder):
    got = retail.top_failing_values(spark, folder)
    assert rows_of(got.select("dq_check_id", "src_value", "failures")) == _sorted(
        (1, None, 1), (1, "", 1), (1, "usa", 1), (2, "1", 2), (4, "-1.0", 2)
    )


def test_column_coverage(spark, folder):
    assert rows_of(retail.column_coverage(spark, folder)) == _sorted(
        ("country_cd", 2, 3), ("load_date", 0, 0), ("prod_price", 1, 1), ("sales_id", 2, 2)
    )
