"""Rule validation reasons, on a catalog and tables made up for the tests."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tablecheck.operators.catalog import validate_rules
from tablecheck.sources.config import RULE_FIELDS
from tablecheck.sources.tables import FunctionResolver, UnknownTable


def _catalog(spark, rows):
    names = [n if n != "dq_threshold_per" else "dq_thrshold_per" for n, _ in RULE_FIELDS]
    schema = StructType.fromDDL(", ".join(f"{n} string" for n in names))
    full = []
    for r in rows:
        base = dict.fromkeys(names)
        base.update(
            {"dq_group_id": "1", "src_schema": "s", "src_tbl": "t", "rowkey": "id", "active_flag": "Y", "last_updt_dt": "2025-01-01"}
        )
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, schema)


def test_every_reason(spark):
    source = spark.createDataFrame([(1, "a", 2.0)], "id int, code string, price double")
    lookup = spark.createDataFrame([("a", 5)], "code string, population bigint")
    tables = {("s", "t"): source, ("s", "lk"): lookup}

    def resolve(schema, table):
        if (schema, table) not in tables:
            raise UnknownTable(f"{schema}.{table}")
        return tables[(schema, table)]

    groups = spark.createDataFrame(
        [("g", "1", "1", "s", "t", "", "Y", "2025-01-01")],
        "dq_grp_name string, dq_grp_id string, dq_app_id string, schema_name string, table_nm string, "
        "filter string, active_flag string, last_updt_dt string",
    )
    catalog = _catalog(
        spark,
        [
            {"dq_check_id": "1", "src_col": "code", "null_chk": "Y"},
            {"dq_check_id": "2", "src_col": "code", "len_chk": "(1,2)", "last_updt_dt": "2025-02-01"},
            {"dq_check_id": "2", "src_col": "code", "len_chk": "(1,3)", "last_updt_dt": "2/1/2025"},
            {"dq_check_id": "3", "src_col": "code", "dq_group_id": "9"},
            {"dq_check_id": "4", "src_col": "nope"},
            {"dq_check_id": "5", "src_col": "code", "rowkey": "id, missing"},
            {"dq_check_id": "6", "src_col": "code", "len_chk": "(5,2)"},
            {"dq_check_id": "7", "src_col": "code", "lov_chk": "('a', NULL)"},
            {"dq_check_id": "8", "src_col": "code", "data_type_chk": "tinyinteger"},
            {"dq_check_id": "9", "src_col": "code", "ref_chk_schema": "s", "ref_chk_tbl": "absent", "ref_chk_col": "code"},
            {"dq_check_id": "10", "src_col": "code", "ref_chk_schema": "s", "ref_chk_tbl": "lk", "ref_chk_col": "absent"},
            {"dq_check_id": "11", "src_col": "price", "custom_chk": "price +"},
            {"dq_check_id": "12", "src_col": "price", "custom_chk": "price * 2"},
            {"dq_check_id": "13", "src_col": "code", "filter": "no_such_column = 1"},
            {"dq_check_id": "14", "src_col": "code", "ref_chk_schema": "s", "ref_chk_tbl": "lk", "ref_chk_col": "code",
             "ref_chk_filter": "population > 0"},
            {"dq_check_id": "15", "src_col": "code", "ref_chk_schema": "s", "ref_chk_tbl": "lk", "ref_chk_col": "code",
             "ref_chk_filter": "price > 0"},
            {"dq_check_id": "16", "src_col": "code", "dup_chk": "id, absent"},
            {"dq_check_id": "17", "src_col": "code", "format_chk": "'[a-'"},
            {"dq_check_id": "18", "src_col": "code", "format_chk": "'^[a-z]+$'"},
            {"dq_check_id": "19", "src_col": "code", "lov_chk": "(1, 2)"},
            {"dq_check_id": "20", "src_col": "price", "lov_chk": "(1, '2.5')"},
            {"dq_check_id": "21", "src_col": "price", "lov_chk": "('high')"},
            {"dq_check_id": "22", "src_col": "code", "dup_chk": "Y", "rowkey": " "},
            {"dq_check_id": "23", "src_col": "code", "filter": "count(*) > 1"},
        ],
    )
    got = {r["dq_check_id"]: (r["valid"], r["reason"]) for r in validate_rules(spark, catalog, groups, FunctionResolver(resolve)).collect()}
    assert got == {
        1: (True, None),
        2: (False, "conflict"),
        3: (False, "unknown_group"),
        4: (False, "unknown_column"),
        5: (False, "unknown_column"),
        6: (False, "bad_length"),
        7: (False, "bad_list"),
        8: (False, "bad_type"),
        9: (False, "bad_reference"),
        10: (False, "bad_reference"),
        11: (False, "bad_predicate"),
        12: (False, "bad_predicate"),
        13: (False, "bad_predicate"),
        14: (True, None),
        15: (False, "bad_predicate"),
        16: (False, "unknown_column"),
        17: (False, "bad_format"),
        18: (True, None),
        19: (False, "bad_list"),
        20: (True, None),
        21: (False, "bad_list"),
        22: (False, "unknown_column"),
        23: (False, "bad_predicate"),
    }
