"""Config files and catalog normalisation, on config lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.catalog import ConfigError, ConfigSnapshot, active_rules
from tablecheck.sources import config

from .conftest import rows_of

LINES = "file_name string, line_no int, line string"


def _rule_line(rule_id, column, date, threshold="3", custom=""):
    fields = [str(rule_id), f"app-{column}", "7", "5", "retail_raw", "cust_prod_detl", f"{column}  ", "sales_id ,load_date",
              "", threshold, "Y", "", "", "", "", "", "", "", "", "", custom, "", "Y", date]
    return "~".join(fields)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        # A loaded file: LF, no header, a 25th empty field.
        ("dq_chk_master_1.txt", 1, _rule_line(60, "sales_id", "2026-01-05") + "~"),
        ("dq_chk_master_1.txt", 2, _rule_line(62, "prod_price", "2026-01-05", custom="prod_price > 0")),
        ("dq_chk_master_1.txt", 3, _rule_line(63, "cust_sex", "2026-01-04")),
        ("dq_chk_master_1.txt", 4, _rule_line("x64", "state_cd", "2026-01-05")),
        ("dq_chk_master_1.txt", 5, "67~short~line"),
        ("dq_chk_master_1.txt", 6, _rule_line(65, "feedback", "2026-01-05", threshold="abc")),
        ("dq_chk_master_1.txt", 7, ""),
        # A spreadsheet export: CRLF, padded header, delimiter-only rows, M/d/yyyy dates.
        ("dq_chk_master.csv", 1, "dq_check_id ~dq_check_nm~" + "~".join(["x"] * 22) + "\r"),
        ("dq_chk_master.csv", 2, _rule_line(60, "sales_id", "1/5/2026") + "~\r"),
        ("dq_chk_master.csv", 3, _rule_line(62, "prod_price", "1/5/2026", custom="prod_price >= 0") + "~\r"),
        ("dq_chk_master.csv", 4, _rule_line(63, "cust_sex", "1/5/2026") + "~\r"),
        ("dq_chk_master.csv", 5, "~" * 24 + "\r"),
        ("dq_app_config.csv", 1, "dq_app_name~dq_app_id~active_flag~last_updt_dt~\r"),
        ("dq_app_config.csv", 2, " app_returns_dq ~ 5 ~ Y ~1/5/2026~\r"),
        ("dq_app_config_1.txt", 1, "app_returns_dq~5~Y~2026-01-05"),
        ("dq_app_config_1.txt", 2, "app_bad~x6~Y~2026-01-05"),
        ("dq_group_config_1.txt", 1, "g7~7~5~retail_raw~cust_prod_detl~load_date >= '2025-12-01'~Y~2026-01-05"),
        ("dq_group_config_1.txt", 2, "g7~7~5~retail_raw~cust_prod_detl~load_date >= '2025-11-01'~Y~2026-01-06"),
        ("other_file.txt", 1, "ignored"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_rule_files_of_both_styles(lines):
    rules = config.load_config(lines, config.RULES).rows
    got = {r["dq_check_id"]: r for r in rules.collect()}
    # 60 is the same rule in both files; 63's later version wins; 62 conflicts.
    assert sorted(got) == [60, 63]
    assert got[60]["src_col"] == "sales_id"
    assert got[60]["rowkey"] == "sales_id ,load_date"
    assert got[60]["dq_threshold_per"] == 3.0
    assert got[60]["dup_chk"] is None
    assert got[63]["last_updt_dt"] == dt.date(2026, 1, 5)


def test_rejects_with_reasons(lines):
    rejects = rows_of(config.load_all_rejects(lines).select("file_name", "line_no", "reason"))
    assert rejects == sorted(
        [
            ("dq_chk_master_1.txt", 4, "bad_value"),
            ("dq_chk_master_1.txt", 5, "field_count"),
            ("dq_chk_master_1.txt", 6, "bad_value"),
            ("dq_chk_master_1.txt", 2, "conflict"),
            ("dq_chk_master.csv", 3, "conflict"),
            ("dq_app_config_1.txt", 2, "bad_value"),
        ],
        key=repr,
    )


def test_app_and_group_files(lines):
    apps = config.load_config(lines, config.APPS).rows.collect()
    assert [(a["dq_app_name"], a["dq_app_id"], a["last_updt_dt"]) for a in apps] == [("app_returns_dq", 5, dt.date(2026, 1, 5))]
    groups = config.load_config(lines, config.GROUPS).rows.collect()
    assert [(g["dq_grp_id"], g["filter"]) for g in groups] == [(7, "load_date >= '2025-11-01'")]


def test_merge_is_idempotent(spark, lines, sf001):
    existing = spark.read.parquet(f"{sf001}/dq_chk_master.parquet")
    loaded = config.load_config(lines, config.RULES).rows
    once = config.merge_rules(loaded, existing)
    twice = config.merge_rules(loaded, once.withColumnRenamed("dq_threshold_per", "dq_thrshold_per"))
    assert rows_of(once) == rows_of(twice)
    ids = [r[0] for r in once.select("dq_check_id").collect()]
    assert len(ids) == len(set(ids))


def test_catalog_versions(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/dq_chk_master.parquet")
    rules = config.rule_catalog(catalog)
    by_id = {r["dq_check_id"]: r for r in rules.collect()}
    assert by_id[12]["error_rec_limit"] == 1000  # the later version wins
    assert rules.count() == rules.select("dq_check_id").distinct().count()


def test_active_rules_need_rule_group_and_app(spark, sf001):
    def read(t):
        return spark.read.parquet(f"{sf001}/{t}.parquet")

    active = {r["dq_check_id"] for r in active_rules(read("dq_app_config"), read("dq_group_config"), read("dq_chk_master")).collect()}
    assert 17 not in active  # inactive rule
    assert 51 not in active  # its application is inactive
    assert 61 not in active  # its group is inactive
    assert {1, 8, 21, 41}.issubset(active)


def test_unknown_application(spark, sf001):
    def read(t):
        return spark.read.parquet(f"{sf001}/{t}.parquet")

    snap = ConfigSnapshot.take(read("dq_app_config"), read("dq_group_config"), read("dq_chk_master"))
    assert snap.application_id(" app_retail_dq ") == 1
    with pytest.raises(ConfigError):
        snap.application_id("no_such_app")


def test_parse_date_forms(spark):
    df = spark.createDataFrame([("2025-06-01",), ("6/1/2025",), ("2025/06/01",), ("junk",)], "d string")
    assert [r[0] for r in df.select(config.parse_date(F.col("d"))).collect()] == [
        dt.date(2025, 6, 1),
        dt.date(2025, 6, 1),
        None,
        None,
    ]


def test_files_read_as_lines_parse_like_the_line_table(spark, lines, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for name, no, text in lines.collect():
        by_file.setdefault(name, []).append((no, text))
    for name, numbered in by_file.items():
        body = "\n".join(text for _, text in sorted(numbered)) + "\n"
        (folder / name).write_bytes(body.encode("utf-8"))
    read = config.read_config_files(spark, str(folder))
    assert rows_of(read) == rows_of(lines)
    for kind in config.KINDS:
        assert rows_of(config.load_config(read, kind).rows) == rows_of(config.load_config(lines, kind).rows)
