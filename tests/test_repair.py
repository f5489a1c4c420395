"""Value repair on rows made up for the test, and its laws on the sale lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecheck.operators.repair import accepted_spellings, repair_log, repair_values
from tablecheck.plans import retail
from tablecheck.rules import Reference, Rule

from .conftest import rows_of


def test_repairs_case_and_spaces_only(spark):
    codes = ["USA", "usa", " Usa ", "U.S.A.", "IND", "ind", "Fr", "fr", "FR", "", "  ", None, "DEU"]
    source = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, n int")
    lookup = spark.createDataFrame([("USA",), ("USA",), ("Fr",), ("FR",), ("IND",), ("",), (None,)], "code string")
    rules = [
        Rule(check_id=1, column="code", values=("'USA'", "'Fr'", "'FR'", "'DEU'", "''")),
        Rule(check_id=2, column="CODE", reference=Reference(table="lookup", column="code")),
        Rule(check_id=3, column="n", values=("1",)),
    ]
    accepted = accepted_spellings(source, rules, lambda schema, table: lookup)
    assert set(accepted) == {"code"}
    repaired = repair_values(source, accepted).orderBy("n").collect()
    # IND passes the lookup only; Fr and FR are both accepted, so fr stays.
    assert [r["code"] for r in repaired] == ["USA", "USA", "USA", *codes[3:]]
    assert [r["repaired_columns"] for r in repaired] == [["code"] if i in (1, 2) else [] for i in range(len(codes))]
    assert rows_of(repair_log(source, accepted)) == [("code", " Usa ", "USA", 1), ("code", "usa", "USA", 1)]


def test_repair_keeps_rows_and_is_final(spark, data_root):
    folder = f"{data_root}/odd"
    source = spark.read.parquet(f"{folder}/cust_prod_detl.parquet")
    repaired = retail.value_repair(spark, folder)
    assert repaired.columns == [*source.columns, "repaired_columns"]
    assert repaired.count() == source.count()
    changed = repaired.where(F.size("repaired_columns") > 0)
    assert changed.count() > 0
    assert rows_of(repaired.where(F.size("repaired_columns") == 0).drop("repaired_columns").exceptAll(source)) == []
