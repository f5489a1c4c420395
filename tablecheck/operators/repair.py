"""Repairing values that miss an accepted one by letter case or surrounding spaces only.

A column's accepted values are those that pass every list and lookup check on
it.  Another value is repaired when exactly one accepted value equals it once
both are trimmed and lower-cased; NULL, empty and blank values stay.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..rules import Rule
from ..sources.tables import TableResolver
from .suite import lookup_keys


def _plain(value: Column) -> Column:
    return F.lower(F.trim(value))


def accepted_spellings(source: DataFrame, rules: Iterable[Rule], tables: TableResolver) -> dict[str, DataFrame]:
    """Per text column with a list or lookup check: ``plain`` values and the one ``accepted`` value of each."""
    passing: dict[str, list[DataFrame]] = {}
    names = {f.name.lower(): f.name for f in source.schema.fields if isinstance(f.dataType, StringType)}
    for rule in rules:
        name = names.get(rule.column.lower())
        if name is None:
            continue
        if rule.values is not None:
            members = F.array(*[F.expr(v).cast("string") for v in rule.values])
            passing.setdefault(name, []).append(source.sparkSession.range(1).select(F.explode(members).alias("accepted")).distinct())
        if rule.reference is not None:
            ref = rule.reference
            keys = lookup_keys(tables(ref.schema, ref.table), ref.column, ref.filter, "accepted")
            passing.setdefault(name, []).append(keys.select(F.col("accepted").cast("string")))
    in_all = lambda a, b: a.join(b, "accepted", "left_semi")
    return {
        name: functools.reduce(in_all, sets)
        .groupBy(_plain(F.col("accepted")).alias("plain"))
        .agg(F.count_distinct("accepted").alias("n"), F.min("accepted").alias("accepted"))
        .where("n = 1 and plain <> ''")
        .select("plain", "accepted")
        for name, sets in passing.items()
    }


def repair_values(source: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of ``source``, repaired where due, and ``repaired_columns``: the names of its changed columns."""
    rows, new = source, {}
    for i, (name, spellings) in enumerate(accepted.items()):
        found = f"__tc_accepted{i}"
        spellings = spellings.select(F.col("plain").alias(found + "_key"), F.col("accepted").alias(found))
        rows = rows.join(spellings, _plain(F.col(name)) == F.col(found + "_key"), "left")
        new[name] = F.coalesce(F.col(found), F.col(name))
    changed = [F.when(new[c] != F.col(c), F.lit(c)) for c in source.columns if c in new]
    names = F.array_compact(F.array(*changed)) if changed else F.array().cast("array<string>")
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in source.columns], names.alias("repaired_columns"))


def repair_log(source: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """``column_name``, ``old_value``, ``new_value`` and the ``row_count`` of each repair.

    Values are counted before they meet the accepted ones, so a frequent value
    is one row per task.
    """
    log = source.sparkSession.createDataFrame([], "column_name string, old_value string, new_value string, row_count bigint")
    for name, spellings in accepted.items():
        values = source.groupBy(F.col(name).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count"))
        repaired = values.join(spellings, _plain(F.col("old_value")) == F.col("plain")).where("old_value <> accepted")
        log = log.unionByName(repaired.select(F.lit(name).alias("column_name"), "old_value", F.col("accepted").alias("new_value"), "row_count"))
    return log
