"""Keeping check results of a growing table up to date.

Rows arrive in numbered loads.  ``add_load`` checks only the rows of one load
and adds to the stored results; the rows that came before are not read again.
The store holds, under one folder:

* ``scope/load=N``: per rule, the rows of load N that it covers;
* ``rows/load=N``: failing rows found by load N that later loads can't change;
* ``keys-J/load=N``: per key of a duplicate check in load N, its rows there, and
  for a single row its values, so that the row can be reported when a later load
  repeats its key;
* ``again-J/load=N``: what earlier loads held of the keys that load N repeats.

A load writes its own keys only, so the store grows with the rows that arrive.
It reads what earlier loads wrote and replaces its own folders, so applying it
again, also after a stop, changes nothing.  Lookups count as they are when a
load is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import FLAG_NAMES, Rule
from ..sources.tables import TableResolver
from ..sources.warehouse import Warehouse
from .suite import FAILED_BITS, evaluate, failing_detail, flag_from_mask, summary_counts, verdict

DETAIL = ["dq_check_id", "rowkeyval", "src_value"]

# The duplicate flag within a rule's flag mask.
KEY_UNIQUE, KEY_REPEATED = (code << 2 * FLAG_NAMES.index("dupchk") for code in (1, 2))


def _duplicate_checks(rules: Sequence[Rule]) -> list[tuple[tuple, list[Rule]]]:
    """Rules with a duplicate check by their key and filter, in a fixed order."""
    groups: dict[tuple, list[Rule]] = {}
    for r in rules:
        if r.duplicate_key is not None:
            groups.setdefault((r.duplicate_key, r.filter), []).append(r)
    return list(groups.items())


def _keyed_rows(rows: DataFrame, key: Sequence[str], where: str | None, rules: list[Rule], lookup, load: int) -> DataFrame:
    """The rows in a duplicate check's scope: key, values and other flags for each of its rules."""
    scope = rows if where is None else rows.where(F.expr(where))
    ff = evaluate(scope, rules, lookup, with_duplicates=False)
    values = [
        F.struct(F.lit(r.check_id).alias("dq_check_id"), *[e[c].alias(c) for c in ("rowkeyval", "src_value", "mask")])
        for r, e in zip(ff.rules, ff.exprs)
    ]
    return ff.df.select(
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(key)],
        F.lit(1).cast("bigint").alias("n"),
        F.array(*values).alias("row"),
        F.lit(load).alias("arrived"),
    )


def _reported(rows: DataFrame, duplicate_flag: int, found: Column) -> DataFrame:
    """Keyed rows as failing rows: one per rule, with flags."""
    each = rows.select("arrived", F.inline("row"))
    mask = F.col("mask") + F.lit(duplicate_flag)
    return each.select(
        *DETAIL, *[flag_from_mask(mask, i).alias(f) for i, f in enumerate(FLAG_NAMES)], "arrived", found.alias("found")
    )


def _fails_alone() -> Column:
    """Whether a keyed row fails one of the rule's other checks."""
    return F.col("mask").bitwiseAND(F.lit(FAILED_BITS)) != 0


def _by_key(keyed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of each key, with the values of a key's only row."""
    counted = keyed.groupBy(*names).agg(
        F.sum("n").alias("n"), F.first("row", ignorenulls=True).alias("row"), F.min("arrived").alias("arrived")
    )
    return counted.withColumn("row", F.when(F.col("n") == 1, F.col("row")))


def _held_by(rows: DataFrame, keys: DataFrame, names: Sequence[str], key: Sequence[str] | None = None, how: str = "left_semi") -> DataFrame:
    """The rows whose key, in the columns ``key``, is among ``keys`` (NULL equals NULL); with ``left_anti`` the others."""
    other = keys.select(*[F.col(c).alias(f"_{c}") for c in names])
    return rows.join(other, [F.col(k).eqNullSafe(F.col(f"_{c}")) for k, c in zip(key or names, names)], how)


def add_load(store: Warehouse, rules: Sequence[Rule], lookup: TableResolver, rows: DataFrame, load: int) -> None:
    """Check the rows of load number ``load`` (from 0 on, in order) and store the results."""
    scopes = [Rule(r.check_id, r.column, filter=r.filter) for r in rules]
    store.write_plain(f"scope/load={load}", summary_counts(evaluate(rows, scopes)).select("dq_check_id", "tot_rec"))
    plain = [r for r in rules if r.duplicate_key is None]
    found = [failing_detail(evaluate(rows, plain, lookup)).withColumns({"arrived": F.lit(load), "found": F.lit(load)})] if plain else []
    for j, ((key, where), members) in enumerate(_duplicate_checks(rules)):
        names = [f"k{i}" for i in range(len(key))]
        store.write_plain(f"keys-{j}/load={load}", _by_key(_keyed_rows(rows, key, where, members, lookup, load), names))
        touched = store.read_plain(f"keys-{j}/load={load}")
        repeated = touched.where("n > 1").select(*names)
        if load > 0:
            stored = store.read_plain(f"keys-{j}").where(F.col("load") < load).drop("load")
            store.write_plain(f"again-{j}/load={load}", _by_key(_held_by(stored, touched, names), names))
            earlier = store.read_plain(f"again-{j}/load={load}")
            repeated = repeated.union(earlier.select(*names))
        # Rows of this load, of which only those with a repeated key are evaluated again.
        turned = _keyed_rows(_held_by(rows, repeated, names, key), key, where, members, lookup, load)
        if load > 0:  # and single rows of earlier loads
            turned = turned.unionByName(earlier.where(F.col("row").isNotNull()))
        found.append(_reported(turned, KEY_REPEATED, F.when(_fails_alone(), F.col("arrived")).otherwise(F.lit(load))))
    for part, failing in enumerate(found):
        store.write_plain(f"rows/load={load}/part={part}", failing)


def failing_rows(store: Warehouse, rules: Sequence[Rule], load: int) -> DataFrame:
    """Every failing row per rule after ``load``, with the loads that brought it and made it fail."""
    rows = store.read_plain("rows").where(F.col("load") <= load).drop("load", "part")
    for j, ((key, _), _) in enumerate(_duplicate_checks(rules)):
        names = [f"k{i}" for i in range(len(key))]
        failing = F.filter("row", lambda r: r["mask"].bitwiseAND(F.lit(FAILED_BITS)) != 0)
        single = store.read_plain(f"keys-{j}").where((F.col("load") <= load) & (F.col("n") == 1)).withColumn("row", failing)
        single = single.where(F.size("row") > 0)
        if load > 0:
            single = _held_by(single, store.read_plain(f"again-{j}").where(F.col("load") <= load), names, how="left_anti")
        rows = rows.unionByName(_reported(single, KEY_UNIQUE, F.col("arrived")))
    return rows


def load_report(store: Warehouse, rules: Sequence[Rule], load: int) -> DataFrame:
    """Per rule: results after ``load`` and what it changed.

    ``failed_rows`` is the sum of ``prior_failed`` (failing before the load),
    ``arrived_failed`` (rows of the load) and ``turned_failed`` (earlier rows
    that fail since the load repeated their key).
    """
    arrived, found = F.col("arrived"), F.col("found")
    failures = failing_rows(store, rules, load).groupBy("dq_check_id").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if(found < load).alias("prior_failed"),
        F.count_if(arrived == load).alias("arrived_failed"),
        F.count_if((arrived < load) & (found == load)).alias("turned_failed"),
    )
    totals = store.read_plain("scope").where(F.col("load") <= load).groupBy("dq_check_id").agg(
        F.sum("tot_rec").alias("tot_rec"), F.sum(F.when(F.col("load") == load, F.col("tot_rec")).otherwise(0)).alias("arrived_rows")
    )
    thresholds = store.spark.createDataFrame([(r.check_id, r.threshold) for r in rules], "dq_check_id int, threshold double")
    out = totals.join(failures, "dq_check_id", "left").na.fill(0).join(F.broadcast(thresholds), "dq_check_id")
    return out.select(
        "dq_check_id",
        "tot_rec",
        "failed_rows",
        verdict(F.col("failed_rows"), F.col("tot_rec"), F.col("threshold")).alias("verdict"),
        "prior_failed",
        "arrived_rows",
        "arrived_failed",
        "turned_failed",
    )
