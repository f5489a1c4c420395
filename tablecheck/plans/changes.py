"""What a change does to check results: new configuration, or new rows."""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import validate_rules
from ..operators.incremental import add_load, load_report
from ..operators.suite import evaluate, summary_counts, verdict
from ..sources import config as config_files
from ..sources.warehouse import Warehouse
from .common import config, group, read
from .configs import load_config_files
from .jobs import Config, group_source

RESULTS = ("tot_rec", "failed_rows", "verdict")


def compare_configs(spark: SparkSession, old: Config, new: Config) -> DataFrame:
    """Each rule's result under two configurations of the same tables.

    Rules of both sides on the same rows are evaluated together, and a check
    that both sides share is evaluated once.
    """
    checks: dict[tuple, dict] = {}
    sources = {}
    placed = []
    for side, cfg in (("old", old), ("new", new)):
        for g in cfg.groups_of(spark):
            rows = (g.schema, g.table, g.filter)
            sources[rows] = group_source(cfg, g)
            for r in g.rules:
                same = checks.setdefault(rows, {})
                number = same.setdefault(replace(r, check_id=0, threshold=None), len(placed))
                placed.append((side, r.check_id, number, r.threshold))
    counts = [spark.createDataFrame([], "number int, tot_rec bigint, failed_rows bigint")]
    for rows, numbered in checks.items():
        rules = [replace(r, check_id=n) for r, n in numbered.items()]
        found = summary_counts(evaluate(sources[rows], rules, new.tables))
        counts.append(found.select(F.col("dq_check_id").alias("number"), "tot_rec", "failed_rows"))
    # One row per rule and side.
    results = (
        spark.createDataFrame(placed, "side string, dq_check_id int, number int, threshold double")
        .join(functools.reduce(DataFrame.unionByName, counts), "number")
        .withColumn("verdict", verdict(F.col("failed_rows"), F.col("tot_rec"), F.col("threshold")))
        .groupBy("dq_check_id")
        .agg(*[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in ("old", "new") for c in RESULTS])
    )
    ids = old.catalog.select("dq_check_id").union(new.catalog.select("dq_check_id")).where("dq_check_id IS NOT NULL").distinct()
    reasons = validate_rules(spark, new.catalog, new.groups, new.tables).select("dq_check_id", F.col("reason").alias("new_reason"))
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in RESULTS]
    return (
        ids.join(results, "dq_check_id", "left")
        .join(reasons, "dq_check_id", "left")
        .withColumn("changed", ~functools.reduce(lambda a, b: a & b, same))
        .select("dq_check_id", *[f"{s}_{c}" for s in ("old", "new") for c in RESULTS], "new_reason", "changed")
    )


def config_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming configuration files tried on the real tables; the configuration stays as it is."""
    old = config(spark, folder)
    trial = Warehouse.fresh(spark, "trial")
    loaded = load_config_files(spark, read(spark, folder, "config_lines"), trial)
    trial.write_plain("dq_chk_master", config_files.merge_rules(loaded["loaded_rules"], old.catalog))
    new = Config(loaded["dq_app_config"], loaded["dq_group_config"], trial.read_plain("dq_chk_master"), old.tables)
    return compare_configs(spark, old, new)


def incremental_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines that arrived from 2025-12-15 on, added to the stored results of the earlier ones."""
    cfg, g = group(spark, folder, 1)
    source = group_source(cfg, g)
    arrived = F.coalesce(F.col("load_tm") >= F.lit("2025-12-15 00:00:00"), F.lit(False))
    store = Warehouse.fresh(spark, "incremental")
    add_load(store, g.rules, cfg.tables, source.where(~arrived), 0)
    add_load(store, g.rules, cfg.tables, source.where(arrived), 1)
    return load_report(store, g.rules, 1)
