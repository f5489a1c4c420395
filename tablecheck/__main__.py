"""Command line for the check jobs.

    python -m tablecheck open     --tables DIR --warehouse DIR --app NAME
    python -m tablecheck check    --tables DIR --warehouse DIR --app NAME --table TABLE
    python -m tablecheck publish  --tables DIR --warehouse DIR --app NAME
    python -m tablecheck close    --tables DIR --warehouse DIR --app NAME
    python -m tablecheck run      --tables DIR --warehouse DIR --app NAME
    python -m tablecheck resume   --tables DIR --warehouse DIR --app NAME
    python -m tablecheck nightly  --tables DIR --schema NAME
    python -m tablecheck validate --tables DIR
    python -m tablecheck load     --files DIR --tables DIR --warehouse DIR

The session takes its master and resources from the usual Spark settings
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``), so the same command runs
locally or against a cluster.

``--tables`` is a folder of ``<table>.parquet`` files holding the source and
lookup tables and the three configuration tables (``dq_app_config``,
``dq_group_config``, ``dq_chk_master``); with ``--catalog`` tables are read
from the Spark catalog as ``schema.table`` instead.  ``--batch-id`` and
``--at`` (UTC, ``YYYY-MM-DDTHH:MM``) fix the batch and clock; by default the
batch id is the clock's epoch seconds and ``publish``/``close`` use the
application's latest batch.  ``load`` parses incoming ``~``-delimited config
files, writes the application and group tables, merges the rules into the
catalog and quarantines rejected lines, all under ``--warehouse``.  ``resume``
finishes the application's unclosed batches.  ``nightly`` runs every
application and keeps the results in tables of the catalog schema ``--schema``.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from .operators.catalog import validate_rules
from .operators.suite import RunInfo
from .plans import jobs
from .plans.configs import load_config_files
from .sources import config
from .session import build_session
from .sources.tables import CatalogTables, ParquetFolder
from .sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablecheck", description="Rule-driven table validation on Spark.")
    p.add_argument("command", choices=["open", "check", "publish", "close", "run", "resume", "nightly", "validate", "load"])
    p.add_argument("--files", help="folder or glob of incoming config files")
    p.add_argument("--tables", help="folder of <table>.parquet files")
    p.add_argument("--catalog", action="store_true", help="read tables from the Spark catalog as schema.table")
    p.add_argument("--config-schema", default=None, help="catalog schema of the configuration tables")
    p.add_argument("--warehouse", help="shared folder of the history tables")
    p.add_argument("--schema", help="catalog schema of a nightly run's result tables")
    p.add_argument("--app", help="application name")
    p.add_argument("--table", help="source table to check")
    p.add_argument("--batch-id", type=int, default=None)
    p.add_argument("--at", default=None, help="run clock, UTC, YYYY-MM-DDTHH:MM")
    return p


def print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated, below the column names."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.catalog:
        resolver = CatalogTables(spark)

        def read(name):
            return resolver(args.config_schema, name)
    else:
        if not args.tables:
            raise SystemExit("--tables is required unless --catalog is given")
        resolver = ParquetFolder(spark, args.tables)

        def read(name):
            return spark.read.parquet(f"{args.tables.rstrip('/')}/{name}.parquet")

    cfg = jobs.Config(read("dq_app_config"), read("dq_group_config"), read("dq_chk_master"), resolver)
    if args.command == "load":
        if not args.files or not args.warehouse:
            raise SystemExit("--files and --warehouse are required")
        wh = Warehouse(spark, args.warehouse)
        loaded = load_config_files(spark, config.read_config_files(spark, args.files), wh)
        wh.write_plain("dq_chk_master", config.merge_rules(loaded["loaded_rules"], cfg.catalog))
        print(f"rejected lines: {loaded['config_rejects'].count()}")
        return
    if args.command == "validate":
        print_rows(validate_rules(spark, cfg.catalog, cfg.groups, resolver).orderBy("dq_check_id"))
        return
    if args.command == "nightly":
        if not args.schema:
            raise SystemExit("--schema is required")
        wh = Warehouse.of_schema(spark, args.schema)
        print_rows(jobs.nightly_run(spark, cfg, args.schema, wh, lambda: datetime.now(timezone.utc)))
        return
    if not args.warehouse or not args.app:
        raise SystemExit("--warehouse and --app are required")
    when = datetime.strptime(args.at, "%Y-%m-%dT%H:%M").replace(tzinfo=timezone.utc) if args.at else datetime.now(timezone.utc)
    run = RunInfo.at(when, args.batch_id, clock=None if args.at else lambda: datetime.now(timezone.utc))
    wh = Warehouse(spark, args.warehouse)
    if args.command == "open":
        jobs.batch_open(spark, cfg, wh, args.app, run)
    elif args.command == "check":
        if not args.table:
            raise SystemExit("--table is required")
        result = jobs.table_check_run(spark, cfg, wh, args.app, args.table, run)
        for check_id, reason in sorted(result.invalid.items()):
            print(f"rule {check_id} skipped: {reason}")
    elif args.command == "publish":
        print_rows(jobs.batch_publish(spark, wh, cfg.application_id(args.app), run.load_time, args.batch_id))
    elif args.command == "resume":
        print_rows(jobs.resume_batches(spark, cfg, wh, args.app, run))
    elif args.command == "close":
        jobs.batch_close(spark, cfg, wh, args.app, run, args.batch_id)
    else:
        print_rows(jobs.app_batch_run(spark, cfg, wh, args.app, run))


if __name__ == "__main__":
    main()
