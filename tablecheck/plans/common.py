"""Shared setup of the packaged jobs: where tables live and the run's clock.

The packaged jobs read a folder of Parquet tables laid out as
``<folder>/<table>.parquet``.  Two schemas name them in the configuration:
``retail_raw`` (the sale lines under test and their country lookup) and
``tpch`` (orders, line items, customers and their dimensions).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import Group
from ..operators.suite import RunInfo
from ..sources.tables import ParquetFolder
from .jobs import Config

SCHEMAS = {
    "retail_raw": ("cust_prod_detl", "country_state_dtl"),
    "tpch": ("orders", "lineitem", "customer", "nation", "region", "part", "supplier"),
}

# The packaged jobs run as of 2026-01-01 00:00 UTC in batch 1767225600 (that
# instant in epoch seconds), so their output is reproducible.
RUN_CLOCK = datetime(2026, 1, 1, tzinfo=timezone.utc)
RUN = RunInfo.at(RUN_CLOCK, 1767225600)

SOURCE_TABLE = "cust_prod_detl"
LOOKUP_TABLE = "country_state_dtl"


def tables(spark: SparkSession, folder: str) -> ParquetFolder:
    return ParquetFolder(spark, folder, SCHEMAS)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def config(spark: SparkSession, folder: str) -> Config:
    return Config(
        apps=read(spark, folder, "dq_app_config"),
        groups=read(spark, folder, "dq_group_config"),
        catalog=read(spark, folder, "dq_chk_master"),
        tables=tables(spark, folder),
    )


def group(spark: SparkSession, folder: str, group_id: int) -> tuple[Config, Group]:
    """An active group with its valid, active rules."""
    cfg = config(spark, folder)
    groups = cfg.groups_of(spark, group_ids=(group_id,))
    if not groups:
        raise LookupError(f"group {group_id} is not active")
    return cfg, groups[0]
