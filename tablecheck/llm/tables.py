"""Reading the text tables, and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.sources.warehouse import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the kept rows instead of computing them again, also after
    an executor is lost.  Spark removes the files once nothing refers to them.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_below(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``rows`` rows; Spark shuffles it beyond that.

    ``df`` should be settled, since counting computes it.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
