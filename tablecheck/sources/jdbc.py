"""Reading a source or lookup table from a relational database.

Spark reads the table in ``num_partitions`` parallel range queries over a
numeric ``column``.  The bounds only decide how the range is split: rows
outside them are still read by the first and last partitions, so every row
arrives exactly once whatever the bounds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """The rows of ``table`` read in parallel partitions; ``drop`` removes helper columns."""
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
    return df.drop(*drop) if drop else df
