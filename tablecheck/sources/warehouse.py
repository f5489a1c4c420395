"""Where check runs keep their history: partitioned Parquet tables.

Layout under one root folder:

=====================  =================================  ==========================
table                  partitioned by                     written by
=====================  =================================  ==========================
``dq_log_detl_stg``    ``src_tbl``                        open, check, close (append)
``dq_result_detl_stg`` ``dq_batch_id``, ``src_tbl``        check (partition replaced)
``dq_result_summary_stg`` ``dq_batch_id``, ``src_tbl``     check (partition replaced)
``dq_log_detl``        ``src_tbl``, ``dq_batch_id``        publish, close
``dq_result_detl``     ``dq_batch_id``, ``src_tbl``        publish
``dq_result_summary``  ``dq_batch_id``, ``dq_app_id``      publish (last)
``dq_skipped_rules``   ``dq_batch_id``                    batch run (append)
=====================  =================================  ==========================

A rerun replaces its partition instead of appending to it, and an empty
result clears it: the leaf folder of the partition is overwritten directly,
which Spark does atomically per task through its commit protocol.

The root should be a shared folder that every executor can reach.  By default
it lives under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..rules import COUNT_NAMES, FLAG_NAMES


def _schema(spec: Sequence[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in spec])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

LOG_SCHEMA = _schema(
    [
        ("dq_run_dt", S),
        ("dq_check_id", I),
        ("src_schema", S),
        ("src_col", S),
        ("dq_check_nm", S),
        ("dq_group_id", I),
        ("dq_app_id", S),
        ("rowkeynm", S),
        ("dq_threshold_per", D),
        ("tot_rec", L),
        ("dq_run_status", S),
        ("dq_detl_hql", S),
        ("dq_run_time", S),
        ("src_tbl", S),
        ("dq_batch_id", L),
    ]
)

STAGED_DETAIL_SCHEMA = _schema(
    [
        ("dq_run_dt", S),
        ("dq_check_id", I),
        ("src_schema", S),
        ("src_col", S),
        ("dq_check_nm", S),
        ("dq_group_id", I),
        ("dq_app_id", S),
        ("rowkeynm", S),
        ("rowkeyval", S),
        ("src_value", S),
        ("dq_threshold_per", D),
        ("tot_rec", L),
        *[(f, S) for f in FLAG_NAMES],
        ("dq_run_time", S),
        ("dq_batch_id", L),
        ("src_tbl", S),
    ]
)

SUMMARY_SCHEMA = _schema(
    [
        ("dq_batch_id", L),
        ("dq_run_dt", S),
        ("dq_check_id", I),
        ("dq_check_nm", S),
        ("src_schema", S),
        ("src_tbl", S),
        ("src_col", S),
        ("dq_group_id", I),
        ("dq_app_id", I),
        ("rowkeynm", S),
        ("tot_rec", L),
        *[(c, L) for c in COUNT_NAMES],
        ("failed_rows", L),
        ("failed_pct", D),
        ("dq_threshold_per", D),
        ("verdict", S),
        ("load_time", S),
    ]
)

SKIPPED_SCHEMA = _schema([("dq_batch_id", L), ("dq_app_id", I), ("dq_check_id", I), ("reason", S)])

TABLES = {
    # The staged log is append-only, so it needs no batch folders; a few rows
    # per batch would otherwise make one tiny folder each.
    "dq_log_detl_stg": (LOG_SCHEMA, ("src_tbl",)),
    "dq_log_detl": (LOG_SCHEMA, ("src_tbl", "dq_batch_id")),
    "dq_result_detl_stg": (STAGED_DETAIL_SCHEMA, ("dq_batch_id", "src_tbl")),
    "dq_result_detl": (STAGED_DETAIL_SCHEMA, ("dq_batch_id", "src_tbl")),
    "dq_result_summary_stg": (SUMMARY_SCHEMA, ("dq_batch_id", "src_tbl")),
    "dq_result_summary": (SUMMARY_SCHEMA, ("dq_batch_id", "dq_app_id")),
    "dq_skipped_rules": (SKIPPED_SCHEMA, ("dq_batch_id",)),
}

# Tables with a few rows per batch: written one file per partition.
SMALL_TABLES = {"dq_log_detl_stg", "dq_log_detl", "dq_result_summary_stg", "dq_result_summary", "dq_skipped_rules"}

# Tables that other tools read by name.
PUBLISHED_TABLES = ("dq_log_detl", "dq_result_detl", "dq_result_summary", "dq_skipped_rules")

# Characters Hive-style partition folders escape as %XX.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    text = str(value)
    if text == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in text)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster sets to shared storage.

    Only a local session without one gets a fresh temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running history jobs")
    local = tempfile.mkdtemp(prefix="tablecheck-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared folder, for steps that read it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Warehouse:
    """History tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Reads are reused until this warehouse writes the table again, so a
        # job lists a table's partition folders once between its own writes.
        self._reads: dict[str, DataFrame] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/tablecheck/{name}-{uuid.uuid4().hex}")

    @classmethod
    def of_schema(cls, spark: SparkSession, schema: str, folder: str | None = None) -> "Warehouse":
        """The warehouse in the folder of a catalog schema.

        A missing schema is created, in ``folder`` or the catalog's usual place.
        """
        location = "" if folder is None else f" LOCATION '{folder}'"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location}")
        return cls(spark, spark.catalog.getDatabase(schema).locationUri)

    def register(self, schema: str) -> None:
        """Make the published tables, with all their partitions, readable by name in ``schema``."""
        for table in PUBLISHED_TABLES:
            columns, parts = TABLES[table]
            name = f"{schema}.{table}"
            fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet "
                f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{self.path(table)}'"
            )
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> StructType:
        return TABLES[table][0]

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` cast to the table's columns and types, in order."""
        schema = self.schema(table)
        cols = set(df.columns)
        return df.select(
            *[
                (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )

    def read(self, table: str) -> DataFrame:
        if table not in self._reads:
            self._reads[table] = self._read(table)
        return self._reads[table]

    def _written(self, table: str) -> None:
        self._reads.pop(table, None)

    def _read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        try:
            df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(self.schema(table)).parquet(self.path(table))
            return True
        except AnalysisException:
            return False

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` conformed and dealt by partition, so each folder gets few files.

        Detail is rebalanced: Spark splits a partition by its size, so a batch
        with very many failing rows is written by as many tasks as it needs.
        """
        parts = TABLES[table][1]
        df = self.conform(table, df)
        if table in SMALL_TABLES:
            return df.repartition(*parts)
        return df.hint("rebalance", *[F.col(p) for p in parts])

    def append(self, table: str, df: DataFrame) -> None:
        parts = TABLES[table][1]
        self._spread(table, df).write.mode("append").partitionBy(*parts).parquet(self.path(table))
        self._written(table)

    def write_all(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        parts = TABLES[table][1]
        self._spread(table, df).write.mode("overwrite").partitionBy(*parts).parquet(self.path(table))
        self._written(table)

    def partition_path(self, table: str, values: Mapping[str, object]) -> str:
        parts = TABLES[table][1]
        if set(values) != set(parts):
            raise ValueError(f"{table} is partitioned by {parts}, got {sorted(values)}")
        leaf = "/".join(f"{p}={escape_partition_value(values[p])}" for p in parts)
        return f"{self.path(table)}/{leaf}"

    def replace_partition(self, table: str, df: DataFrame, values: Mapping[str, object]) -> None:
        """Overwrite one leaf partition with ``df``; an empty ``df`` clears it."""
        parts = TABLES[table][1]
        body = self.conform(table, df).drop(*parts)
        body.write.mode("overwrite").parquet(self.partition_path(table, values))
        self._written(table)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others."""
        parts = TABLES[table][1]
        (
            self._spread(table, df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(table))
        )
        self._written(table)

    # Tables outside the run history: configuration, quarantine and repaired copies.

    def write_plain(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Replace a table with ``df``."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(table))

    def read_plain(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def seed(self, log: DataFrame | None = None, detail: DataFrame | None = None) -> "Warehouse":
        """Start the staged tables from existing history (copied, never moved)."""
        if log is not None:
            self.append("dq_log_detl_stg", log)
        if detail is not None:
            self.append("dq_result_detl_stg", detail)
        return self
