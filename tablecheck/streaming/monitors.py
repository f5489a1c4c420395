"""Continuous checks over arriving source rows.

Arriving rows are read as a Structured Streaming source.  Each monitor keeps
its running aggregates in Spark's state store and writes the rows whose
aggregates changed (update mode) to a result table through ``foreachBatch``.
Each micro-batch is written to its own folder keyed by the batch id, with
overwrite, so a batch replayed after a restart replaces its own output instead
of adding to it; together with the checkpoint this gives exactly-once results.
The current value of a key is its row from the highest batch id.

No watermark is set: a row arriving weeks after its business date still joins
its key, so state is kept for every key.  For large key spaces configure the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.suite import evaluate
from ..rules import Rule
from ..sources.tables import TableResolver
from ..sources.warehouse import shared_folder

BATCH = "_batch_id"


def arriving_rows(
    spark: SparkSession, folder: str, table: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of ``<folder>/<table>*.parquet`` as a stream; new files are new arrivals."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


@dataclass
class StreamTarget:
    """Where a monitor keeps its checkpoint and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamTarget":
        root = f"{shared_folder(spark)}/tablecheck/streams/{name}-{uuid.uuid4().hex}"
        return cls(checkpoint=f"{root}/checkpoint", table=f"{root}/result")


def run_until_caught_up(
    updates: DataFrame,
    target: StreamTarget,
    name: str | None = None,
    report: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process every row that has arrived, then stop; a later call resumes from the checkpoint.

    With ``report``, every batch writes the report on all current aggregates
    instead of the changed ones; read the newest with ``latest_report``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target.table}/{BATCH}={batch_id}"
        if report is None:
            batch.write.mode("overwrite").parquet(folder)
            return
        batch.persist()  # a report may read the aggregates more than once
        try:
            report(batch).write.mode("overwrite").parquet(folder)
        finally:
            batch.unpersist()

    writer = (
        updates.writeStream.outputMode("update" if report is None else "complete")
        .option("checkpointLocation", target.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current(spark: SparkSession, target: StreamTarget, key: Sequence[str], schema: StructType) -> DataFrame:
    """The latest row of every key in a result table."""
    try:
        rows = spark.read.option("basePath", target.table).parquet(target.table)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in values]).select(*schema.fieldNames())


def latest_report(spark: SparkSession, target: StreamTarget, schema: StructType) -> DataFrame:
    """The report of the newest batch, which may be empty."""
    try:
        rows = spark.read.schema(schema).option("basePath", target.table).parquet(target.table)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    batches = [int(b) for path in rows.inputFiles() for b in re.findall(rf"/{BATCH}=(\d+)/", path)]
    return rows.where(F.col(BATCH) == max(batches, default=-1)).select(*schema.fieldNames())


def rule_counts(stream: DataFrame, rules: Sequence[Rule], lookup: TableResolver | None) -> DataFrame:
    """Running rows and failed rows per rule and load date over arriving rows.

    Rules are evaluated exactly as in batch runs, with their row-local checks
    only: the duplicate check needs all rows of a key and has its own monitor,
    and rules left without a check are dropped.  Lookups are static and joined
    as distinct keys, so they never multiply rows.
    """
    local = [dataclasses.replace(r, duplicate_key=None) for r in rules]
    local = [r for r in local if any(r.enabled)]
    if not local:
        raise ValueError("no rule has a row-local check")
    ff = evaluate(stream, local, lookup, with_duplicates=False)
    items = F.array(
        *[
            F.struct(
                F.lit(r.check_id).cast("int").alias("dq_check_id"),
                e["in_scope"].alias("in_scope"),
                e["failed"].alias("failed"),
            )
            for r, e in zip(ff.rules, ff.exprs)
        ]
    )
    exploded = ff.df.select("load_date", F.inline(items)).where("in_scope")
    return exploded.groupBy("dq_check_id", "load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failed_rows")
    )


def duplicate_keys(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Running row count of every key seen twice or more (NULL equals NULL)."""
    counts = stream.groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") >= 2)


def late_rows(stream: DataFrame, business_date: str = "load_date", arrival: str = "load_tm") -> DataFrame:
    """Per business date: rows, rows arriving after the following day, longest delay in days.

    Only rows with a valid ``yyyy-MM-dd`` business date and an arrival time
    take part.
    """
    text = F.col(business_date)
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    rows = stream.select(day.alias("load_date"), F.col(arrival).alias("_arrival")).where(
        F.col("load_date").isNotNull() & F.col("_arrival").isNotNull()
    )
    # At or after midnight two days after the business date.
    late = F.to_date("_arrival") >= F.date_add("load_date", 2)
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.datediff(F.to_date("_arrival"), F.col("load_date"))).cast("int").alias("max_delay_days"),
    )


def feed_arrivals(stream: DataFrame, feed: Sequence[str], arrival: str, hours: int) -> DataFrame:
    """First and last arrival of every feed in each stretch of ``hours``.

    A silence of more than ``hours`` can't lie within a stretch, so these two
    times keep all that ``silences`` needs.  State grows with feeds and time,
    not with rows.
    """
    arrived = stream.where(F.col(arrival).isNotNull())
    return arrived.groupBy(*feed, F.window(arrival, f"{hours} hours").alias("_stretch")).agg(
        F.min(arrival).alias("_first"), F.max(arrival).alias("_last")
    )


def silences(arrivals: DataFrame, feed: Sequence[str], hours: int) -> DataFrame:
    """Times of more than ``hours`` in which a feed that had sent before sent nothing.

    ``resumed_at`` is NULL while the feed is still silent, measured against the
    latest arrival of any feed.
    """
    now = F.lit(arrivals.agg(F.max("_last")).first()[0])
    limit = F.expr(f"INTERVAL '{hours}' HOUR")
    in_order = Window.partitionBy(*feed).orderBy("_first")
    gaps = arrivals.select(*feed, F.col("_last").alias("last_seen"), F.lead("_first").over(in_order).alias("resumed_at"))
    return gaps.where(F.coalesce("resumed_at", now) > F.col("last_seen") + limit)
