"""Jobs on the order tables (``tpch.orders``, ``lineitem``, ``customer``) and documents.

The flagship suite runs the orders rules of the catalog; the other jobs show
one check each on a large shared table.  Counts that only need totals are
taken from one grouped aggregate, without joining back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import checks
from ..operators import relational
from .common import RUN, group, read
from .jobs import check_group

ORDERS_GROUP = 2


def orders_flagship_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The orders rules of group 2: failed rows, percentage and verdict per rule."""
    cfg, g = group(spark, folder, ORDERS_GROUP)
    return check_group(spark, cfg, g, RUN).summary.select(
        "dq_check_id", "tot_rec", "failed_rows", "failed_pct", "verdict"
    )


def duplicate_totals(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``tot_rec``, ``repeated_keys`` and ``dup_rows`` for ``key`` (NULL equals NULL).

    A single grouped aggregate gives every key's count; the totals follow
    from it without a join back to the rows.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tot_rec"),
        F.count_if(F.col("cnt") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("cnt") > 1, F.col("cnt"))), F.lit(0)).cast("bigint").alias("dup_rows"),
    )


def lineitem_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (order, line number) keys in lineitem and the rows they cover."""
    return duplicate_totals(read(spark, folder, "lineitem"), ("l_orderkey", "l_linenumber"))


def labels_orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without a row in labels."""
    docs = read(spark, folder, "documents").select("doc_id")
    return relational.missing_from(docs, "doc_id", read(spark, folder, "labels"), "doc_id").select("doc_id")


def document_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose text is shorter than 100 or longer than 10,000 characters."""
    docs = read(spark, folder, "documents")
    flag = checks.length_flag(F.col("text"), 100, 10000)
    return docs.where(F.col("text").isNotNull() & (flag == 1)).select(
        "doc_id", F.length("text").cast("int").alias("text_length")
    )


def orders_lineitem_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no line item (the lookup's repeated keys never multiply orders)."""
    orders = read(spark, folder, "orders").select("o_orderkey")
    return relational.missing_from(orders, "o_orderkey", read(spark, folder, "lineitem"), "l_orderkey").select("o_orderkey")


def orders_scoped_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate (customer, order date) rows within a group scope and a rule scope."""
    orders = read(spark, folder, "orders")
    key = ("o_custkey", "o_orderdate")
    scopes = (
        ("recent", "o_orderdate >= DATE'1998-01-01'"),
        ("finished", "o_orderstatus = 'F'"),
    )
    out = None
    for name, predicate in scopes:
        totals = duplicate_totals(orders.where(F.expr(predicate)), key).select(
            F.lit(name).alias("scope"), "tot_rec", F.col("dup_rows")
        )
        out = totals if out is None else out.unionByName(totals)
    return out


def priority_checks(orders: DataFrame) -> DataFrame:
    """Null, length (6,8) and format ``^[1-5]-[A-Z]+$`` on ``o_orderpriority``, counted once.

    One row: ``tot_rec``, ``null_chk_cnt``, ``len_chk_cnt``, ``format_chk_cnt``
    and ``failed_rows`` (rows failing any of the three).
    """
    c = F.col("o_orderpriority")
    null = checks.null_flag(c, orders.schema["o_orderpriority"].dataType)
    length = checks.length_flag(c, 6, 8)
    fmt = checks.format_flag(c, "^[1-5]-[A-Z]+$")
    return orders.agg(
        F.count(F.lit(1)).alias("tot_rec"),
        F.count_if(null == 1).alias("null_chk_cnt"),
        F.count_if(length == 1).alias("len_chk_cnt"),
        F.count_if(fmt == 1).alias("format_chk_cnt"),
        F.count_if((null == 1) | (length == 1) | (fmt == 1)).alias("failed_rows"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views.

LINEITEM_DUPLICATES_SQL = """
WITH c AS (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY 1, 2)
SELECT sum(n)::BIGINT AS tot_rec,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup_rows
FROM c
"""

LABELS_ORPHANS_SQL = """
SELECT d.doc_id FROM documents d
WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.doc_id = d.doc_id)
"""

DOCUMENT_LENGTHS_SQL = """
SELECT doc_id, length(text)::INTEGER AS text_length FROM documents
WHERE text IS NOT NULL AND (length(text) < 100 OR length(text) > 10000)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT o.o_orderkey FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""

SCOPED_DUPLICATES_SQL = """
WITH r AS (SELECT o_custkey, o_orderdate, count(*) AS n FROM orders
           WHERE o_orderdate >= DATE '1998-01-01' GROUP BY 1, 2),
     f AS (SELECT o_custkey, o_orderdate, count(*) AS n FROM orders
           WHERE o_orderstatus = 'F' GROUP BY 1, 2)
SELECT 'recent' AS scope, sum(n)::BIGINT AS tot_rec, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup_rows FROM r
UNION ALL
SELECT 'finished', sum(n)::BIGINT, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM f
"""
