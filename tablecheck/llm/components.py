"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.tables import settle


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours link to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours link to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates two steps that re-link neighbours to the smallest node known,
    until every node links to its root alone.  The number of links never grows,
    and the number of steps grows with the logarithm of the component size.
    Links with a null end and links of a node to itself join nothing.
    """
    links = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        links = settle(_among_smaller(_toward_smaller(links)).distinct())
