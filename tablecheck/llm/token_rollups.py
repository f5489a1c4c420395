"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums over committed
batches.  A batch holds signed counts: inserted documents add, deleted ones
subtract, and a revised count does both.  So an update reads the changed
documents only.

A batch is written to a folder of its own and counts from the moment that its
commit is recorded.  Of several attempts at one batch the first recorded counts,
so a batch can be committed again at any time without counting twice, and
nothing is ever rewritten or deleted.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tokens import token_ids, vocabulary_path
from tablecheck.sources.warehouse import shared_folder

KEYS = ["source", "lang", "tokenizer_version"]


def count_tokens(docs: DataFrame, tokenizer_version: str, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, source, lang, tokenizer_version, tokens)`` per row; null and empty texts have no tokens."""
    path = vocabulary_path(vocabulary)

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([len(token_ids(t, path)) for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"), tokens("text").alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes that lead from one table of counts to another: the old rows negative, the new ones positive.

    Equal rows cancel out in the sums.  ``None`` stands for an empty table.
    """
    sides = [(before, -1), (after, 1)]
    signed = [
        side.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (sign * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens"))
        for side, sign in sides
        if side is not None
    ]
    if not signed:
        raise ValueError("give at least one table of counts")
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class Rollup:
    """Additive totals under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Rollup:
        """An empty rollup in the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/token-rollup-{uuid.uuid4().hex}")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of signed changes, unless that batch counts already."""
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        changed = sums.where("documents <> 0 or tokens <> 0")
        changed.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.root}/changes")
        recorded = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
        recorded.write.mode("append").parquet(f"{self.root}/commits")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups that fell to nothing are left out."""
        counted = self.spark.read.parquet(f"{self.root}/commits").groupBy("batch").agg(F.min(F.struct("at", "attempt"))["attempt"].alias("attempt"))
        return (
            self.spark.read.parquet(f"{self.root}/changes")
            .join(counted, "attempt", "left_semi")
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )
