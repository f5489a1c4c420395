"""Where a rule's failures concentrate.

A *segment* is the rows in a rule's scope that share the value of one attribute,
or the values of two.  Its *excess* is how many more of its rows fail than would
if the rule's failures were spread evenly.  Segments with a large excess point
to the feed, country or day that a failure comes from.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import settled
from .suite import PREFIX, FlagFrame


def segment_counts(ff: FlagFrame, attributes: Sequence[str]) -> DataFrame:
    """Rows and failed rows of every rule and segment, the whole scope included.

    All rules and segments are counted in one pass; rows are combined before
    they are shuffled, so a value held by most rows costs one row per task.
    The whole scope has neither attribute, a segment of one value no second.
    """
    columns = [f"{PREFIX}a{i}" for i in range(len(attributes))]
    scoped = [f"{PREFIX}s{r}" for r in range(len(ff.rules))]
    failed = [f"{PREFIX}f{r}" for r in range(len(ff.rules))]
    narrow = ff.df.select(
        *[F.col(a).alias(c) for a, c in zip(attributes, columns)],
        *[e["in_scope"].alias(s) for e, s in zip(ff.exprs, scoped)],
        *[e["failed"].alias(f) for e, f in zip(ff.exprs, failed)],
    )
    positions = range(len(attributes))
    sets = [(), *combinations(positions, 1), *combinations(positions, 2)]
    counts = narrow.groupingSets([[columns[i] for i in s] for s in sets], *columns).agg(
        F.grouping_id().alias("_set"),
        *[F.count_if(F.col(c)).alias(f"{c}_n") for c in (*scoped, *failed)],
    )
    # A grouping id has a bit for each column left out, the last column's lowest.
    named: dict[str, Column] = {}
    for place in (0, 1):
        name = value = F.lit(None).cast("string")
        for s in sets:
            if place < len(s):
                here = F.col("_set") == sum(1 << (len(attributes) - 1 - p) for p in positions if p not in s)
                name = F.when(here, F.lit(attributes[s[place]])).otherwise(name)
                value = F.when(here, F.col(columns[s[place]]).cast("string")).otherwise(value)
        named |= {f"attribute_{place + 1}": name, f"value_{place + 1}": value}
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.check_id).cast("int").alias("dq_check_id"),
                F.lit(r.column).alias("_own"),
                F.col(f"{s}_n").alias("rows"),
                F.col(f"{f}_n").alias("failed_rows"),
            )
            for r, s, f in zip(ff.rules, scoped, failed)
        ]
    )
    return counts.select(*[c.alias(n) for n, c in named.items()], F.inline(per_rule))


def failure_hotspots(ff: FlagFrame, attributes: Sequence[str], top: int = 10) -> DataFrame:
    """Each rule's ``top`` segments of largest excess, with any that tie with the last.

    A rule's own column is no attribute of it.  Two attributes count together
    only where they say more than each alone: their excess must be above that of
    both.  Excesses are compared as whole numbers, scaled by the rule's rows.
    """
    counts = settled(segment_counts(ff, attributes))  # counted once, read twice
    totals = counts.where(F.col("attribute_1").isNull()).select(
        "dq_check_id", F.col("rows").alias("_total"), F.col("failed_rows").alias("_failed")
    )

    def whole(c: str) -> Column:
        return F.col(c).cast("decimal(19,0)")

    # Totals have one row per rule: a size known up front.
    segments = (
        counts.where((F.col("attribute_1") != F.col("_own")) & ~F.col("attribute_2").eqNullSafe(F.col("_own")))
        .where(F.col("rows") > 0)
        .join(F.broadcast(totals), "dq_check_id")
        .withColumns(
            {
                "_scaled": whole("failed_rows") * whole("_total") - whole("rows") * whole("_failed"),
                "_single": F.col("attribute_2").isNull(),
            }
        )
    )

    def beats(attribute: str, value: str) -> Column:
        """Whether a pair's excess is above that of its part alone; single segments pass."""
        part = Window.partitionBy("dq_check_id", attribute, value)
        return F.col("_single") | (F.col("_scaled") > F.max(F.when(F.col("_single"), F.col("_scaled"))).over(part))

    # For the second part, single segments take the place of their only attribute.
    placed = segments.withColumns(
        {
            "_attribute": F.coalesce("attribute_2", "attribute_1"),
            "_value": F.when(F.col("_single"), F.col("value_1")).otherwise(F.col("value_2")),
        }
    )
    telling = placed.withColumns(
        {"_first": beats("attribute_1", "value_1"), "_second": beats("_attribute", "_value")}
    ).where(F.col("_first") & F.col("_second") & (F.col("_scaled") > 0))
    best = Window.partitionBy("dq_check_id").orderBy(F.col("_scaled").desc())
    return (
        telling.withColumn("_rank", F.rank().over(best))
        .where(F.col("_rank") <= top)
        .select(
            "dq_check_id",
            "attribute_1",
            "value_1",
            "attribute_2",
            "value_2",
            "rows",
            "failed_rows",
            (F.col("_scaled").cast("double") / F.col("_total")).alias("excess"),
        )
    )
