"""Profiling text columns to author rules.

Every profile reshapes the table to a long form of ``(column_name, value)``
pairs once, so one scan covers all columns.  Exact profiles group by
``(column_name, value)`` first: Spark combines equal values on the map side,
so a value held by a third of the rows costs one partial row per task.
Approximate profiles use mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for percentiles).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.warehouse import settled

# A value of only white space; (?U) makes \s cover Unicode spaces too.
BLANK = r"(?U)^\s+$"


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every row and column, NULL values included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


# Longer values are counted by their digest.
SHORT = 64


def _short(value: Column) -> Column:
    """``value`` to count it by: its digest where that is shorter, so no long text is shuffled.

    Together with the value's length it tells all values apart.
    """
    return F.when(F.length(value) > SHORT, F.sha2(value, 256)).otherwise(value)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact counts per column: rows, nulls, empties, blanks, distinct values, length range."""
    columns = list(columns) if columns is not None else text_columns(df)
    v, length = F.col("value"), F.col("length")
    counts = (
        long_form(df, columns)
        .groupBy("column_name", _short(v).alias("value"), F.length(v).alias("length"), v.rlike(BLANK).alias("blank"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(length == 0, F.col("cnt"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.min("length").cast("int").alias("min_len"),
        F.max("length").cast("int").alias("max_len"),
    )


def load_volumes(df: DataFrame, date_column: str, days: int = 28) -> DataFrame:
    """Rows per calendar day beside what is typical, to find missing, short and swollen loads.

    Days run from the first to the last one in ``date_column``, a text column;
    values that aren't a date written as ``yyyy-MM-dd`` are left out.
    ``typical_rows`` is the median of the ``days`` days before, days without
    rows counting 0, and NULL on the first day; ``ratio`` is ``row_count``
    divided by it, NULL where it is NULL or 0.
    """
    text = F.col(date_column)
    dates = df.select(F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date")).alias("load_date"))
    counts = dates.where(F.col("load_date").isNotNull()).groupBy("load_date").agg(F.count(F.lit(1)).alias("n"))
    calendar = counts.agg(F.min("load_date").alias("first"), F.max("load_date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("load_date")
    )
    daily = calendar.join(counts, "load_date", "left").select("load_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))
    # Each day's count takes part in the median of the days after it.
    after = F.sequence(F.date_add("load_date", 1), F.date_add("load_date", days))
    typical = daily.select(F.explode(after).alias("load_date"), "row_count").groupBy("load_date").agg(F.median("row_count").alias("typical_rows"))
    return daily.join(typical, "load_date", "left").select(
        "load_date", "row_count", "typical_rows", F.try_divide("row_count", "typical_rows").alias("ratio")
    )


def length_percentiles(
    df: DataFrame, columns: Sequence[str] | None = None, fractions: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate length percentiles per column (rank error about 1/accuracy)."""
    columns = list(columns) if columns is not None else text_columns(df)
    lengths = long_form(df, columns).select("column_name", F.length("value").alias("len"))
    p = F.percentile_approx("len", list(fractions), accuracy)
    agg = lengths.groupBy("column_name").agg(F.count("len").cast("bigint").alias("non_null"), p.alias("_p"))
    names = [f"p{round(f * 100)}" for f in fractions]
    return agg.select("column_name", "non_null", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, key: Sequence[str], id_column: str, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ estimates of distinct keys and distinct ids.

    A key with NULL parts counts (NULL equals NULL); a NULL id does not.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*[F.col(k) for k in key]), rsd).cast("double").alias("approx_keys"),
        F.approx_count_distinct(F.col(id_column), rsd).cast("double").alias("approx_ids"),
    )
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        "approx_keys",
        "approx_ids",
        F.when(F.col("rows") > 0, F.lit(1.0) - F.col("approx_keys") / F.col("rows")).alias("approx_dup_share"),
    )


# Shapes a column's values may share; the first one that holds for nearly all
# non-empty values becomes a format suggestion.
FORMATS = (
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "ISO date"),
    ("^[0-9]+$", "digits"),
    ("^[A-Z]+$", "upper-case letters"),
    ("^[A-Za-z]+$", "letters"),
)


def suggest_rules(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    min_share: float = 0.01,
    min_support: float = 0.98,
    min_value_coverage: float = 0.9,
) -> DataFrame:
    """Candidate checks per text column for a person to review.

    Output rows: ``column_name``, ``check`` (``null_chk``, ``lov_chk``,
    ``len_chk`` or ``format_chk``), ``parameter`` written as a rule cell, and
    ``support``, the share of rows that would pass it.

    * not-null when at most ``1 - min_support`` of values are NULL or empty;
    * allowed values when the values of up to 64 characters holding at least
      ``min_share`` of the non-missing rows (one spelling per trimmed,
      upper-cased value) cover ``min_value_coverage`` of them;
    * length bounds from the 1st and 99th length percentiles;
    * a format when one of ``FORMATS`` matches ``min_support`` of the values.
    """
    columns = list(columns) if columns is not None else text_columns(df)
    v, length = F.col("value"), F.col("length")
    shapes = [v.rlike(p).alias(f"fmt{i}") for i, (p, _) in enumerate(FORMATS)]
    # One pass over the table; every suggestion is made from these counts.
    counts = settled(
        long_form(df, columns)
        .groupBy("column_name", _short(v).alias("value"), F.length(v).alias("length"), *shapes)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    missing = v.isNull() | (v == F.lit(""))
    totals = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(~missing, F.col("cnt"))).alias("present"),
        F.sum(F.when(missing, F.col("cnt"))).alias("missing"),
        *[F.sum(F.when(F.col(f"fmt{i}"), F.col("cnt"))).alias(f"fmt{i}") for i in range(len(FORMATS))],
    )
    not_null = totals.where(F.coalesce(F.col("missing"), F.lit(0)) <= F.lit(1 - min_support) * F.col("rows")).select(
        "column_name",
        F.lit("null_chk").alias("check"),
        F.lit("Y").alias("parameter"),
        (F.coalesce(F.col("present"), F.lit(0)) / F.col("rows")).alias("support"),
    )
    # Frequent values: only values above a minimum share take part, so each
    # column contributes at most 1 / min_share values.  Of spellings that agree
    # after trimming and upper-casing only the most frequent is allowed; the
    # others are the dirty variants a values check should catch.
    candidates = (
        counts.where(~missing & (length <= SHORT))
        .join(totals.select("column_name", "present"), "column_name")
        .where(F.col("cnt") >= F.lit(min_share) * F.col("present"))
        .withColumn("_norm", F.upper(F.trim(v)))
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("column_name", "_norm").orderBy(F.col("cnt").desc(), v)),
        )
        .where(F.col("_rank") == 1)
    )
    frequent = (
        candidates.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("cnt").alias("covered"),
            F.sort_array(F.collect_list(v)).alias("values"),
        )
        .join(totals.select("column_name", "rows", "present"), "column_name")
    )
    quoted = F.transform("values", lambda x: F.concat(F.lit("'"), F.regexp_replace(x, "'", "''"), F.lit("'")))
    lov = frequent.where(
        (F.col("n") > 0) & (F.col("covered") >= F.lit(min_value_coverage) * F.col("present"))
    ).select(
        "column_name",
        F.lit("lov_chk").alias("check"),
        F.concat(F.lit("("), F.array_join(quoted, ","), F.lit(")")).alias("parameter"),
        (F.col("covered") / F.col("rows")).alias("support"),
    )
    # One row per column and distinct length.
    lengths = counts.where(v.isNotNull()).groupBy("column_name", "length").agg(F.sum("cnt").alias("cnt"))
    of_column = Window.partitionBy("column_name")
    share = F.sum("cnt").over(of_column.orderBy("length")) / F.sum("cnt").over(of_column)
    bounds = (
        lengths.withColumn("_share", share)
        .groupBy("column_name")
        .agg(*[F.min(F.when(F.col("_share") >= p, length)).alias(n) for n, p in (("_lo", 0.01), ("_hi", 0.99))])
    )
    # Support of the bounds: non-NULL values within them.
    within = (
        lengths.join(bounds, "column_name")
        .groupBy("column_name", "_lo", "_hi")
        .agg(F.sum(F.when(length.between(F.col("_lo"), F.col("_hi")), F.col("cnt"))).alias("_in"))
        .join(totals.select("column_name", "rows"), "column_name")
    )
    length_rule = within.select(
        "column_name",
        F.lit("len_chk").alias("check"),
        F.format_string("(%d,%d)", F.col("_lo"), F.col("_hi")).alias("parameter"),
        (F.coalesce(F.col("_in"), F.lit(0)) / F.col("rows")).alias("support"),
    )
    fmt_rows = None
    for i, (pattern, _) in enumerate(FORMATS):
        rows = totals.where(F.coalesce(F.col(f"fmt{i}"), F.lit(0)) >= F.lit(min_support) * F.col("present")).select(
            "column_name",
            F.lit(i).alias("_rank"),
            F.lit(f"'{pattern}'").alias("parameter"),
            (F.col(f"fmt{i}") / F.col("rows")).alias("support"),
        )
        fmt_rows = rows if fmt_rows is None else fmt_rows.unionByName(rows)
    first_format = (
        fmt_rows.groupBy("column_name")
        .agg(F.min_by(F.struct("parameter", "support"), "_rank").alias("_f"))
        .select("column_name", F.lit("format_chk").alias("check"), "_f.parameter", "_f.support")
    )
    return not_null.unionByName(lov).unionByName(length_rule).unionByName(first_format)


def profile_drift(df: DataFrame, date_column: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column and load date: missing, empty and distinct shares and their change.

    One grouped aggregate over ``(column_name, date, value)`` (map-side
    combined) gives each date's value counts; a window per column over its
    dates (one row per date) adds the previous date's shares.  Dates compare
    as text, NULL first.
    """
    columns = [c for c in (list(columns) if columns is not None else text_columns(df)) if c != date_column]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.col(date_column).alias("load_date"), F.inline(pairs))
    v = F.col("value")
    per_value = long.groupBy("column_name", "load_date", _short(v).alias("value"), F.length(v).alias("length")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    per_date = per_value.groupBy("column_name", "load_date").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("cnt"))), F.lit(0)).alias("_nulls"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("cnt"))), F.lit(0)).alias("_empties"),
        F.count(v).cast("bigint").alias("distinct_values"),
    )
    shares = per_date.select(
        "column_name",
        "load_date",
        "rows",
        (F.col("_nulls") / F.col("rows")).alias("null_share"),
        (F.col("_empties") / F.col("rows")).alias("empty_share"),
        "distinct_values",
    )
    w = Window.partitionBy("column_name").orderBy(F.col("load_date").asc_nulls_first())
    return shares.select(
        "*",
        (F.col("null_share") - F.lag("null_share").over(w)).alias("null_share_change"),
        (F.col("empty_share") - F.lag("empty_share").over(w)).alias("empty_share_change"),
    )
