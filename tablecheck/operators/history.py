"""Reading the run history: audit log and staged failing-row detail.

The audit log holds STARTED and COMPLETED rows for each rule run and, for each
batch, marker rows (``src_tbl = 'BATCH_EXE_STATS'``) written when the batch is
opened and closed.  The staged detail holds one row per rule run and reported
source row, with its flags as text.

History is dirty: batches stop half-way and resume, rules are rerun inside a
batch, batches are closed twice, and two applications may share a batch id.
The helpers here make each of those explicit:

* a batch belongs to an application, the trimmed ``dq_app_id`` read as an
  integer, so a shared batch id is each application's own;
* for each application, batch and rule only the rows of its latest
  ``dq_run_time`` count, so a rerun replaces the earlier run;
* a flag counts as failed when its trimmed text is ``'1'``.

Every function is a DataFrame transformation.  Per-group work is done with
grouped aggregates (map-side combined) and joins against small per-rule
tables, never by collecting a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..rules import COUNT_NAMES, FLAG_NAMES
from .suite import failed_pct, verdict

MARKER_TABLE = "BATCH_EXE_STATS"
MARKER_NAME = "DQ_BATCH_START"
STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

LOG_COLUMNS = (
    "dq_run_dt",
    "dq_check_id",
    "src_schema",
    "src_col",
    "dq_check_nm",
    "dq_group_id",
    "dq_app_id",
    "rowkeynm",
    "dq_threshold_per",
    "tot_rec",
    "dq_run_status",
    "dq_detl_hql",
    "dq_run_time",
    "src_tbl",
    "dq_batch_id",
)


def app_id(c: Column | str = "dq_app_id") -> Column:
    """The application id of a history row: trimmed text read as an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast("int")


def log_typed(log: DataFrame) -> DataFrame:
    """Log rows in the canonical column types (threshold double, totals bigint)."""
    return log.select(
        *[
            F.col(c).cast("double").alias(c)
            if c == "dq_threshold_per"
            else F.col(c).cast("bigint").alias(c)
            if c in ("tot_rec", "dq_batch_id")
            else F.col(c)
            for c in LOG_COLUMNS
        ]
    )


def markers(log: DataFrame) -> DataFrame:
    """Batch marker rows with a batch id, plus ``app`` (integer application id)."""
    return log.where((F.col("src_tbl") == F.lit(MARKER_TABLE)) & F.col("dq_batch_id").isNotNull()).withColumn(
        "app", app_id()
    )


def rule_rows(log: DataFrame) -> DataFrame:
    """Rule run rows with a batch id and a rule id, plus ``app``."""
    return log.where(
        (F.col("src_tbl") != F.lit(MARKER_TABLE)) & F.col("dq_batch_id").isNotNull() & F.col("dq_check_id").isNotNull()
    ).withColumn("app", app_id())


def latest_batches(log: DataFrame) -> DataFrame:
    """Each application's highest batch id among its markers: ``dq_app_id``, ``dq_batch_id``."""
    return (
        markers(log)
        .where(F.col("app").isNotNull())
        .groupBy(F.col("app").alias("dq_app_id"))
        .agg(F.max("dq_batch_id").alias("dq_batch_id"))
    )


def batch_states(log: DataFrame) -> DataFrame:
    """Per application and batch: opened_at, whether started and whether completed."""
    return (
        markers(log)
        .groupBy("app", "dq_batch_id")
        .agg(
            F.min(F.when(F.col("dq_run_status") == STARTED, F.col("dq_run_time"))).alias("opened_at"),
            F.max(F.col("dq_run_status") == STARTED).alias("started"),
            F.max(F.col("dq_run_status") == COMPLETED).alias("completed"),
        )
    )


def open_batches(log: DataFrame, app: int) -> DataFrame:
    """Ids of an application's batches that were opened and never closed."""
    own = F.col("app") == F.lit(app)
    return batch_states(log).where(own & F.col("started") & ~F.col("completed")).select("dq_batch_id")


def incomplete_batches(log: DataFrame) -> DataFrame:
    """Batches opened but never closed, with how many of their rules finished."""
    open_batches = batch_states(log).where(F.col("started") & ~F.col("completed"))
    per_rule = (
        rule_rows(log)
        .groupBy("app", "dq_batch_id", "dq_check_id")
        .agg(
            F.max(F.col("dq_run_status") == COMPLETED).alias("done"),
            F.max(F.col("dq_run_status") == STARTED).alias("began"),
        )
        .groupBy("app", "dq_batch_id")
        .agg(
            F.count_if(F.col("done")).alias("rules_completed"),
            F.count_if(F.col("began") & ~F.col("done")).alias("rules_unfinished"),
        )
    )
    return (
        open_batches.join(per_rule, ["app", "dq_batch_id"], "left")
        .where(F.col("app").isNotNull())
        .select(
            F.col("app").alias("dq_app_id"),
            "dq_batch_id",
            "opened_at",
            F.coalesce("rules_completed", F.lit(0)).cast("bigint").alias("rules_completed"),
            F.coalesce("rules_unfinished", F.lit(0)).cast("bigint").alias("rules_unfinished"),
        )
    )


def _minutes(start: Column, end: Column) -> Column:
    fmt = "yyyyMMddHHmm"
    return F.floor(
        (F.unix_timestamp(F.to_timestamp(end, fmt)) - F.unix_timestamp(F.to_timestamp(start, fmt))) / 60
    ).cast("bigint")


def batch_durations(log: DataFrame) -> DataFrame:
    """Per application, batch and rule: first start, last completion, minutes and runs."""
    agg = (
        rule_rows(log)
        .groupBy("app", "dq_batch_id", "dq_check_id")
        .agg(
            F.min(F.when(F.col("dq_run_status") == STARTED, F.col("dq_run_time"))).alias("started_at"),
            F.max(F.when(F.col("dq_run_status") == COMPLETED, F.col("dq_run_time"))).alias("ended_at"),
            F.count_if(F.col("dq_run_status") == STARTED).alias("runs"),
        )
        .where(F.col("runs") > 0)
    )
    return agg.select(
        F.col("app").alias("dq_app_id"),
        "dq_batch_id",
        "dq_check_id",
        "started_at",
        "ended_at",
        F.when(F.col("ended_at").isNotNull(), _minutes(F.col("started_at"), F.col("ended_at"))).alias("minutes"),
        F.col("runs").cast("bigint").alias("runs"),
    )


def rebuild_final_log(log: DataFrame) -> DataFrame:
    """Every staged log row with a batch id, keeping one closing marker per batch.

    For each application and batch only the COMPLETED marker with the earliest
    ``dq_run_time`` stays (exact copies are one row).  Markers per batch are
    few, so the ranking window is small.
    """
    rows = log_typed(log).where(F.col("dq_batch_id").isNotNull())
    is_close = (F.col("src_tbl") == F.lit(MARKER_TABLE)) & (F.col("dq_run_status") == F.lit(COMPLETED))
    others = rows.where(~F.coalesce(is_close, F.lit(False)))
    closes = rows.where(F.coalesce(is_close, F.lit(False))).withColumn("app", app_id())
    w = Window.partitionBy("app", "dq_batch_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("dq_run_time", *LOG_COLUMNS)])
    first = closes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "app")
    return others.unionByName(first)


# ---------------------------------------------------------------------------
# Staged detail.


def failed(prefix: str = "") -> Column:
    """True when some flag's trimmed text is ``'1'``."""
    out = F.lit(False)
    for f in FLAG_NAMES:
        out = out | F.coalesce(F.trim(F.col(prefix + f)) == F.lit("1"), F.lit(False))
    return out


def counting_detail(detail: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Staged detail rows that count: with a batch id and from the latest run.

    Adds ``app``.  The latest run time per application, batch and rule is a
    small grouped aggregate joined back, so a rule with very many failing rows
    never lands in one task.  ``runs`` has the runs of one batch, where they are
    known: then the detail is read once and its rows stay where they are.
    """
    d = detail.where(F.col("dq_batch_id").isNotNull()).withColumn("app", app_id())
    known = detail if runs is None else runs
    # A rule has few run times in a batch.  For the greatest of all texts Spark would sort the rows.
    latest = known.groupBy(
        app_id().alias("_app"), F.col("dq_batch_id").alias("_batch"), F.col("dq_check_id").alias("_rule")
    ).agg(F.array_max(F.collect_set("dq_run_time")).alias("_latest"))
    if runs is not None:
        latest = F.broadcast(latest)
    cond = (
        F.col("app").eqNullSafe(F.col("_app"))
        & (F.col("dq_batch_id") == F.col("_batch"))
        & F.col("dq_check_id").eqNullSafe(F.col("_rule"))
        & (F.col("dq_run_time") == F.col("_latest"))
    )
    return d.join(latest, cond, "left_semi")


def rule_run_summary(rows: DataFrame, keys=("app", "dq_batch_id", "dq_check_id")) -> DataFrame:
    """Per rule run: run date, largest total, eight failure counts, failed rows, threshold.

    A count is NULL when no row of the run holds ``'0'`` or ``'1'`` for it.
    """
    counts = []
    for f, cnt in zip(FLAG_NAMES, COUNT_NAMES):
        t = F.trim(F.col(f))
        counts.append(
            F.when(F.count_if(t.isin("0", "1")) > 0, F.count_if(t == F.lit("1"))).cast("bigint").alias(cnt)
        )
    return rows.groupBy(*keys).agg(
        F.max("dq_run_dt").alias("dq_run_dt"),
        F.max("tot_rec").cast("bigint").alias("tot_rec"),
        *counts,
        F.count_if(failed()).alias("failed_rows"),
        F.max("dq_threshold_per").cast("double").alias("threshold"),
    )


def summary_from_detail(detail: DataFrame) -> DataFrame:
    s = rule_run_summary(counting_detail(detail))
    return s.select(
        F.col("app").alias("dq_app_id"),
        "dq_batch_id",
        "dq_check_id",
        "dq_run_dt",
        "tot_rec",
        *COUNT_NAMES,
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
    )


def rule_failure_trend(detail: DataFrame) -> DataFrame:
    s = rule_run_summary(counting_detail(detail)).withColumn(
        "pct", failed_pct(F.col("failed_rows"), F.col("tot_rec"))
    )
    return s.groupBy(
        F.col("app").alias("dq_app_id"), "dq_check_id", F.substring("dq_run_dt", 1, 6).alias("month")
    ).agg(
        F.count_distinct("dq_batch_id").alias("batches"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
        F.avg("pct").alias("avg_failed_pct"),
    )


def app_verdict_rollup(detail: DataFrame) -> DataFrame:
    s = rule_run_summary(counting_detail(detail)).withColumn(
        "verdict", verdict(F.col("failed_rows"), F.col("tot_rec"), F.col("threshold"))
    )
    return s.groupBy(F.col("app").alias("dq_app_id"), "dq_batch_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("verdict") == "FAIL").alias("rules_failed"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
    )


def batch_failure_diff(detail: DataFrame, app: int) -> DataFrame:
    """Failing row keys of an application's latest batch against the previous one."""
    own = detail.where(app_id() == F.lit(app))
    # The two ids are looked up first, so that only those batches are read.
    batches = own.where(F.col("dq_batch_id").isNotNull()).select("dq_batch_id").distinct()
    ids = [r[0] for r in batches.orderBy(F.col("dq_batch_id").desc()).limit(2).collect()]
    held_in = lambda i: F.max(F.col("dq_batch_id") == F.lit(ids[i])) if i < len(ids) else F.lit(False)
    keys = (
        counting_detail(own.where(F.col("dq_batch_id").isin(ids)))
        .where(failed() & F.col("rowkeyval").isNotNull())
        .groupBy("dq_check_id", "rowkeyval")
        .agg(held_in(0).alias("in_latest"), held_in(1).alias("in_previous"))
    )
    return keys.select(
        "dq_check_id",
        "rowkeyval",
        F.when(F.col("in_latest") & F.col("in_previous"), F.lit("persisting"))
        .when(F.col("in_latest"), F.lit("new"))
        .otherwise(F.lit("fixed"))
        .alias("status"),
    )


def chronic_failures(detail: DataFrame, min_batches: int = 3) -> DataFrame:
    rows = counting_detail(detail).where(failed() & F.col("rowkeyval").isNotNull())
    return (
        rows.groupBy(F.col("app").alias("dq_app_id"), "dq_check_id", "rowkeyval")
        .agg(
            F.count_distinct("dq_batch_id").alias("batches"),
            F.min("dq_run_dt").alias("first_run_dt"),
            F.max("dq_run_dt").alias("last_run_dt"),
        )
        .where(F.col("batches") >= min_batches)
    )


def failure_rate_anomaly(detail: DataFrame, min_history: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Rule runs whose failure percentage departs from the rule's earlier batches.

    The window is per application and rule over its batches, which number one
    per run, so it stays small.
    """
    s = (
        rule_run_summary(counting_detail(detail))
        .where(F.col("tot_rec").isNotNull() & (F.col("tot_rec") != 0))
        .withColumn("pct", F.lit(100.0) * F.col("failed_rows") / F.col("tot_rec"))
    )
    w = Window.partitionBy("app", "dq_check_id").orderBy("dq_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    h = (
        s.withColumn("_n", F.count("pct").over(w))
        .withColumn("_low", F.min("pct").over(w))
        # A constant rate is its own mean exactly, without rounding.
        .withColumn("_constant", F.col("_low") == F.max("pct").over(w))
        .withColumn("baseline_mean", F.when(F.col("_constant"), F.col("_low")).otherwise(F.avg("pct").over(w)))
        .withColumn("baseline_sd", F.when(F.col("_constant"), F.lit(0.0)).otherwise(F.stddev_samp("pct").over(w)))
    )
    dev = F.abs(F.col("pct") - F.col("baseline_mean"))
    anomalous = F.when(F.col("baseline_sd") == 0, F.col("pct") != F.col("baseline_mean")).otherwise(
        dev > F.lit(sigmas) * F.col("baseline_sd")
    )
    return h.where((F.col("_n") >= min_history) & anomalous).select(
        F.col("app").alias("dq_app_id"),
        "dq_check_id",
        "dq_batch_id",
        "pct",
        "baseline_mean",
        "baseline_sd",
        F.when(F.col("baseline_sd") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("pct") - F.col("baseline_mean")) / F.col("baseline_sd"))
        .alias("z"),
    )


def publish_summary(
    log: DataFrame,
    detail: DataFrame,
    app: int,
    batch_id: int,
    load_time: str,
    skip_rules: DataFrame | None = None,
) -> DataFrame:
    """Per-rule summary of one application's batch from its log and staged detail.

    Rules are those with a COMPLETED log row in the batch; labels and totals
    come from their latest one.  Counts come from the latest run's detail.
    Rules listed in ``skip_rules`` (a ``dq_check_id`` frame with a row per
    rule) are left out before any detail is aggregated.
    """
    done = (
        rule_rows(log)
        .where((F.col("app") == F.lit(app)) & (F.col("dq_batch_id") == F.lit(batch_id)) & (F.col("dq_run_status") == COMPLETED))
        .withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("dq_check_id").orderBy(F.col("dq_run_time").desc(), F.col("tot_rec").desc_nulls_last())
            ),
        )
        .where("_rn = 1")
        .drop("_rn")
    )
    rows = counting_detail(detail).where((F.col("app") == F.lit(app)) & (F.col("dq_batch_id") == F.lit(batch_id)))
    if skip_rules is not None:
        skip = F.broadcast(skip_rules.select("dq_check_id").distinct())
        done = done.join(skip, "dq_check_id", "left_anti")
        # Usually no rule is left, and then no detail is read.
        rows = rows.where(F.col("dq_check_id").isin([r[0] for r in done.select("dq_check_id").collect()]))
    counts = rule_run_summary(rows, keys=("dq_check_id",)).select("dq_check_id", *COUNT_NAMES, "failed_rows")
    df = done.join(counts, "dq_check_id", "left")
    tot = F.col("tot_rec").cast("bigint")
    fr = F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint")
    return df.select(
        F.lit(batch_id).cast("bigint").alias("dq_batch_id"),
        "dq_run_dt",
        "dq_check_id",
        "dq_check_nm",
        "src_schema",
        "src_tbl",
        "src_col",
        "dq_group_id",
        F.col("app").alias("dq_app_id"),
        "rowkeynm",
        tot.alias("tot_rec"),
        *COUNT_NAMES,
        fr.alias("failed_rows"),
        failed_pct(fr, tot).alias("failed_pct"),
        F.coalesce(F.col("dq_threshold_per").cast("double"), F.lit(0.0)).alias("dq_threshold_per"),
        verdict(fr, tot, F.col("dq_threshold_per").cast("double")).alias("verdict"),
        F.lit(load_time).alias("load_time"),
    )


def history_summary(log: DataFrame, detail: DataFrame) -> DataFrame:
    """Per application, batch and completed rule: total, failures and verdict.

    Labels, total and threshold come from the COMPLETED rows of the rule's
    latest run (the largest where they differ), counts from ``detail``, which
    holds only rows that count.  A rule without failing rows has a row too.
    """
    keys = ["app", "dq_batch_id", "dq_check_id"]
    labels = ["dq_run_dt", "dq_check_nm", "src_schema", "src_tbl", "src_col", "dq_group_id", "rowkeynm"]
    done = rule_rows(log).where((F.col("dq_run_status") == COMPLETED) & F.col("app").isNotNull())
    latest = F.max("dq_run_time").over(Window.partitionBy(*keys))
    runs = (
        done.withColumn("_latest", latest)
        .where(F.col("dq_run_time") == F.col("_latest"))
        .groupBy(*keys)
        .agg(
            *[F.max(c).alias(c) for c in labels],
            F.max("tot_rec").cast("bigint").alias("tot_rec"),
            F.max(F.coalesce(F.col("dq_threshold_per").cast("double"), F.lit(0.0))).alias("dq_threshold_per"),
        )
    )
    counts = rule_run_summary(detail).select(*keys, *COUNT_NAMES, F.col("failed_rows").alias("_failed"))
    failed_rows = F.coalesce("_failed", F.lit(0)).cast("bigint")
    return runs.join(counts, keys, "left").select(
        F.col("app").alias("dq_app_id"),
        "dq_batch_id",
        "dq_check_id",
        *labels,
        "tot_rec",
        *COUNT_NAMES,
        failed_rows.alias("failed_rows"),
        failed_pct(failed_rows, F.col("tot_rec")).alias("failed_pct"),
        "dq_threshold_per",
        verdict(failed_rows, F.col("tot_rec"), F.col("dq_threshold_per")).alias("verdict"),
    )


def verdict_flips(detail: DataFrame, log: DataFrame) -> DataFrame:
    """Rules whose verdict changed between each application's two latest batches.

    Verdicts come from stored detail as in ``app_verdict_rollup``; a rule that
    completed without a failing row passes.  The two latest batches per
    application are picked with a ranked window bounded by a literal, so Spark
    keeps two candidates per task before the shuffle.
    """
    keys = ["app", "dq_batch_id", "dq_check_id"]
    failing = rule_run_summary(counting_detail(detail)).select(
        *keys, verdict(F.col("failed_rows"), F.col("tot_rec"), F.col("threshold")).alias("verdict")
    )
    completed = rule_rows(log).where(F.col("dq_run_status") == COMPLETED).select(*keys, F.lit(None).cast("string").alias("verdict"))
    runs = (
        failing.unionByName(completed)
        .where(F.col("app").isNotNull())
        .groupBy(*keys)
        .agg(F.coalesce(F.max("verdict"), F.lit("PASS")).alias("verdict"))
    )
    batches = runs.select("app", "dq_batch_id").distinct()
    ranked = batches.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("app").orderBy(F.col("dq_batch_id").desc()))
    ).where(F.col("_pos") <= F.lit(2))
    both = runs.join(ranked, ["app", "dq_batch_id"]).groupBy("app", "dq_check_id").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("dq_batch_id"))).alias("latest_batch"),
        F.max(F.when(F.col("_pos") == 2, F.col("dq_batch_id"))).alias("previous_batch"),
        F.max(F.when(F.col("_pos") == 1, F.col("verdict"))).alias("latest_verdict"),
        F.max(F.when(F.col("_pos") == 2, F.col("verdict"))).alias("previous_verdict"),
    )
    return both.where(
        F.col("latest_verdict").isNotNull()
        & F.col("previous_verdict").isNotNull()
        & (F.col("latest_verdict") != F.col("previous_verdict"))
    ).select(
        F.col("app").alias("dq_app_id"),
        "dq_check_id",
        "previous_batch",
        "latest_batch",
        "previous_verdict",
        "latest_verdict",
    )


def rule_runtime_outliers(log: DataFrame, factor: float = 3.0, min_minutes: int = 5) -> DataFrame:
    """Completed rule runs that took much longer than the rule usually takes.

    A run is an outlier when its minutes exceed ``factor`` times the median
    minutes of the same application's rule over all its completed runs, and
    are at least ``min_minutes`` (so very short rules do not flag noise).  The
    median is exact, per application and rule, over one value per batch.
    """
    runs = batch_durations(log).where(F.col("minutes").isNotNull())
    medians = runs.groupBy("dq_app_id", "dq_check_id").agg(F.median("minutes").alias("median_minutes"))
    joined = runs.join(medians, ["dq_app_id", "dq_check_id"])
    return joined.where(
        (F.col("minutes") >= F.lit(min_minutes)) & (F.col("minutes") > F.lit(factor) * F.col("median_minutes"))
    ).select(
        "dq_app_id",
        "dq_check_id",
        "dq_batch_id",
        "minutes",
        F.col("median_minutes").cast("double").alias("median_minutes"),
    )


def failure_backlog(detail: DataFrame, log: DataFrame) -> DataFrame:
    """Per application, rule and month: failures opened, fixed and still open, and the median days to a fix.

    A rule's runs are the batches that completed it, in order.  A row key's
    failure lasts over consecutive runs; it opens in the first of them and is
    fixed in the run after the last.  Months follow the batch ids, read as
    epoch seconds in UTC.
    """
    rule = ("app", "dq_check_id")
    runs = (
        rule_rows(log)
        .where((F.col("dq_run_status") == COMPLETED) & F.col("app").isNotNull())
        .select(*rule, F.col("dq_batch_id").cast("bigint").alias("dq_batch_id"))
        .distinct()
    )
    in_order = Window.partitionBy(*rule).orderBy("dq_batch_id")
    numbered = runs.withColumns(
        {"_run": F.row_number().over(in_order), "_next": F.lead("dq_batch_id").over(in_order)}
    )
    failing = (
        counting_detail(detail)
        .where(failed() & F.col("rowkeyval").isNotNull())
        .select(*rule, "dq_batch_id", "rowkeyval")
        .distinct()
        .join(numbered, [*rule, "dq_batch_id"])
    )
    # Consecutive runs keep the same distance to the key's own count of runs.
    of_key = Window.partitionBy(*rule, "rowkeyval").orderBy("_run")
    spells = (
        failing.withColumn("_spell", F.col("_run") - F.row_number().over(of_key))
        .groupBy(*rule, "rowkeyval", "_spell")
        .agg(F.min("dq_batch_id").alias("_opened"), F.max_by("_next", "_run").alias("_fixed"))
    )
    day = F.lit(86400)

    def month(batch: str) -> Column:
        days = F.floor(F.col(batch) / day).cast("int")
        return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")

    took = (F.col("_fixed") - F.col("_opened")) / day
    events = F.array(
        F.struct(month("_opened").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("f"), F.lit(None).cast("double").alias("d")),
        F.struct(month("_fixed").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("f"), took.alias("d")),
    )
    changes = (
        spells.select(*rule, F.inline(events))
        .where(F.col("month").isNotNull())
        .groupBy(*rule, "month")
        .agg(F.sum("o").alias("opened"), F.sum("f").alias("fixed"), F.median("d").alias("median_days"))
    )
    months = runs.select(*rule, month("dq_batch_id").alias("month")).distinct()
    so_far = Window.partitionBy(*rule).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = months.join(changes, [*rule, "month"], "left").fillna(0, ["opened", "fixed"])
    return counts.select(
        F.col("app").alias("dq_app_id"),
        "dq_check_id",
        "month",
        "opened",
        "fixed",
        F.sum(F.col("opened") - F.col("fixed")).over(so_far).alias("open_at_end"),
        "median_days",
    )
