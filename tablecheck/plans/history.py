"""Batch lifecycle and run-history jobs.

Lifecycle jobs (open, check, publish, close, resume) write to a warehouse in
the session's shared folder.  The packaged versions start a fresh warehouse,
seeded with the existing staged history where the job reads it, so reruns do
not see each other's writes.  The history reports read the staged log and
detail directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..sources.warehouse import Warehouse
from . import retail
from .common import RUN, SOURCE_TABLE, config, read
from .jobs import (
    group_check_run,
    app_batch_run as run_app_batch,
    batch_close as close_batch,
    batch_open as open_batch,
    batch_publish as publish_batch,
    nightly_run as run_nightly,
    publish_history,
    resume_batches,
    table_check_run as check_table,
)

RETAIL_APP = "app_retail_dq"
ORDERS_APP = "app_orders_dq"
NIGHTLY_SCHEMA = "dq_nightly"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "dq_log_detl_stg")


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "dq_result_detl_stg")


def seeded(spark: SparkSession, folder: str, log: bool = True, detail: bool = False) -> Warehouse:
    """A fresh warehouse whose staged tables start as copies of the stored history."""
    wh = Warehouse.fresh(spark, "history")
    return wh.seed(_log(spark, folder) if log else None, _detail(spark, folder) if detail else None)


# ---------------------------------------------------------------------------
# Reports over the stored history.


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's highest batch id among its batch markers."""
    return history.latest_batches(_log(spark, folder))


def incomplete_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches opened but never closed, with how far their rules got."""
    return history.incomplete_batches(_log(spark, folder))


def batch_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end, minutes and runs of each rule run in each batch."""
    return history.batch_durations(_log(spark, folder))


def staged_detail_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Staged detail without the rows that a later rerun of the same rule superseded."""
    detail = _detail(spark, folder)
    return history.counting_detail(detail).select(*detail.columns)


def summary_from_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, batch and rule: failing rows per check from stored detail."""
    return history.summary_from_detail(_detail(spark, folder))


def rule_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's failures month by month."""
    return history.rule_failure_trend(_detail(spark, folder))


def app_verdict_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One health line per application and batch: rules, failed rules, failed rows."""
    return history.app_verdict_rollup(_detail(spark, folder))


def batch_failure_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Failing keys of application 1's latest batch: new, fixed or persisting."""
    return history.batch_failure_diff(_detail(spark, folder), 1)


def chronic_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys failing the same rule in three or more batches."""
    return history.chronic_failures(_detail(spark, folder), 3)


def rule_runtime_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rule runs taking over three times the rule's median minutes (and 5 or more)."""
    return history.rule_runtime_outliers(_log(spark, folder))


def verdict_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Rules whose PASS/FAIL verdict changed between an application's two latest batches."""
    return history.verdict_flips(_detail(spark, folder), _log(spark, folder))


def failure_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Failures that appeared, were fixed and remain open, per rule and month."""
    return history.failure_backlog(_detail(spark, folder), _log(spark, folder))


def failure_rate_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose failure percentage departs sharply from the rule's history."""
    return history.failure_rate_anomaly(_detail(spark, folder))


# ---------------------------------------------------------------------------
# Lifecycle jobs.


def log_final_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The final audit log rebuilt from staging with one closing marker per batch."""
    wh = Warehouse.fresh(spark, "history")
    wh.write_all("dq_log_detl", history.rebuild_final_log(_log(spark, folder)))
    return wh.read("dq_log_detl").select(*history.LOG_COLUMNS)


def batch_open(spark: SparkSession, folder: str) -> DataFrame:
    """Open batch 1767225600 for 'app_orders_dq': the marker row appended."""
    wh = seeded(spark, folder)
    open_batch(spark, config(spark, folder), wh, ORDERS_APP, RUN)
    return (
        history.markers(wh.read("dq_log_detl_stg"))
        .where((F.col("app") == 2) & (F.col("dq_batch_id") == RUN.batch_id) & (F.col("dq_run_status") == history.STARTED))
        .select(*history.LOG_COLUMNS)
    )


def batch_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the latest batch of 'app_retail_dq': the rows appended (none if already closed)."""
    wh = seeded(spark, folder)
    appended = close_batch(spark, config(spark, folder), wh, RETAIL_APP, RUN)
    return appended.select(*history.LOG_COLUMNS)


def batch_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish application 1's latest batch: the per-rule summary written last."""
    wh = seeded(spark, folder, log=True, detail=True)
    return publish_batch(spark, wh, 1, RUN.load_time)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows one check run of 'app_retail_dq' on the sale lines appends."""
    wh = Warehouse.fresh(spark, "history")
    check_table(spark, config(spark, folder), wh, RETAIL_APP, SOURCE_TABLE, RUN)
    return (
        wh.read("dq_log_detl_stg")
        .where((F.col("dq_batch_id") == RUN.batch_id) & (F.col("src_tbl") == SOURCE_TABLE))
        .select(*history.LOG_COLUMNS)
    )


def detail_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The staging detail after writing group 1's failing rows into their partition."""
    wh = seeded(spark, folder, log=False, detail=True)
    group_check_run(spark, config(spark, folder), wh, 1, RUN)
    return wh.read("dq_result_detl_stg").drop("src_value")


def table_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Check job for 'app_retail_dq' on the sale lines: the staged detail partition."""
    wh = Warehouse.fresh(spark, "history")
    result = check_table(spark, config(spark, folder), wh, RETAIL_APP, SOURCE_TABLE, RUN)
    detail = result.detail
    return detail.select(
        "dq_batch_id",
        "dq_run_dt",
        "dq_check_id",
        "dq_check_nm",
        "src_schema",
        "src_tbl",
        "src_col",
        "dq_group_id",
        F.col("dq_app_id").cast("int").alias("dq_app_id"),
        "rowkeynm",
        "rowkeyval",
        "src_value",
        "dq_threshold_per",
        "tot_rec",
        *[F.when(F.col(f) == "", None).otherwise(F.col(f)).cast("int").alias(f) for f in history.FLAG_NAMES],
        "dq_run_time",
    )


def app_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """A whole batch of 'app_orders_dq': the published summary."""
    wh = Warehouse.fresh(spark, "history")
    return run_app_batch(spark, config(spark, folder), wh, ORDERS_APP, RUN)


def batch_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the unclosed batches of application 1: the rules that were due in each.

    Only those rules run again; their staged rows are replaced and the batches closed.
    """
    wh = seeded(spark, folder, log=True, detail=True)
    return resume_batches(spark, config(spark, folder), wh, 1, RUN)


def history_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every closed batch of every application: one summary row per completed rule."""
    wh = seeded(spark, folder, log=True, detail=True)
    return publish_history(wh, RUN.load_time).select(
        "dq_app_id", "dq_batch_id", "dq_check_id", "tot_rec", "failed_rows", "failed_pct", "dq_threshold_per", "verdict"
    )


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every application's batch now, into the tables of catalog schema 'dq_nightly'."""
    wh = Warehouse.of_schema(spark, NIGHTLY_SCHEMA, Warehouse.fresh(spark, "nightly").root)
    return run_nightly(spark, config(spark, folder), NIGHTLY_SCHEMA, wh, lambda: datetime.now(timezone.utc))


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines failing any rule of group 1, written beside the clean rows; read back.

    The rules are evaluated once and both parts come from one write, so every
    row lands in exactly one of them.
    """
    wh = Warehouse.fresh(spark, "quarantine")
    wh.write_plain("rows", retail.split_rows(spark, folder), "part")
    return wh.read_plain("rows").where("part = 'quarantined'").drop("part")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the history reports, over the stored
# tables registered as views under their names.

LATEST_BATCH_SQL = """
SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS dq_app_id, max(dq_batch_id) AS dq_batch_id
FROM dq_log_detl_stg
WHERE src_tbl = 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL
  AND TRY_CAST(trim(dq_app_id) AS INTEGER) IS NOT NULL
GROUP BY 1
"""

INCOMPLETE_BATCHES_SQL = """
WITH m AS (
  SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS app, dq_batch_id,
         min(dq_run_time) FILTER (WHERE dq_run_status = 'STARTED') AS opened_at,
         bool_or(dq_run_status = 'STARTED') AS s, bool_or(dq_run_status = 'COMPLETED') AS c
  FROM dq_log_detl_stg
  WHERE src_tbl = 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS app, dq_batch_id, dq_check_id,
         bool_or(dq_run_status = 'COMPLETED') AS done, bool_or(dq_run_status = 'STARTED') AS began
  FROM dq_log_detl_stg
  WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL AND dq_check_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT m.app AS dq_app_id, m.dq_batch_id, m.opened_at,
       count(r.dq_check_id) FILTER (WHERE r.done)::BIGINT AS rules_completed,
       count(r.dq_check_id) FILTER (WHERE r.began AND NOT r.done)::BIGINT AS rules_unfinished
FROM m LEFT JOIN r ON r.app = m.app AND r.dq_batch_id = m.dq_batch_id
WHERE m.s AND NOT m.c AND m.app IS NOT NULL
GROUP BY 1, 2, 3
"""

BATCH_DURATIONS_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS dq_app_id, dq_batch_id, dq_check_id,
         min(dq_run_time) FILTER (WHERE dq_run_status = 'STARTED') AS started_at,
         max(dq_run_time) FILTER (WHERE dq_run_status = 'COMPLETED') AS ended_at,
         count(*) FILTER (WHERE dq_run_status = 'STARTED') AS runs
  FROM dq_log_detl_stg
  WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL AND dq_check_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT dq_app_id, dq_batch_id, dq_check_id, started_at, ended_at,
       CASE WHEN ended_at IS NOT NULL THEN
         floor(epoch(strptime(ended_at, '%Y%m%d%H%M') - strptime(started_at, '%Y%m%d%H%M')) / 60)::BIGINT END AS minutes,
       runs::BIGINT AS runs
FROM r WHERE runs > 0
"""

# Staged detail rows that count: the latest run of each application, batch and rule.
_COUNTING = """
WITH d AS (SELECT *, TRY_CAST(trim(dq_app_id) AS INTEGER) AS app,
                  (coalesce(trim(nullchk) = '1', false) OR coalesce(trim(dupchk) = '1', false)
                   OR coalesce(trim(lenchk) = '1', false) OR coalesce(trim(lovchk) = '1', false)
                   OR coalesce(trim(datatypechk) = '1', false) OR coalesce(trim(formatchk) = '1', false)
                   OR coalesce(trim(refchk) = '1', false) OR coalesce(trim(customchk) = '1', false)) AS failed
           FROM dq_result_detl_stg WHERE dq_batch_id IS NOT NULL),
l AS (SELECT app, dq_batch_id, dq_check_id, max(dq_run_time) AS mx FROM d GROUP BY 1, 2, 3),
c AS (SELECT d.* FROM d JOIN l
        ON d.app IS NOT DISTINCT FROM l.app AND d.dq_batch_id = l.dq_batch_id
       AND d.dq_check_id IS NOT DISTINCT FROM l.dq_check_id AND d.dq_run_time = l.mx)
"""


def _count(flag: str, name: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE trim({flag}) IN ('0', '1')) > 0 "
        f"THEN count(*) FILTER (WHERE trim({flag}) = '1') END::BIGINT AS {name}"
    )


_RUNS = (
    _COUNTING
    + """, s AS (
  SELECT app, dq_batch_id, dq_check_id, max(dq_run_dt) AS dq_run_dt, max(tot_rec)::BIGINT AS tot_rec,
"""
    + ",\n".join(_count(f, n) for f, n in zip(history.FLAG_NAMES, history.COUNT_NAMES))
    + """,
         count(*) FILTER (WHERE failed)::BIGINT AS failed_rows,
         max(dq_threshold_per)::DOUBLE AS threshold
  FROM c GROUP BY 1, 2, 3)
"""
)

SUMMARY_FROM_DETAIL_SQL = (
    _RUNS
    + """SELECT app AS dq_app_id, dq_batch_id, dq_check_id, dq_run_dt, tot_rec, """
    + ", ".join(history.COUNT_NAMES)
    + """, failed_rows FROM s
"""
)

APP_VERDICT_ROLLUP_SQL = (
    _RUNS
    + """SELECT app AS dq_app_id, dq_batch_id, count(*)::BIGINT AS rules,
       count(*) FILTER (WHERE 100 * failed_rows > coalesce(threshold, 0) * coalesce(tot_rec, 0))::BIGINT AS rules_failed,
       sum(failed_rows)::BIGINT AS failed_rows
FROM s GROUP BY 1, 2
"""
)

RULE_FAILURE_TREND_SQL = (
    _RUNS
    + """SELECT app AS dq_app_id, dq_check_id, substr(dq_run_dt, 1, 6) AS month,
       count(DISTINCT dq_batch_id)::BIGINT AS batches, sum(failed_rows)::BIGINT AS failed_rows,
       avg(CASE WHEN tot_rec IS NULL OR tot_rec = 0 THEN NULL ELSE 100.0 * failed_rows / tot_rec END) AS avg_failed_pct
FROM s GROUP BY 1, 2, 3
"""
)

CHRONIC_FAILURES_SQL = (
    _COUNTING
    + """SELECT app AS dq_app_id, dq_check_id, rowkeyval, count(DISTINCT dq_batch_id)::BIGINT AS batches,
       min(dq_run_dt) AS first_run_dt, max(dq_run_dt) AS last_run_dt
FROM c WHERE failed AND rowkeyval IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT dq_batch_id) >= 3
"""
)

STAGED_DETAIL_DEDUP_SQL = (
    _COUNTING
    + """SELECT dq_run_dt, dq_check_id, src_schema, src_col, dq_check_nm, dq_group_id, dq_app_id, rowkeynm, rowkeyval,
       dq_threshold_per, tot_rec, nullchk, dupchk, lenchk, lovchk, datatypechk, formatchk, refchk, customchk,
       dq_run_time, dq_batch_id, src_tbl
FROM c
"""
)

BATCH_FAILURE_DIFF_SQL = (
    _COUNTING
    + """, b AS (SELECT DISTINCT dq_batch_id FROM c WHERE app = 1 ORDER BY dq_batch_id DESC LIMIT 2),
r AS (SELECT dq_batch_id, row_number() OVER (ORDER BY dq_batch_id DESC) AS pos FROM b),
k AS (SELECT DISTINCT c.dq_check_id, c.rowkeyval, r.pos FROM c JOIN r USING (dq_batch_id)
      WHERE c.app = 1 AND c.failed AND c.rowkeyval IS NOT NULL)
SELECT dq_check_id, rowkeyval,
       CASE WHEN bool_or(pos = 1) AND bool_or(pos = 2) THEN 'persisting'
            WHEN bool_or(pos = 1) THEN 'new' ELSE 'fixed' END AS status
FROM k GROUP BY 1, 2
"""
)

FAILURE_RATE_ANOMALY_SQL = (
    _RUNS
    + """, p AS (SELECT app, dq_check_id, dq_batch_id, 100.0 * failed_rows / tot_rec AS pct
           FROM s WHERE tot_rec IS NOT NULL AND tot_rec <> 0),
h AS (SELECT *, count(pct) OVER w AS n, avg(pct) OVER w AS m, stddev_samp(pct) OVER w AS sd FROM p
      WINDOW w AS (PARTITION BY app, dq_check_id ORDER BY dq_batch_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT app AS dq_app_id, dq_check_id, dq_batch_id, pct, m AS baseline_mean, sd AS baseline_sd,
       CASE WHEN sd = 0 THEN NULL ELSE (pct - m) / sd END AS z
FROM h
WHERE n >= 5 AND CASE WHEN sd = 0 THEN pct <> m ELSE abs(pct - m) > 3 * sd END
"""
)

# Summary of application 1's latest batch as published from staged history.
PUBLISH_SUMMARY_SQL = (
    _RUNS
    + """, lb AS (
  SELECT max(dq_batch_id) AS b FROM dq_log_detl_stg
  WHERE src_tbl = 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL AND TRY_CAST(trim(dq_app_id) AS INTEGER) = 1),
done AS (
  SELECT *, row_number() OVER (PARTITION BY dq_check_id ORDER BY dq_run_time DESC, tot_rec DESC NULLS LAST) AS rn
  FROM dq_log_detl_stg
  WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_check_id IS NOT NULL AND dq_run_status = 'COMPLETED'
    AND TRY_CAST(trim(dq_app_id) AS INTEGER) = 1 AND dq_batch_id = (SELECT b FROM lb))
SELECT d.dq_batch_id, d.dq_run_dt, d.dq_check_id, d.dq_check_nm, d.src_schema, d.src_tbl, d.src_col, d.dq_group_id,
       1 AS dq_app_id, d.rowkeynm, d.tot_rec::BIGINT AS tot_rec, """
    + ", ".join(f"s.{c}" for c in history.COUNT_NAMES)
    + """,
       coalesce(s.failed_rows, 0)::BIGINT AS failed_rows,
       CASE WHEN d.tot_rec IS NULL OR d.tot_rec = 0 THEN NULL ELSE 100.0 * coalesce(s.failed_rows, 0) / d.tot_rec END AS failed_pct,
       coalesce(d.dq_threshold_per, 0)::DOUBLE AS dq_threshold_per,
       CASE WHEN 100 * coalesce(s.failed_rows, 0) > coalesce(d.dq_threshold_per, 0) * coalesce(d.tot_rec, 0)
            THEN 'FAIL' ELSE 'PASS' END AS verdict,
       '20260101000000' AS load_time
FROM done d LEFT JOIN s ON s.app = 1 AND s.dq_batch_id = d.dq_batch_id AND s.dq_check_id = d.dq_check_id
WHERE d.rn = 1
"""
)

# Summary of every closed batch of every application.
HISTORY_SUMMARY_SQL = (
    _RUNS
    + """, closed AS (
  SELECT DISTINCT TRY_CAST(trim(dq_app_id) AS INTEGER) AS app, dq_batch_id FROM dq_log_detl_stg
  WHERE src_tbl = 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED' AND dq_batch_id IS NOT NULL),
done AS (
  SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS app, dq_batch_id, dq_check_id, dq_run_time,
         coalesce(dq_threshold_per, 0)::DOUBLE AS thr, tot_rec::BIGINT AS tot
  FROM dq_log_detl_stg
  WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED' AND dq_check_id IS NOT NULL),
last AS (
  SELECT app, dq_batch_id, dq_check_id, max(tot) AS tot_rec, max(thr) AS thr
  FROM (SELECT *, max(dq_run_time) OVER (PARTITION BY app, dq_batch_id, dq_check_id) AS mx FROM done)
  WHERE dq_run_time = mx GROUP BY 1, 2, 3)
SELECT l.app AS dq_app_id, l.dq_batch_id, l.dq_check_id, l.tot_rec, coalesce(s.failed_rows, 0)::BIGINT AS failed_rows,
       CASE WHEN l.tot_rec <> 0 THEN 100.0 * coalesce(s.failed_rows, 0) / l.tot_rec END AS failed_pct,
       l.thr AS dq_threshold_per,
       CASE WHEN 100 * coalesce(s.failed_rows, 0) > l.thr * coalesce(l.tot_rec, 0) THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM last l JOIN closed USING (app, dq_batch_id) LEFT JOIN s USING (app, dq_batch_id, dq_check_id)
"""
)

LOG_FINAL_REBUILD_SQL = """
WITH r AS (
  SELECT dq_run_dt, dq_check_id, src_schema, src_col, dq_check_nm, dq_group_id, dq_app_id, rowkeynm,
         dq_threshold_per::DOUBLE AS dq_threshold_per, tot_rec::BIGINT AS tot_rec, dq_run_status, dq_detl_hql,
         dq_run_time, src_tbl, dq_batch_id
  FROM dq_log_detl_stg WHERE dq_batch_id IS NOT NULL),
c AS (
  SELECT *, row_number() OVER (
           PARTITION BY TRY_CAST(trim(dq_app_id) AS INTEGER), dq_batch_id
           ORDER BY dq_run_time, dq_run_dt, dq_check_id, src_schema, src_col, dq_check_nm, dq_group_id, dq_app_id,
                    rowkeynm, dq_threshold_per, tot_rec, dq_run_status, dq_detl_hql, src_tbl) AS rn
  FROM r WHERE src_tbl = 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED')
SELECT * FROM r WHERE NOT coalesce(src_tbl = 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED', false)
UNION ALL
SELECT * EXCLUDE (rn) FROM c WHERE rn = 1
"""

VERDICT_FLIPS_SQL = (
    _RUNS
    + """, u AS (SELECT app, dq_batch_id, dq_check_id,
              CASE WHEN 100 * failed_rows > coalesce(threshold, 0) * coalesce(tot_rec, 0) THEN 'FAIL' ELSE 'PASS' END AS verdict
       FROM s
       UNION ALL
       SELECT TRY_CAST(trim(dq_app_id) AS INTEGER), dq_batch_id, dq_check_id, NULL
       FROM dq_log_detl_stg
       WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED' AND dq_batch_id IS NOT NULL AND dq_check_id IS NOT NULL),
v AS (SELECT app, dq_batch_id, dq_check_id, coalesce(max(verdict), 'PASS') AS verdict
      FROM u WHERE app IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT app, dq_batch_id, row_number() OVER (PARTITION BY app ORDER BY dq_batch_id DESC) AS pos
      FROM (SELECT DISTINCT app, dq_batch_id FROM v)),
j AS (SELECT v.*, b.pos FROM v JOIN b ON v.app IS NOT DISTINCT FROM b.app AND v.dq_batch_id = b.dq_batch_id WHERE b.pos <= 2),
p AS (SELECT app, dq_check_id,
             max(dq_batch_id) FILTER (WHERE pos = 2) AS previous_batch, max(dq_batch_id) FILTER (WHERE pos = 1) AS latest_batch,
             max(verdict) FILTER (WHERE pos = 2) AS previous_verdict, max(verdict) FILTER (WHERE pos = 1) AS latest_verdict
      FROM j GROUP BY 1, 2)
SELECT app AS dq_app_id, dq_check_id, previous_batch, latest_batch, previous_verdict, latest_verdict
FROM p WHERE previous_verdict IS NOT NULL AND latest_verdict IS NOT NULL AND previous_verdict <> latest_verdict
"""
)

RULE_RUNTIME_OUTLIERS_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(dq_app_id) AS INTEGER) AS dq_app_id, dq_batch_id, dq_check_id,
         min(dq_run_time) FILTER (WHERE dq_run_status = 'STARTED') AS started_at,
         max(dq_run_time) FILTER (WHERE dq_run_status = 'COMPLETED') AS ended_at,
         count(*) FILTER (WHERE dq_run_status = 'STARTED') AS runs
  FROM dq_log_detl_stg
  WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_batch_id IS NOT NULL AND dq_check_id IS NOT NULL
  GROUP BY 1, 2, 3),
d AS (
  SELECT dq_app_id, dq_batch_id, dq_check_id,
         floor(epoch(strptime(ended_at, '%Y%m%d%H%M') - strptime(started_at, '%Y%m%d%H%M')) / 60)::BIGINT AS minutes
  FROM r WHERE runs > 0 AND ended_at IS NOT NULL),
m AS (SELECT dq_app_id, dq_check_id, median(minutes) AS median_minutes FROM d GROUP BY 1, 2)
SELECT d.dq_app_id, d.dq_check_id, d.dq_batch_id, d.minutes, m.median_minutes::DOUBLE AS median_minutes
FROM d JOIN m ON d.dq_app_id = m.dq_app_id AND d.dq_check_id = m.dq_check_id
WHERE d.minutes >= 5 AND d.minutes > 3 * m.median_minutes
"""

# A key is new in a run when the run before lacks it, and fixed when only the run before has it.
FAILURE_BACKLOG_SQL = (
    _COUNTING
    + """, k AS (SELECT DISTINCT app, dq_check_id AS rule, dq_batch_id AS b, rowkeyval AS v FROM c
           WHERE failed AND rowkeyval IS NOT NULL),
u AS (SELECT DISTINCT TRY_CAST(trim(dq_app_id) AS INTEGER) AS app, dq_check_id AS rule, dq_batch_id AS b
      FROM dq_log_detl_stg WHERE src_tbl <> 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED'),
r AS (SELECT *, lag(b) OVER (PARTITION BY app, rule ORDER BY b) AS before,
             strftime(to_timestamp(b) AT TIME ZONE 'UTC', '%Y-%m') AS month
      FROM u WHERE app IS NOT NULL AND rule IS NOT NULL AND b IS NOT NULL),
o AS (SELECT r.*, k.v FROM r JOIN k USING (app, rule, b)
      LEFT JOIN k p ON p.app = r.app AND p.rule = r.rule AND p.b = r.before AND p.v = k.v WHERE p.v IS NULL),
f AS (SELECT r.*, p.v FROM r JOIN k p ON p.app = r.app AND p.rule = r.rule AND p.b = r.before
      LEFT JOIN k ON k.app = r.app AND k.rule = r.rule AND k.b = r.b AND k.v = p.v WHERE k.v IS NULL),
t AS (SELECT f.app, f.rule, f.month, f.b, f.v, (f.b - max(o.b)) / 86400.0 AS days
      FROM f JOIN o ON o.app = f.app AND o.rule = f.rule AND o.v = f.v AND o.b < f.b
      GROUP BY f.app, f.rule, f.month, f.b, f.v),
fixes AS (SELECT app, rule, month, count(*) AS n, median(days) AS days FROM t GROUP BY ALL),
news AS (SELECT app, rule, month, count(*) AS n FROM o GROUP BY ALL),
ends AS (SELECT app, rule, month, max(b) AS b FROM r GROUP BY ALL),
still AS (SELECT e.app, e.rule, e.month, count(k.v) AS n
          FROM ends e LEFT JOIN k ON k.app = e.app AND k.rule = e.rule AND k.b = e.b GROUP BY ALL)
SELECT app, rule, month, coalesce(news.n, 0), coalesce(fixes.n, 0), still.n, fixes.days
FROM still LEFT JOIN news USING (app, rule, month) LEFT JOIN fixes USING (app, rule, month)
"""
)
