"""Check jobs and the batch lifecycle.

A batch is one run of an application: it is *opened* (a STARTED marker in the
staged audit log), each of its tables is *checked*, the batch is *published*
(staged log and detail copied to the final tables, the per-rule summary
written last) and finally *closed* (one COMPLETED marker).

``table_check_run`` is the heart of it.  For each active group of the
application on the table it validates the rules, evaluates all of them in one
flag frame, writes the failing rows, counts the written rows for the summary, and
logs STARTED and COMPLETED rows per rule.
The number of source scans does not grow with the number of rules.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.catalog import ConfigError, ConfigSnapshot, Group, group_by_id, runnable_groups
from ..operators.suite import (
    FlagFrame,
    RunInfo,
    cap_detail,
    evaluate,
    failing_detail,
    labelled_detail,
    labelled_summary,
    rule_labels,
    scope_counts,
    summary_counts,
)
from ..rules import FLAG_NAMES, Rule
from ..sources.tables import TableResolver
from ..sources.warehouse import LOG_SCHEMA, Warehouse


@dataclass
class Config:
    """The three configuration tables and a resolver for the tables they name."""

    apps: DataFrame
    groups: DataFrame
    catalog: DataFrame
    tables: TableResolver
    _snapshot: ConfigSnapshot | None = field(default=None, repr=False)

    def snapshot(self) -> ConfigSnapshot:
        """The configuration as of the first call; a job resolves it once."""
        if self._snapshot is None:
            self._snapshot = ConfigSnapshot.take(self.apps, self.groups, self.catalog)
        return self._snapshot

    def application_id(self, app: str | int) -> int:
        """The id of an application given by name; an id stands for itself."""
        return app if isinstance(app, int) else self.snapshot().application_id(app)

    def groups_of(self, spark: SparkSession, **filters) -> list[Group]:
        return runnable_groups(
            spark, self.apps, self.groups, self.catalog, self.tables, snapshot=self.snapshot(), **filters
        )


@dataclass
class GroupCheck:
    """A group's lazily evaluated suite: flag frame, summary and detail.

    The detail carries ``tot_rec`` through a broadcast join of a frame with one
    row per rule, whose size is therefore known up front.
    """

    group: Group
    flags: FlagFrame
    labels: DataFrame
    run: RunInfo

    @functools.cached_property
    def summary(self) -> DataFrame:
        return labelled_summary(summary_counts(self.flags), self.labels, self.run)

    @functools.cached_property
    def detail(self) -> DataFrame:
        totals = self.labels.join(scope_counts(self.flags), "dq_check_id")
        return labelled_detail(failing_detail(self.flags), totals, self.run)


@dataclass
class CheckResult:
    detail: DataFrame
    summary: list
    invalid: dict[int, str] = field(default_factory=dict)


def group_source(cfg: Config, group: Group) -> DataFrame:
    """The group's table, limited by its filter (rows where it is NULL drop out)."""
    source = cfg.tables(group.schema, group.table)
    if group.filter:
        source = source.where(F.expr(group.filter))
    return source


def check_group(spark: SparkSession, cfg: Config, group: Group, run: RunInfo, keep: Sequence[str] = ()) -> GroupCheck:
    """Lazy summary and detail of one group's rules."""
    ff = evaluate(group_source(cfg, group), group.rules, cfg.tables, keep=keep)
    return GroupCheck(group, ff, rule_labels(spark, group.rules), run)


def staged_detail_rows(detail: DataFrame) -> DataFrame:
    """Detail in the staging layout: flags as text (``''`` when off), app id as text."""
    return detail.select(
        "dq_run_dt",
        "dq_check_id",
        "src_schema",
        "src_col",
        "dq_check_nm",
        "dq_group_id",
        F.col("dq_app_id").cast("string").alias("dq_app_id"),
        "rowkeynm",
        "rowkeyval",
        "src_value",
        "dq_threshold_per",
        "tot_rec",
        *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in FLAG_NAMES],
        "dq_run_time",
        "dq_batch_id",
        "src_tbl",
    )


def rule_log_rows(
    spark: SparkSession,
    rules: Sequence[Rule],
    totals: dict[int, int],
    run: RunInfo,
    status: str,
    table: str,
) -> DataFrame:
    """One audit row per rule (a handful of rows, built on the driver)."""
    rows = [
        (
            run.run_dt,
            r.check_id,
            r.schema,
            r.column,
            r.name,
            r.group_id,
            None if r.app_id is None else str(r.app_id),
            r.label,
            r.threshold,
            totals.get(r.check_id),
            status,
            r.describe(),
            run.run_time,
            table,
            run.batch_id,
        )
        for r in rules
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def marker_row(spark: SparkSession, app_id: int, run: RunInfo, status: str) -> DataFrame:
    row = (
        run.run_dt,
        None,
        "",
        "",
        history.MARKER_NAME,
        None,
        str(app_id),
        "",
        None,
        None,
        status,
        "",
        run.run_time,
        history.MARKER_TABLE,
        run.batch_id,
    )
    return spark.createDataFrame([row], LOG_SCHEMA)


def _groups_for(spark, cfg: Config, app_id: int, table: str) -> list[Group]:
    groups = cfg.groups_of(spark, app_id=app_id, table=table)
    if not groups:
        raise ConfigError(f"application {app_id} has no active group on table {table!r}")
    return groups


def table_check_run(
    spark: SparkSession,
    cfg: Config,
    wh: Warehouse,
    app: str | int,
    table: str,
    run: RunInfo,
    apply_error_limits: bool = False,
    due: Mapping[int, set[int]] | None = None,
) -> CheckResult:
    """Check one table for one application in batch ``run.batch_id``.

    Fails clearly on an unknown application, a missing group or an empty
    table.  Invalid rules are skipped and reported.  The staging detail
    partition (batch, table) is replaced, never appended to, and the uncapped
    live summary is staged beside it.  ``due`` names batches and the rules that
    each still lacks: the table is then checked once for all these batches, and
    rows of their other rules stay.
    """
    groups = _groups_for(spark, cfg, cfg.application_id(app), table)
    batches = {run.batch_id: None} if due is None else due
    run = run.now()
    started: list[Rule] = []
    try:
        return _check_groups(spark, cfg, wh, groups, table, run, apply_error_limits, batches, started)
    except Exception:
        # Rules that started and did not complete are marked FAILED, so the
        # audit log never shows a run as still going after it stopped.
        if started:
            _log_rules(spark, wh, started, {}, run, history.FAILED, table, batches)
        raise


def group_check_run(spark: SparkSession, cfg: Config, wh: Warehouse, group_id: int, run: RunInfo) -> CheckResult:
    """Check one group's table, whatever the name of its application."""
    group = group_by_id(cfg.groups_of(spark, group_ids=(group_id,)), group_id)
    return _check_groups(spark, cfg, wh, [group], group.table, run, False, {run.batch_id: None}, [])


def _log_rules(spark, wh, rules, totals, run, status, table, batches: Mapping[int, set[int] | None]) -> None:
    """Append a log row for each batch and each of its rules (all rules where it names none)."""
    frames = [
        rule_log_rows(
            spark, [r for r in rules if ids is None or r.check_id in ids], totals, replace(run, batch_id=batch), status, table
        )
        for batch, ids in batches.items()
    ]
    wh.append("dq_log_detl_stg", functools.reduce(DataFrame.unionByName, frames))


def _check_groups(spark, cfg, wh, groups, table, run, apply_error_limits, batches, started) -> CheckResult:
    invalid: dict[int, str] = {}
    details = []
    totals: dict[int, int] = {}
    only_rules = None if None in batches.values() else set().union(*batches.values())
    for g in groups:
        invalid.update(g.invalid)
        if only_rules is not None:
            g = replace(g, rules=tuple(r for r in g.rules if r.check_id in only_rules))
        source = cfg.tables(g.schema, g.table)
        if source.limit(1).count() == 0:
            raise ConfigError(f"source table {g.schema}.{g.table} is empty")
        if not g.rules:
            continue
        gc = check_group(spark, cfg, g, run)
        totals |= {r["dq_check_id"]: r["tot_rec"] for r in scope_counts(gc.flags).collect()}
        _log_rules(spark, wh, g.rules, totals, run, history.STARTED, table, batches)
        started.extend(g.rules)
        labels = gc.labels.join(
            spark.createDataFrame([(r.check_id, totals[r.check_id]) for r in g.rules], "dq_check_id int, tot_rec bigint"), "dq_check_id"
        )
        detail = labelled_detail(failing_detail(gc.flags), labels, run)
        if apply_error_limits:
            detail = cap_detail(detail, {r.check_id: r.error_limit for r in g.rules})
        details.append((gc, detail))
    staged = None
    for _, d in details:
        s = staged_detail_rows(d)
        staged = s if staged is None else staged.unionByName(s)
    if staged is None:
        staged = spark.createDataFrame([], wh.schema("dq_result_detl_stg"))
    if len(batches) > 1:
        staged = staged.checkpoint()  # evaluated once, then written into each batch
    app_id = groups[0].app_id if groups else None

    def stage(name: str, found: DataFrame) -> None:
        for batch, ids in batches.items():
            part = {"dq_batch_id": batch, "src_tbl": table}
            rows = found.withColumn("dq_batch_id", F.lit(batch))
            if ids is not None:
                rows = rows.where(F.col("dq_check_id").isin(list(ids)))
            wh.replace_partition(name, _with_kept_rows(wh, name, rows, part, app_id, ids), part)

    stage("dq_result_detl_stg", staged)
    detail_back = wh.read("dq_result_detl_stg").where(
        F.col("dq_batch_id").isin(list(batches)) & (F.col("src_tbl") == F.lit(table))
    )
    # Several batches share the checkpointed rows; one batch has them in its partition, beside other applications'.
    written = staged if len(batches) > 1 else detail_back.where(_of_application(app_id))
    summaries = []
    for gc, _ in details:
        if apply_error_limits:  # not all failing rows are written
            summary = gc.summary
        else:
            own = written.where(F.col("dq_check_id").isin([r.check_id for r in gc.flags.rules]))
            summary = labelled_summary(summary_counts(gc.flags, own, totals), gc.labels, run)
        summaries.extend(summary.collect())
    stage("dq_result_summary_stg", spark.createDataFrame(summaries, wh.schema("dq_result_summary")).withColumn("src_tbl", F.lit(table)))
    for gc, _ in details:
        _log_rules(spark, wh, gc.group.rules, totals, run.now(), history.COMPLETED, table, batches)
    started.clear()
    return CheckResult(detail=detail_back, summary=summaries, invalid=invalid)


def _of_application(app_id: int | None) -> Column:
    return history.app_id(F.col("dq_app_id").cast("string")).eqNullSafe(F.lit(app_id))


def _with_kept_rows(
    wh: Warehouse, table: str, rows: DataFrame, part: dict, app_id: int | None, only_rules: set[int] | None
) -> DataFrame:
    """``rows`` plus the partition's rows that this run doesn't replace.

    Those are rows of other applications sharing the batch id and, in a run of
    some rules only, rows of the other rules.  They are checkpointed to the
    shared folder first, so rewriting the partition never reads what it
    deletes.  Usually there are none and the check costs one small read.
    """
    current = wh.read(table).where(
        (F.col("dq_batch_id") == F.lit(part["dq_batch_id"])) & (F.col("src_tbl") == F.lit(part["src_tbl"]))
    )
    replaced = _of_application(app_id)
    if only_rules is not None:
        replaced &= F.coalesce(F.col("dq_check_id").isin(list(only_rules)), F.lit(False))
    others = current.where(~replaced)
    if others.limit(1).count() == 0:
        return rows
    return wh.conform(table, rows).unionByName(wh.conform(table, others.checkpoint(eager=True)))


def batch_open(spark: SparkSession, cfg: Config, wh: Warehouse, app: str | int, run: RunInfo) -> DataFrame:
    """Append the STARTED marker of a new batch; refuses a batch id the application used."""
    app_id = cfg.application_id(app)
    used = (
        history.markers(wh.read("dq_log_detl_stg"))
        .where((F.col("app") == F.lit(app_id)) & (F.col("dq_batch_id") == F.lit(run.batch_id)))
        .limit(1)
        .count()
    )
    if used:
        raise ConfigError(f"application {app!r} already used batch id {run.batch_id}")
    marker = marker_row(spark, app_id, run, history.STARTED)
    wh.append("dq_log_detl_stg", marker)
    return marker


def latest_batch_id(wh: Warehouse, app_id: int) -> int:
    rows = history.latest_batches(wh.read("dq_log_detl_stg")).where(F.col("dq_app_id") == F.lit(app_id)).collect()
    if not rows:
        raise ConfigError(f"application {app_id} has no batch")
    return int(rows[0]["dq_batch_id"])


def republish_log(wh: Warehouse, batch_id: int) -> None:
    """Replace the batch's partitions of the final log with its staged rows."""
    staged = wh.read("dq_log_detl_stg").where(F.col("dq_batch_id") == F.lit(batch_id))
    wh.replace_partitions("dq_log_detl", history.rebuild_final_log(staged))


def batch_close(
    spark: SparkSession, cfg: Config, wh: Warehouse, app: str | int, run: RunInfo, batch_id: int | None = None
) -> DataFrame:
    """Append one COMPLETED marker unless the batch is closed; republish its log.

    Returns the rows appended: none when the batch was already closed.
    """
    app_id = cfg.application_id(app)
    batch = latest_batch_id(wh, app_id) if batch_id is None else int(batch_id)
    marks = history.markers(wh.read("dq_log_detl_stg")).where(
        (F.col("app") == F.lit(app_id)) & (F.col("dq_batch_id") == F.lit(batch))
    )
    closed = marks.where(F.col("dq_run_status") == history.COMPLETED).limit(1).count() > 0
    if closed:
        appended = spark.createDataFrame([], LOG_SCHEMA)
    else:
        opened = marks.where(F.col("dq_run_status") == history.STARTED).orderBy("dq_run_time").limit(1).drop("app")
        if opened.count() == 0:
            raise ConfigError(f"batch {batch} of application {app!r} was never opened")
        # The closing marker is the opening one with a new status and time: one row.
        closing = wh.conform(
            "dq_log_detl_stg",
            opened.withColumn("dq_run_status", F.lit(history.COMPLETED)).withColumn("dq_run_time", F.lit(run.now().run_time)),
        ).collect()
        appended = spark.createDataFrame([tuple(r) for r in closing], LOG_SCHEMA)
        wh.append("dq_log_detl_stg", appended)
    republish_log(wh, batch)
    return appended


def _replace_detail(wh: Warehouse, published: DataFrame, rows: DataFrame) -> None:
    """Put ``rows`` in the place of the ``published`` rows of the same batches.

    Tables of a batch that fail no more since it was published are cleared.
    """
    part = ["dq_batch_id", "src_tbl"]
    stale = published.select(*part).distinct().join(rows.select(*part).distinct(), part, "left_anti").collect()  # a row per table
    wh.replace_partitions("dq_result_detl", rows)
    for row in stale:
        wh.replace_partition("dq_result_detl", rows.limit(0), row.asDict())


def batch_publish(
    spark: SparkSession, wh: Warehouse, app_id: int, load_time: str, batch_id: int | None = None
) -> DataFrame:
    """Copy a batch's staged log and detail to the final tables; write its summary last.

    The summary prefers the live summary staged by the check run (exact counts
    even for checks without failures); rules without one are summarised from
    the latest run's staged detail.  Publishing twice gives the same tables.
    """
    batch = latest_batch_id(wh, app_id) if batch_id is None else int(batch_id)
    republish_log(wh, batch)
    staged_detail = wh.read("dq_result_detl_stg").where(F.col("dq_batch_id") == F.lit(batch))
    published = wh.read("dq_result_detl").where(F.col("dq_batch_id") == F.lit(batch))
    runs = staged_detail.select("src_tbl", "dq_app_id", "dq_batch_id", "dq_check_id", "dq_run_time").distinct()
    runs = spark.createDataFrame(runs.collect(), runs.schema)  # a row per run of a rule
    counting = history.counting_detail(staged_detail, runs)
    # A table at a time: rows of several tables would be sorted by table to be written together.
    tables = runs.select("src_tbl").union(published.select("src_tbl")).distinct().collect()  # a row per table
    for (table,) in tables:
        own = counting.where(F.col("src_tbl").eqNullSafe(F.lit(table)))
        wh.replace_partition("dq_result_detl", own, {"dq_batch_id": batch, "src_tbl": table})
    log = wh.read("dq_log_detl_stg")
    live = (
        wh.read("dq_result_summary_stg")
        .where((F.col("dq_batch_id") == F.lit(batch)) & (F.col("dq_app_id") == F.lit(app_id)))
        .withColumn("load_time", F.lit(load_time))
    )
    # Rules with a live summary are not recounted from stored detail.
    computed = history.publish_summary(log, staged_detail, app_id, batch, load_time, skip_rules=live.select("dq_check_id"))
    summary = live.unionByName(computed.select(*live.columns))
    wh.replace_partition("dq_result_summary", summary, {"dq_batch_id": batch, "dq_app_id": app_id})
    return wh.read("dq_result_summary").where(
        (F.col("dq_batch_id") == F.lit(batch)) & (F.col("dq_app_id") == F.lit(app_id))
    )


def publish_history(wh: Warehouse, load_time: str) -> DataFrame:
    """Publish every closed batch of every application; returns their summary.

    The final tables get the batches' log, their detail and last their summary.
    All of it follows from the staged tables, so publishing again, also after a
    stop, gives the same tables.  Batches without a closing marker stay out.
    Counts of the check run itself are preferred to those of stored detail.
    """
    log = wh.read("dq_log_detl_stg").withColumn("app", history.app_id())
    closed = history.batch_states(log).where(F.col("completed") & F.col("app").isNotNull()).select("app", "dq_batch_id")
    ids = closed.select("dq_batch_id").distinct()
    log = log.join(closed, ["app", "dq_batch_id"], "left_semi")
    detail = history.counting_detail(wh.read("dq_result_detl_stg")).join(closed, ["app", "dq_batch_id"], "left_semi")
    wh.replace_partitions("dq_log_detl", history.rebuild_final_log(log))
    _replace_detail(wh, wh.read("dq_result_detl").join(ids, "dq_batch_id", "left_semi"), detail)
    rule = ["dq_app_id", "dq_batch_id", "dq_check_id"]
    live = wh.read("dq_result_summary_stg").join(
        closed.withColumnRenamed("app", "dq_app_id"), ["dq_app_id", "dq_batch_id"], "left_semi"
    )
    stored = history.history_summary(log, detail).join(live, rule, "left_anti")
    summary = live.unionByName(stored, allowMissingColumns=True).withColumn("load_time", F.lit(load_time))
    wh.replace_partitions("dq_result_summary", summary)
    return wh.read("dq_result_summary").join(
        closed.withColumnRenamed("app", "dq_app_id"), ["dq_app_id", "dq_batch_id"], "left_semi"
    )


def app_batch_run(spark: SparkSession, cfg: Config, wh: Warehouse, app: str | int, run: RunInfo) -> DataFrame:
    """Open, check every active group's table, publish and close one batch.

    Rules that can't run are skipped and listed in ``dq_skipped_rules``.
    """
    app_id = cfg.application_id(app)
    batch_open(spark, cfg, wh, app_id, run)
    skipped = {}
    groups = cfg.groups_of(spark, app_id=app_id)
    for table in sorted({g.table for g in groups}):
        skipped |= table_check_run(spark, cfg, wh, app_id, table, run).invalid
    rows = [(run.batch_id, app_id, check_id, reason) for check_id, reason in sorted(skipped.items())]
    wh.append("dq_skipped_rules", spark.createDataFrame(rows, wh.schema("dq_skipped_rules")))
    summary = batch_publish(spark, wh, app_id, run.load_time, run.batch_id)
    batch_close(spark, cfg, wh, app_id, run, run.batch_id)
    return summary


def nightly_run(spark: SparkSession, cfg: Config, schema: str, wh: Warehouse, clock: Callable[[], datetime]) -> DataFrame:
    """Run a batch of every application that has a rule to run.

    Results are written to ``wh`` and registered as tables of the catalog
    schema ``schema``, where earlier runs' batches stay.  Returns, read from
    those tables, this run's rules with their verdict and their start and end.
    """
    last = wh.read("dq_log_detl_stg").agg(F.max("dq_batch_id")).first()[0] or 0
    batches = []
    for app_id in sorted({g.app_id for g in cfg.groups_of(spark) if g.rules}):
        started = clock()
        last = max(int(started.timestamp()), last + 1)
        app_batch_run(spark, cfg, wh, app_id, RunInfo.at(started, last, clock))
        batches.append(last)
    wh.register(schema)
    in_run = F.col("dq_batch_id").isin(batches)
    status, time = F.col("dq_run_status"), F.col("dq_run_time")
    times = (
        history.rule_rows(spark.table(f"{schema}.dq_log_detl").where(in_run))
        .groupBy("dq_batch_id", "dq_check_id")
        .agg(
            F.min(F.when(status == history.STARTED, time)).alias("started_at"),
            F.max(F.when(status == history.COMPLETED, time)).alias("ended_at"),
        )
    )
    return (
        spark.table(f"{schema}.dq_result_summary")
        .where(in_run)
        .join(times, ["dq_batch_id", "dq_check_id"])
        .select("dq_check_id", "dq_app_id", "tot_rec", "failed_rows", "failed_pct", "verdict", "started_at", "ended_at")
    )


def due_rules_from_log(spark: SparkSession, cfg: Config, log: DataFrame, app_id: int) -> DataFrame:
    groups = cfg.groups_of(spark, app_id=app_id)
    rule_ids = sorted({r.check_id for g in groups for r in g.rules})
    done = (
        history.rule_rows(log)
        .where((F.col("app") == F.lit(app_id)) & (F.col("dq_run_status") == history.COMPLETED))
        .select("dq_batch_id", "dq_check_id")
        .distinct()
    )
    # One row per open batch and rule of the application: the rule ids are a
    # literal array, expanded in place.
    ids = F.array(*[F.lit(i).cast("int") for i in rule_ids]) if rule_ids else F.array().cast("array<int>")
    pairs = history.open_batches(log, app_id).select("dq_batch_id", F.explode(ids).alias("dq_check_id"))
    return pairs.join(done, ["dq_batch_id", "dq_check_id"], "left_anti").select("dq_batch_id", "dq_check_id")


def resume_batches(spark: SparkSession, cfg: Config, wh: Warehouse, app: str | int, run: RunInfo) -> DataFrame:
    """Finish every unclosed batch of an application; returns the rules that were due.

    Each table is checked once, for all rules due in some batch.  Every batch
    gets the rows of its own due rules, which replace what a stopped run left;
    rows of rules that had completed stay.  Then the batches are closed.
    """
    app_id = cfg.application_id(app)
    log = wh.read("dq_log_detl_stg")
    # A row per unclosed batch and rule.
    rows = [tuple(r) for r in due_rules_from_log(spark, cfg, log, app_id).collect()]
    unclosed = [r[0] for r in history.open_batches(log, app_id).collect()]
    for table in sorted({g.table for g in cfg.groups_of(spark, app_id=app_id)}):
        ids = {r.check_id for g in cfg.groups_of(spark, app_id=app_id, table=table) for r in g.rules}
        due: dict[int, set[int]] = {}
        for batch, check_id in rows:
            if check_id in ids:
                due.setdefault(batch, set()).add(check_id)
        if due:
            table_check_run(spark, cfg, wh, app_id, table, run, due=due)
    for batch in unclosed:
        batch_close(spark, cfg, wh, app_id, run, batch)
    return spark.createDataFrame(rows, "dq_batch_id bigint, dq_check_id int")
