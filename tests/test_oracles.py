"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tablecheck.plans import history, profiles, retail, streams, tpch

from .conftest import duckdb_rows, rows_of

HISTORY = ["dq_log_detl_stg", "dq_result_detl_stg"]
RETAIL = ["cust_prod_detl", "country_state_dtl"]

CASES = [
    (retail.null_check, retail.NULL_CHECK_SQL, RETAIL),
    (retail.length_check, retail.LENGTH_CHECK_SQL, RETAIL),
    (retail.values_check, retail.VALUES_CHECK_SQL, RETAIL),
    (retail.format_check, retail.FORMAT_CHECK_SQL, RETAIL),
    (retail.type_check, retail.TYPE_CHECK_SQL, RETAIL),
    (retail.custom_check, retail.CUSTOM_CHECK_SQL, RETAIL),
    (retail.row_key, retail.ROW_KEY_SQL, RETAIL),
    (retail.reference_check, retail.REFERENCE_CHECK_SQL, RETAIL),
    (retail.reference_filter_check, retail.REFERENCE_FILTER_SQL, RETAIL),
    (retail.duplicate_check, retail.DUPLICATE_CHECK_SQL, RETAIL),
    (retail.duplicate_keys, retail.DUPLICATE_KEYS_SQL, RETAIL),
    (retail.duplicate_key_groups, retail.DUPLICATE_KEY_GROUPS_SQL, RETAIL),
    (retail.rule_filter, retail.RULE_FILTER_SQL, RETAIL),
    (retail.lookup_orphan_values, retail.LOOKUP_ORPHAN_VALUES_SQL, RETAIL),
    (tpch.lineitem_duplicate_check, tpch.LINEITEM_DUPLICATES_SQL, ["lineitem"]),
    (tpch.labels_orphan_check, tpch.LABELS_ORPHANS_SQL, ["documents", "labels"]),
    (tpch.document_length_check, tpch.DOCUMENT_LENGTHS_SQL, ["documents"]),
    (tpch.orders_lineitem_reference, tpch.ORDERS_WITHOUT_LINES_SQL, ["orders", "lineitem"]),
    (tpch.orders_scoped_checks, tpch.SCOPED_DUPLICATES_SQL, ["orders"]),
    (history.latest_batch, history.LATEST_BATCH_SQL, HISTORY),
    (history.incomplete_batches, history.INCOMPLETE_BATCHES_SQL, HISTORY),
    (history.batch_durations, history.BATCH_DURATIONS_SQL, HISTORY),
    (history.summary_from_detail, history.SUMMARY_FROM_DETAIL_SQL, HISTORY),
    (history.app_verdict_rollup, history.APP_VERDICT_ROLLUP_SQL, HISTORY),
    (history.rule_failure_trend, history.RULE_FAILURE_TREND_SQL, HISTORY),
    (history.chronic_failures, history.CHRONIC_FAILURES_SQL, HISTORY),
    (history.staged_detail_dedup, history.STAGED_DETAIL_DEDUP_SQL, HISTORY),
    (history.batch_failure_diff, history.BATCH_FAILURE_DIFF_SQL, HISTORY),
    (history.failure_rate_anomaly, history.FAILURE_RATE_ANOMALY_SQL, HISTORY),
    (history.batch_publish, history.PUBLISH_SUMMARY_SQL, HISTORY),
    (history.failure_backlog, history.FAILURE_BACKLOG_SQL, HISTORY),
    (streams.feed_silence, streams.FEED_SILENCE_SQL, RETAIL),
    (history.history_publish, history.HISTORY_SUMMARY_SQL, HISTORY),
    (history.log_final_rebuild, history.LOG_FINAL_REBUILD_SQL, HISTORY),
    (profiles.column_profile, profiles.COLUMN_PROFILE_SQL, RETAIL),
    (history.verdict_flips, history.VERDICT_FLIPS_SQL, HISTORY),
    (history.rule_runtime_outliers, history.RULE_RUNTIME_OUTLIERS_SQL, HISTORY),
    (profiles.profile_drift, profiles.PROFILE_DRIFT_SQL, RETAIL),
    (profiles.load_volume_check, profiles.LOAD_VOLUMES_SQL, RETAIL),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder_name, job, sql, tables):
    folder = f"{data_root}/{folder_name}"
    assert rows_of(job(spark, folder)) == duckdb_rows(folder, sql, tables)
