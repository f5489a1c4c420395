"""History and volume reports on rows made up for the tests, with expected rows written by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tablecheck.operators import history
from tablecheck.operators.profile import load_volumes
from tablecheck.rules import FLAG_NAMES

from .conftest import rows_of


@pytest.fixture()
def runs(spark):
    """Log and detail of some rule runs, each ``(batch, rule, failing keys)`` over 100 rows."""

    def build(runs):
        log = [(b, r, "1", "COMPLETED", "t", "202601010000") for b, r, _ in runs]
        detail = [
            (b, r, " 1 ", key, "20260101", "202601010000", 0.0, 100, "1", *[""] * (len(FLAG_NAMES) - 1)) for b, r, keys in runs for key in keys
        ]
        flags = ", ".join(f"{f} string" for f in FLAG_NAMES)
        return (
            spark.createDataFrame(
                log, "dq_batch_id bigint, dq_check_id int, dq_app_id string, dq_run_status string, src_tbl string, dq_run_time string"
            ),
            spark.createDataFrame(
                detail,
                "dq_batch_id bigint, dq_check_id int, dq_app_id string, rowkeyval string, dq_run_dt string, dq_run_time string, "
                f"dq_threshold_per double, tot_rec bigint, {flags}",
            ),
        )

    return build


def test_flips_from_and_to_clean_runs(runs):
    log, detail = runs([(1, 10, ["a"]), (1, 11, []), (1, 12, ["a"]), (1, 13, []), (2, 10, []), (2, 11, ["b"]), (2, 12, ["c"]), (2, 13, []), (2, 14, ["a"])])
    assert rows_of(history.verdict_flips(detail, log)) == [(1, 10, 1, 2, "FAIL", "PASS"), (1, 11, 1, 2, "PASS", "FAIL")]


def test_failure_diff_of_the_two_latest_batches(runs):
    _, detail = runs([(1, 10, ["old"]), (2, 10, ["a", "b"]), (3, 10, ["b", "c"])])
    assert rows_of(history.batch_failure_diff(detail, 1)) == [(10, "a", "fixed"), (10, "b", "persisting"), (10, "c", "new")]
    assert rows_of(history.batch_failure_diff(detail.where("dq_batch_id = 1"), 1)) == [(10, "old", "new")]
    assert rows_of(history.batch_failure_diff(detail, 7)) == []


def test_constant_failure_rate_is_no_anomaly(runs):
    _, detail = runs([(b, 10, [str(i) for i in range(7)]) for b in range(1, 12)] + [(12, 10, ["x"])])
    found = history.failure_rate_anomaly(detail).select("dq_check_id", "dq_batch_id", "pct", "baseline_mean", "baseline_sd", "z")
    assert rows_of(found) == [(10, 12, 1.0, 7.0, 0.0, None)]


def test_load_volumes_fill_missing_days(spark):
    days = ["2026-01-01"] * 4 + ["2026-01-02"] * 2 + ["2026-01-04"] * 6 + ["2026-1-5", "2026-02-30", " 2026-01-09", "", None]
    volumes = load_volumes(spark.createDataFrame([(d,) for d in days], "day string"), "day", days=2)
    assert rows_of(volumes) == [
        (date(2026, 1, 1), 4, None, None),
        (date(2026, 1, 2), 2, 4.0, 0.5),
        (date(2026, 1, 3), 0, 3.0, 0.0),
        (date(2026, 1, 4), 6, 1.0, 6.0),
    ]
    assert load_volumes(spark.createDataFrame([], "day string"), "day").count() == 0
