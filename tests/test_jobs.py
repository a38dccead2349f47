"""Test each job with an exact result against its reference SQL or brute-force implementation."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.expected import TIME_DEPENDENT_COLUMNS, get_expected_rows
from tests.support.rows import write_inputs
from wakeline.cli import get_jobs

TESTED_ELSEWHERE = {
    *("parse_error_isolation", "race_entries_typed", "response_entries"),
    *("distinct_counts_approx", "hot_urls_approx", "payout_quantiles_approx"),
    *("win_score_model", "trifecta_forecast", "start_timing_model"),
    *("score_new_cards", "score_walk_forward", "month_top_up"),
}


@pytest.mark.parametrize(
    "job", [job for job in get_jobs() if job not in TESTED_ELSEWHERE]
)
def test_job_returns_expected_rows(spark, dirty_dir, job):
    expected = get_expected_rows(job, dirty_dir)
    assert expected
    assert_same_rows(
        get_jobs()[job](spark, dirty_dir).drop(*TIME_DEPENDENT_COLUMNS.get(job, [])),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        *("race_entries", "month_build", "month_top_up", "checkpoint_advance"),
        *("collector_handover", "hot_urls_approx", "stream_fetch_health"),
    ],
)
def test_job_runs_on_empty_tables(spark, tmp_path, job):
    assert get_jobs()[job](spark, write_inputs(tmp_path)).collect() == []
