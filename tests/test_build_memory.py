"""Test that builds hold only a few pages in Python memory at a time. All pages are synthetic."""

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.rows import make_meeting_pages, write_inputs
from wakeline.queries import builds

NUM_RACES = 12


@pytest.fixture
def large_pages(tmp_path):
    """Return a data directory for one meeting, with each page padded by 512 KiB."""
    fetches = make_meeting_pages("01", "20230101", NUM_RACES)
    padded = [fetch | {"html": fetch["html"] + " " * 2**19} for fetch in fetches]
    return write_inputs(tmp_path / "data", race_pages=padded)


def test_month_top_up_stays_within_memory_limit(
    spark, tmp_path, large_pages, little_memory
):
    initial_dir = write_inputs(
        tmp_path / "early", race_pages=make_meeting_pages("01", "20230101", 1)
    )
    builds.month_build(spark, initial_dir, f"{tmp_path}/store")
    result_df = builds.month_top_up(spark, large_pages, f"{tmp_path}/store").where(
        "waku = '1'"
    )
    expected = [("added", "4001")] * (NUM_RACES - 1) + [("kept", "4001")]
    assert collect_sorted_tuples(result_df, "action", "reg_no") == expected


def test_build_restart_stays_within_memory_limit(
    spark, tmp_path, large_pages, little_memory
):
    ledger_df = builds.build_restart(spark, large_pages, f"{tmp_path}/store")
    assert (
        collect_sorted_tuples(ledger_df, "pages", "n_rows") == [("both", 6)] * NUM_RACES
    )


def test_year_build_stays_within_memory_limit(
    spark, tmp_path, large_pages, little_memory
):
    months_df = builds.year_build(spark, large_pages, f"{tmp_path}/store")
    assert collect_sorted_tuples(months_df, "status", "row_count") == [
        ("complete", 6 * NUM_RACES)
    ]
