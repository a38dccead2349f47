"""Tests for live tables with late, duplicate and replayed batches, and across restarts."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support import site
from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.rows import (
    make_arrow_table,
    timestamp_at,
    make_checkpoint_json,
    make_fetch_row,
    make_df,
    make_meeting_pages,
    save,
    make_archive_row,
    write_inputs,
)
from wakeline.cli import get_jobs
from wakeline.operators.ordering import make_keep_latest_rule
from wakeline.queries.streams import stream_page_pairing
from wakeline.sources.tables import create_literal_df
from wakeline.streaming.batch_log import BatchLog
from wakeline.streaming.live_table import LiveTable
from wakeline.streaming.pages import FetchHealth, RaceDiscovery, RaceEntries
from wakeline.streaming.records import CleanArchive, MonthProgress

DAY = "20260301"
CARD = site.card_url("01", DAY, 1)
RESULT = site.result_url("01", DAY, 1)

_batch_ids = count()


def take(table: LiveTable, *batches: list[dict]):
    for rows in batches:
        table.update(make_df(table.spark, table.source, rows), next(_batch_ids))
    return table.read()


def test_card_and_result_are_each_replaced_only_by_a_newer_fetch(spark, tmp_path):
    table = RaceEntries(spark, tmp_path, make_df(spark, "venues", []))

    def ingest_and_read_lane_one(*batches: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            take(table, *batches).where("waku = '1'"), "date", "player_name", "rank"
        )

    assert ingest_and_read_lane_one(
        [make_fetch_row(RESULT, site.render_result("213456"), seconds=5)]
    ) == [("2026-03-01", "", "2")]
    late_batch = [
        make_fetch_row(RESULT, site.render_result(), seconds=4),
        make_fetch_row(CARD, site.render_card("a")),
    ]
    assert ingest_and_read_lane_one(late_batch, late_batch) == [
        ("2026-03-01", "a", "2")
    ]
    newer_batch = [
        make_fetch_row(RESULT, "", seconds=6),
        make_fetch_row(CARD, "gone", seconds=6, status=404),
    ]
    assert ingest_and_read_lane_one(newer_batch, []) == [("2026-03-01", "a", "")]
    assert table.read().count() == 6


def test_batch_appends_only_its_races_without_rewriting_files(spark, tmp_path):
    table = RaceEntries(spark, tmp_path, make_df(spark, "venues", []))
    initial_batch = [
        make_fetch_row(site.card_url("01", f"202603{day:02}", 1), site.render_card(), 9)
        for day in range(1, 9)
    ]
    take(table, initial_batch)
    for seconds, name in ((10, "newer"), (1, "older")):
        mtimes_before = get_file_mtimes(tmp_path, "**/*.parquet")
        entries_df = take(
            table, [make_fetch_row(CARD, site.render_card(name), seconds)]
        )
        mtimes_after = get_file_mtimes(tmp_path, "**/*.parquet")
        assert mtimes_before < mtimes_after
        assert (
            spark.read.parquet(
                *(str(path) for path, _ in mtimes_after - mtimes_before)
            ).count()
            == 1
        )
        assert collect_sorted_tuples(entries_df.groupBy("player_name").count()) == [
            ("newer", 6),
            ("試験", 42),
        ]


def test_unparseable_page_never_replaces_a_valid_one(spark, tmp_path, failing_text):
    table = RaceEntries(spark, tmp_path, make_df(spark, "venues", []))
    failing_batch = [
        make_fetch_row(url, site.render_card(site.FAULT), 1)
        for url in (CARD, site.card_url("01", DAY, 2))
    ]
    entries_df = take(
        table, [make_fetch_row(CARD, site.render_card("sound"))], failing_batch
    )
    assert entries_df.where("player_name = 'sound'").count() == 6
    assert collect_sorted_tuples(table.quarantine()) == [
        (f"{DAY}0102", "RuntimeError: injected")
    ]


def test_batch_log_compacts_and_tolerates_replayed_or_incomplete_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wakeline.streaming.batch_log.FAN_IN", 2)
    log = BatchLog(
        spark,
        tmp_path,
        "key int, version int",
        make_keep_latest_rule(["key"], "version"),
    )
    create_literal_df(spark, [(9, 9)], log.schema).write.parquet(
        f"{tmp_path}/batches-4-4-unfinished"
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        assert (9, 9) not in collect_sorted_tuples(log.read())
        log.add(
            create_literal_df(spark, [(batch_id % 3, batch_id)], log.schema), batch_id
        )
    assert collect_sorted_tuples(log.read()) == [(0, 3), (1, 4), (2, 2)]
    batch_dirs = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert {name[:11] for name in batch_dirs} == {"batches-0-3", "batches-4-4"}
    assert [name[:11] for name in log.superseded()] == [
        "batches-0-0",
        "batches-0-1",
        "batches-2-2",
    ]
    with pytest.raises(RuntimeError, match="ahead"):
        log.add(create_literal_df(spark, [], log.schema), 0)


def test_races_are_discovered_only_while_latest_index_links_to_their_list(
    spark, tmp_path
):
    table = RaceDiscovery(spark, tmp_path)
    index_url = site.index_url(DAY)
    index_batch = [
        make_fetch_row(index_url, site.render_links(site.list_url("01", DAY)))
    ]
    assert take(
        table, [make_fetch_row(site.list_url("01", DAY), site.render_links(RESULT))]
    ).isEmpty()
    assert collect_sorted_tuples(take(table, index_batch), "race_id") == [
        ("202603010101",)
    ]
    assert take(
        table, [make_fetch_row(index_url, "", seconds=1)], index_batch
    ).isEmpty()


def test_duplicate_fetch_attempts_are_counted_once(spark, tmp_path):
    first_batch = [
        make_fetch_row(CARD, None, status=429),
        make_fetch_row(CARD, None, 3_600, collector_id=None),
    ]
    health_df = take(
        FetchHealth(spark, tmp_path),
        first_batch,
        [*first_batch, make_fetch_row(CARD, None, 3_599, None)],
    )
    assert collect_sorted_tuples(
        health_df, "hour_start", "attempts", "throttled", "failed"
    ) == [(timestamp_at(0), 2, 1, 1)]


def test_progress_resets_when_a_collector_starts_over(spark, tmp_path):
    races = [["01", DAY, "1"], ["01", DAY, "2"]]
    completed_batch = [save(1, "2026-03", make_checkpoint_json(races, races))]
    reset_batch = [save(1, "2026-03", make_checkpoint_json([], races), seconds=1)]
    late_and_truncated_batch = [*completed_batch, save(1, "2026-03", "{", seconds=2)]
    progress_df = take(
        MonthProgress(spark, tmp_path),
        completed_batch,
        reset_batch,
        late_and_truncated_batch,
    )
    assert collect_sorted_tuples(progress_df, "collectors", "total", "done") == [
        (1, 2, 0)
    ]


def test_late_file_never_overwrites_a_correction(spark, tmp_path):
    table = CleanArchive(spark, tmp_path)
    correction_batch = [
        make_archive_row(
            "202302010101", "1", seconds=9, rank="2.0", file_month="2023-03"
        )
    ]
    late_batch = [make_archive_row("202302010101", waku, rank="1") for waku in "127"]
    entries_df = take(table, correction_batch, late_batch, late_batch)
    assert collect_sorted_tuples(entries_df, "waku", "rank") == [("1", "2"), ("2", "1")]
    assert collect_sorted_tuples(table.quarantine.read(), "waku", "reason") == [
        ("7", "bad_waku")
    ]


def test_restart_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "race_pages.parquet"
    landing_dir.mkdir()

    def write_and_run_stream(*fetches: dict) -> list[tuple]:
        for row in fetches:
            pq.write_table(
                make_arrow_table("race_pages", [row]),
                landing_dir / f"{row['page_id']}.parquet",
            )
        pairing_df = stream_page_pairing(
            spark, str(tmp_path), tmp_path / "live", batch_bytes=1
        )
        return collect_sorted_tuples(pairing_df, "status", "wait_seconds")

    assert write_and_run_stream(make_fetch_row(CARD, "", seconds=5)) == [
        ("card_only", None)
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert write_and_run_stream() == [("card_only", None)]
    assert get_file_mtimes(tmp_path) == mtimes_before
    late_fetches = [
        make_fetch_row(CARD, "", seconds=3),
        make_fetch_row(RESULT, "", seconds=1.5),
        make_fetch_row(CARD, "", seconds=4),
    ]
    assert write_and_run_stream(*late_fetches) == [("paired", -1.5)]
    assert len(list(tmp_path.glob("live/checkpoint/commits/[0-9]"))) == 4


@pytest.mark.parametrize(
    "job", [job for job in get_jobs() if job.startswith("stream_")]
)
def test_rerun_on_a_single_file_is_idempotent(spark, tmp_path, job):
    data_dir = write_inputs(
        tmp_path,
        race_pages=make_meeting_pages("01", DAY, races=1),
        checkpoint_saves=[save(1, "2026-03", make_checkpoint_json([]))],
        entry_archive=[make_archive_row("202302010101", "1")],
    )
    first_run_rows = collect_sorted_tuples(
        get_jobs()[job](spark, data_dir, tmp_path / "live")
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_tuples(get_jobs()[job](spark, data_dir, tmp_path / "live"))
        == first_run_rows
        != []
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
