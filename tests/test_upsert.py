"""Tests for upserting races into the stored entry table. All rows are synthetic."""

from hashlib import sha256

import pytest

from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.rows import (
    make_df,
    make_meeting_pages,
    make_archive_row,
    write_inputs,
)
from tests.support.work import counting_work
from wakeline.functions import keys
from wakeline.operators import sieve
from wakeline.plans import upsert
from wakeline.queries import archive
from wakeline.schemas import ENTRY_COLUMNS
from wakeline.sources import tables


def race(number: int) -> str:
    return f"2023020101{number:02}"


def entries(spark, *rows: dict):
    return make_df(spark, "entry_archive", list(rows)).select(ENTRY_COLUMNS)


def create_table(spark, base_dir, *rows: dict):
    table = upsert.entry_table(spark, f"{base_dir}/entries")
    table.create(entries(spark, *rows).withColumns(keys.year_month_partitions()))
    return table


def test_unchanged_rows_are_not_shuffled(spark, tmp_path, monkeypatch):
    names = [sha256(str(number).encode()).hexdigest() for number in range(5_000)]
    rows = (
        make_archive_row(race(number), "1", player_name=name)
        for number, name in enumerate(names)
    )
    table = create_table(spark, tmp_path, *rows)
    name_bytes = sum(map(len, names))
    with counting_work(spark) as upsert_metrics:
        actions_df = upsert.upsert_races(
            table, entries(spark, make_archive_row(race(1), "2"))
        )
    assert 0 < upsert_metrics.bytes_shuffled < name_bytes / 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    monkeypatch.setattr(upsert, "FEW_RACES", 0)
    with counting_work(spark) as read_metrics:
        rows = upsert.with_actions(table.read(), actions_df.hint("shuffle_merge"))
        actual = collect_sorted_tuples(rows, "action", "player_name")
    assert 0 < read_metrics.bytes_shuffled < name_bytes / 3
    assert actual == [
        *sorted(("kept", name) for name in {*names} - {names[1]}),
        ("replaced", None),
    ]


def test_null_keys_and_duplicates_are_preserved_by_regular_and_empty_upserts(
    spark, tmp_path
):
    existing_rows = [
        make_archive_row(None, "1"),
        make_archive_row(race(1), None),
        make_archive_row(race(2), "1"),
    ] * 2
    table = create_table(
        spark, tmp_path, *existing_rows, make_archive_row("202303010101", "1")
    )
    march_mtimes = get_file_mtimes(tmp_path, "entries/*/month=3/*")
    updates_df = entries(
        spark,
        make_archive_row(None, "2"),
        *[make_archive_row(race(2), "2")] * 2,
        make_archive_row(race(3), None),
    )
    *actions, (_, null_key_action) = collect_sorted_tuples(
        upsert.upsert_races(table, updates_df)
    )
    assert actions == [(race(2), "replaced"), (race(3), "inserted")]
    assert null_key_action == "inserted"
    assert upsert.upsert_races(table, entries(spark)).isEmpty()
    assert collect_sorted_tuples(table.read(), "race_id", "waku") == [
        *[(None, "1"), (None, "1"), (None, "2")],
        *[
            (race(1), None),
            (race(1), None),
            (race(2), "2"),
            (race(2), "2"),
            (race(3), None),
        ],
        ("202303010101", "1"),
    ]
    assert get_file_mtimes(tmp_path, "entries/*/month=3/*") == march_mtimes


def test_false_positives_from_saturated_bloom_filter_are_kept_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    monkeypatch.setattr(upsert, "FEW_RACES", 0)
    existing_rows = [make_archive_row(race(number), "1") for number in range(3, 90)]
    data_dir = write_inputs(
        tmp_path,
        race_pages=make_meeting_pages("01", "20230201", 25),
        entry_archive=existing_rows,
    )
    merged_df = archive.archive_upsert(spark, data_dir, tmp_path / "out").where(
        "waku = '1'"
    )
    expected_actions = ["inserted"] * 2 + ["replaced"] * 23 + ["kept"] * 64
    assert collect_sorted_tuples(merged_df, "race_id", "action") == list(
        zip(map(race, range(1, 90)), expected_actions)
    )


@pytest.mark.parametrize("spare_files, files", [(1, 2), (0, 1)])
def test_month_partition_with_too_many_files_is_compacted(
    spark, tmp_path, monkeypatch, spare_files, files
):
    monkeypatch.setattr(tables, "MAX_SPARE_FILES", spare_files)
    table = create_table(
        spark, tmp_path, make_archive_row(race(1), "1"), make_archive_row(race(2), "1")
    )
    upsert.upsert_races(table, entries(spark, make_archive_row(race(2), "2")))
    assert collect_sorted_tuples(table.read(), "race_id", "waku") == [
        (race(1), "1"),
        (race(2), "2"),
    ]
    assert len(get_file_mtimes(tmp_path, "entries/*/*/*.parquet")) == files
