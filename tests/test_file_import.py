"""Tests for incremental imports of collector files. All are synthetic, some deliberately corrupt."""

from pathlib import Path

import pytest

from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.rows import CSV_HEADER, make_checkpoint_json, make_csv_line
from tests.support.work import counting_work
from wakeline import cli
from wakeline.inputs import Inputs
from wakeline.operators import sieve
from wakeline.plans import file_import
from wakeline.plans.file_import import ImportReport, ImportStore
from wakeline.queries import checkpoints
from wakeline.sources.scratch import materialize

RACES = [["01", "20230201", "1"], ["01", "20230201", "2"]]
JANUARY_RECORD = make_csv_line(
    "202301010101", "1", jcd="01", race_no="1", player_name='" a,""b""\nc"'
)


def make_csv_bytes(*records: str) -> bytes:
    return "".join(f"{line}\n" for line in (CSV_HEADER, *records)).encode("utf-8-sig")


INITIAL_FILES = {
    "2023_01_races.csv": make_csv_bytes(JANUARY_RECORD),
    "2023_03_races.csv": "\n".encode("utf-8-sig"),
    "2023_all_races.csv": make_csv_bytes(JANUARY_RECORD),
    "checkpoints/2023_02_checkpoint.json": make_checkpoint_json(
        RACES[:1], RACES
    ).encode(),
    "checkpoints/2023_02_partial.csv": make_csv_bytes(
        make_csv_line("202302010101", "1", st="0.1")
    ),
}


def write_landing_files(landing_dir: Path, files: dict[str, bytes]) -> str:
    (landing_dir / "one/checkpoints").mkdir(parents=True)
    for name, content in files.items():
        (landing_dir / "one" / name).write_bytes(content)
    return str(landing_dir)


def make_april_file(*lanes_and_ranks: str) -> dict[str, bytes]:
    records = (
        make_csv_line("202304010101", lane, rank=rank) for lane, rank in lanes_and_ranks
    )
    return {"2023_04_races.csv": make_csv_bytes(*records)}


def test_import_creates_input_tables_and_supports_reimport(spark, tmp_path):
    data_dir = f"{tmp_path}/data"

    def run_import(subdir: str, files: dict[str, bytes]) -> None:
        assert (
            cli.main(
                [
                    "import",
                    "--files",
                    write_landing_files(tmp_path / subdir, files),
                    "--data",
                    data_dir,
                ]
            )
            == 0
        )

    run_import("day 1", INITIAL_FILES)
    entries = collect_sorted_tuples(
        Inputs(spark, data_dir).archive, "file_month", "jcd", "race_no", "player_name"
    )
    assert entries == [("2023-01", "01", 1, ' a,"b"\nc')]
    assert collect_sorted_tuples(
        checkpoints.pending_races(spark, data_dir), "race_id"
    ) == [("202302010102",)]
    assert collect_sorted_tuples(
        checkpoints.partial_csv_restore(spark, data_dir), "line_no", "st"
    ) == [(2, ".10")]

    mtimes = get_file_mtimes(tmp_path, "data/*.parquet/*/*")
    run_import("later/day 2", INITIAL_FILES)
    assert get_file_mtimes(tmp_path, "data/*.parquet/*/*") == mtimes

    updated_files = {
        "checkpoints/2023_02_checkpoint.json": make_checkpoint_json(
            RACES, RACES
        ).encode(),
        "checkpoints/2023_02_partial.csv": make_csv_bytes(
            "", make_csv_line("202302010102", "1", st="0.2")
        ),
    }
    run_import("day 3", updated_files)
    assert checkpoints.pending_races(spark, data_dir).isEmpty()
    assert collect_sorted_tuples(
        checkpoints.partial_csv_restore(spark, data_dir), "line_no", "st"
    ) == [(3, ".20")]


def test_row_ids_are_stable_across_updates_and_interrupted_import(
    spark, tmp_path, monkeypatch
):
    store = ImportStore(spark, f"{tmp_path}/data")
    unchanged_files = {"2023_01_races.csv": make_csv_bytes(JANUARY_RECORD)}
    store.take_in(
        write_landing_files(
            tmp_path / "a", unchanged_files | make_april_file("11", "22", "33")
        )
    )
    ids_before = set(
        collect_sorted_tuples(store.entries.read(), "race_id", "waku", "row_id")
    )
    january_mtimes = get_file_mtimes(
        tmp_path, "data/entry_archive.parquet/file_month=2023-01/*"
    )

    def raise_interrupted(*_args):
        raise InterruptedError

    updated_dir = write_landing_files(
        tmp_path / "b", unchanged_files | make_april_file("11", "29", "25", "44")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.entries, "replace_partitions", raise_interrupted)
        store.take_in(updated_dir)
    assert store.take_in(updated_dir) == ImportReport(2, ["2023-04"], set_aside=0)

    april_df = store.entries.read().where("file_month = '2023-04'")
    expected = [("1", "1", 1, 1), ("2", "5", 1, 2), ("4", "4", 2, 2)]
    assert (
        collect_sorted_tuples(april_df, "waku", "rank", "first_import", "last_import")
        == expected
    )
    ids_after = set(
        collect_sorted_tuples(store.entries.read(), "race_id", "waku", "row_id")
    )
    assert ids_after - ids_before == {("202304010101", "4", 5)}
    assert (
        get_file_mtimes(tmp_path, "data/entry_archive.parquet/file_month=2023-01/*")
        == january_mtimes
    )


def test_malformed_input_is_quarantined_without_deleting_existing_rows(spark, tmp_path):
    store = ImportStore(spark, f"{tmp_path}/data")
    store.take_in(
        write_landing_files(
            tmp_path / "a",
            {"2023_01_races.csv": make_csv_bytes(JANUARY_RECORD)}
            | make_april_file("11"),
        )
    )
    malformed_files = {
        "2023_01_races.csv": make_csv_bytes(),
        "2023_04_races.csv": b"old,layout\n1,2\n",
        "2023_05_races.csv": make_csv_bytes(
            "cut,off",
            make_csv_line("202305010101", "7"),
            make_csv_line("202305010101", "1"),
        ),
    }
    assert store.take_in(
        write_landing_files(tmp_path / "b", malformed_files)
    ).changed_months == ["2023-01", "2023-05"]
    assert collect_sorted_tuples(store.entries.read(), "file_month") == [
        ("2023-04",),
        ("2023-05",),
    ]
    assert collect_sorted_tuples(store.quarantine.read(), "file", "reason") == [
        ("one/2023_04_races.csv", "bad_header"),
        ("one/2023_05_races.csv", "bad_waku"),
        ("one/2023_05_races.csv", "field_count"),
    ]


def make_may_file(*races_and_ranks: tuple[int, str]) -> dict[str, bytes]:
    records = (
        make_csv_line(f"2023050101{race:02}", "1", rank=rank)
        for race, rank in races_and_ranks
    )
    return {"2023_05_races.csv": make_csv_bytes(*records)}


def test_row_level_merge_processes_only_changed_races(spark, tmp_path, monkeypatch):
    store = ImportStore(spark, f"{tmp_path}/data")
    merged_row_counts = []
    unchanged_races = [(race, "1") for race in range(1, 50)]

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        if purpose == "imported-rows":
            merged_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(file_import, "materialize", materialize_and_count)
    store.take_in(
        write_landing_files(tmp_path / "a", make_may_file(*unchanged_races, (50, "1")))
    )
    corrected_dir = write_landing_files(
        tmp_path / "b", make_may_file(*unchanged_races, (50, "2"))
    )
    assert [store.take_in(corrected_dir).changed_months for _ in range(2)] == [
        ["2023-05"],
        [],
    ]
    assert merged_row_counts == [50, 1]
    assert collect_sorted_tuples(store.entries.read(), "rank", "last_import") == [
        ("1", 1)
    ] * 49 + [("2", 2)]


def test_bloom_filter_false_positives_do_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    store = ImportStore(spark, f"{tmp_path}/data")
    store.take_in(
        write_landing_files(
            tmp_path / "a", make_may_file(*((race, "1") for race in range(1, 80)))
        )
    )
    ranks = {race: "2" if race % 10 == 0 else "1" for race in range(5, 95)}
    store.take_in(
        write_landing_files(
            tmp_path / "b", make_may_file((7, "3"), (7, "3"), *ranks.items())
        )
    )

    entries_df = store.entries.read()
    assert collect_sorted_tuples(
        entries_df, "race_id", "rank", "first_import", "last_import"
    ) == [
        (
            f"2023050101{race:02}",
            rank,
            1 + (race >= 80),
            1 + (race >= 80 or rank == "2"),
        )
        for race, rank in ranks.items()
    ]
    assert len(set(collect_sorted_tuples(entries_df, "row_id"))) == len(ranks)


def test_valid_unchanged_month_is_not_rescanned_when_other_months_change(
    spark, tmp_path
):
    num_rows = 3_000
    january_csv = make_csv_bytes(
        *(make_csv_line(f"2023010101{race:04}", "1") for race in range(num_rows))
    )
    store = ImportStore(spark, f"{tmp_path}/data")
    unchanged_files = {"2023_01_races.csv": january_csv}
    store.take_in(
        write_landing_files(tmp_path / "a", unchanged_files | make_april_file("11"))
    )
    changed_files = make_april_file("12", "13") | {
        "2023_05_races.csv": make_csv_bytes("cut,off")
    }
    with counting_work(spark) as metrics:
        report = store.take_in(
            write_landing_files(tmp_path / "b", unchanged_files | changed_files)
        )
    assert report == ImportReport(2, ["2023-04"], set_aside=1)
    # Source scans: parsing, header validation and digest. Target scans: digest and max row ID.
    assert num_rows <= metrics.rows_read < 6 * num_rows


def test_import_quarantines_invalid_input_and_deduplicates_valid_records(
    spark, tmp_path
):
    store = ImportStore(spark, f"{tmp_path}/data")
    store.take_in(write_landing_files(tmp_path / "a", make_april_file("11")))
    first_record, second_record = (make_csv_line("202305010101", lane) for lane in "12")
    missing_race_id = make_csv_line("", "1")
    missing_lane = make_csv_line("202305010101", "")
    malformed_files = {
        "2023_05_races.csv": make_csv_bytes(
            first_record,
            CSV_HEADER,
            missing_race_id,
            missing_race_id,
            missing_lane,
            first_record,
        ),
        "2023_05_late_header.csv": f"{second_record}\n{CSV_HEADER}\ncut,off\n{second_record}\n".encode(),
        "2023_06_races.csv": b"\n",
    }
    report = store.take_in(
        write_landing_files(
            tmp_path / "b", make_april_file("11", "11") | malformed_files
        )
    )
    assert report == ImportReport(2, ["2023-05"], set_aside=6)
    rows = collect_sorted_tuples(
        store.entries.read(), "file_month", "waku", "race_no", "row_id", "last_import"
    )
    assert rows == [("2023-04", "1", None, 1, 1), ("2023-05", "1", None, 2, 2)]
    assert collect_sorted_tuples(
        store.quarantine.read(), "file_month", "reason", "record"
    ) == [
        ("2023-05", "bad_header", second_record),
        ("2023-05", "bad_race_id", missing_race_id),
        ("2023-05", "bad_race_id", missing_race_id),
        ("2023-05", "bad_race_id", CSV_HEADER),
        ("2023-05", "bad_waku", missing_lane),
        ("2023-06", "empty_file", None),
    ]
