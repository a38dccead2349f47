"""Tests for tables, CSV files, scratch directories and job outputs."""

import csv
import json
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.odd_rows import EDGE_CASE_TEXTS
from tests.support.rows import (
    CSV_HEADER,
    make_checkpoint_json,
    make_csv_line,
    make_partial_file_rows,
    make_response_row,
    run,
    save,
    make_archive_row,
    write_inputs,
)
from wakeline.inputs import Inputs
from wakeline.operators.ordering import make_replace_rule
from wakeline.queries import (
    archive,
    checkpoints,
    monitoring,
    pages,
    statistics,
    worklists,
)
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.scratch import (
    materialize,
    removing_working_tables,
    get_shared_folder,
)
from wakeline.sources.tables import Table, create_literal_df

SCHEMA = "key int, value string, part int"


def count_by_reason(spark, path) -> Counter:
    return Counter(
        reason
        for (reason,) in collect_sorted_tuples(spark.read.parquet(str(path)), "reason")
    )


def test_merge_can_be_retried_after_interrupted_partition_swap(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA, ["part"])
    table.create(
        create_literal_df(
            spark, [(1, "old", 1), (2, "kept", 1), (3, "apart", 2)], SCHEMA
        )
    )
    untouched_files = set((tmp_path / "table/part=2").iterdir())
    changes_df = create_literal_df(spark, [(1, "new", 1), (4, "added", 3)], SCHEMA)

    def fail_during_swap(_existing_df, _changes_df):
        shutil.rmtree(tmp_path / "table/part=1")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.merge(changes_df, table.partitions_of(changes_df), fail_during_swap)
    for _ in range(2):
        table.merge(
            changes_df, table.partitions_of(changes_df), make_replace_rule("key")
        )
    table.recover()
    assert collect_sorted_tuples(table.read(), "value") == [
        ("added",),
        ("apart",),
        ("kept",),
        ("new",),
    ]
    assert set((tmp_path / "table/part=2").iterdir()) == untouched_files


def test_monthly_csvs_round_trip_edge_case_text_and_are_overwritten_independently(
    spark, tmp_path
):
    rows = [
        make_archive_row(
            f"2023020101{race_no:02}",
            "1",
            jcd="01",
            st=".15",
            player_name=text,
            kimari_te=text,
        )
        for race_no, text in enumerate(EDGE_CASE_TEXTS)
    ]
    march_row = make_archive_row("202303010101", "1", file_month="2023-03")
    inputs = Inputs(
        spark, write_inputs(tmp_path, entry_archive=[march_row, *reversed(rows)])
    )
    files = CsvFiles(spark, tmp_path / "months", "file_month")
    files.write(inputs.clean_entries)
    files.write_empty(["2023-03"])

    (february_csv,), (empty_csv,) = (
        tmp_path.glob(f"months/file_month=2023_0{m}/*.csv") for m in (2, 3)
    )
    assert empty_csv.read_bytes() == f"{CSV_HEADER}\n".encode("utf-8-sig")
    assert february_csv.read_bytes().startswith(empty_csv.read_bytes())
    columns = ("race_id", "jcd", "st", "player_name", "kimari_te")
    expected = [tuple(row[column] for column in columns) for row in rows]
    with february_csv.open(encoding="utf-8-sig", newline="") as csv_file:
        assert [
            tuple(row[c] for c in columns) for row in csv.DictReader(csv_file)
        ] == expected
    assert collect_sorted_tuples(files.read(), *columns) == expected
    assert files.periods_with_rows() == {"2023-02"}


def test_invalid_input_is_quarantined_with_a_reason(spark, tmp_path):
    # Every table contains intentionally malformed rows.
    lines = [
        make_csv_line("202302010101", "1"),
        make_csv_line("202302010101", "7"),
        '"open',
        "a,b",
        None,
    ]
    data_dir = write_inputs(
        tmp_path,
        entry_archive=[
            make_archive_row("202302300101", "1"),
            make_archive_row("202302010101", None),
        ]
        * 2,
        partial_lines=make_partial_file_rows("2023-02", CSV_HEADER, *lines)
        + make_partial_file_rows("2023-02", "old", "1"),
        checkpoint_saves=[
            save(1, "2023-02", "{}"),
            save(1, "2023-02", '{"cut', seconds=1),
        ],
        raw_responses=[
            make_response_row("a", b"ok"),
            make_response_row("b", b"\xff\x81"),
        ],
    )
    assert archive.archive_repair(spark, data_dir, tmp_path / "rows").isEmpty()
    assert count_by_reason(spark, tmp_path / "rows/quarantine") == {
        "bad_race_id": 1,
        "bad_waku": 1,
    }

    assert (
        checkpoints.partial_csv_restore(spark, data_dir, tmp_path / "lines").count()
        == 1
    )
    assert count_by_reason(spark, tmp_path / "lines/quarantine") == Counter(
        bad_header=2, bad_waku=1, bad_quoting=1, field_count=1, blank_line=1
    )

    checkpoints.checkpoint_load(spark, data_dir, tmp_path / "saves")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/saves/unreadable"), "body"
    ) == [('{"cut',)]

    pages.decode_responses(spark, data_dir, tmp_path / "bytes")
    undecodable_df = spark.read.parquet(
        f"{tmp_path}/bytes/responses/outcome=undecodable"
    )
    assert collect_sorted_tuples(undecodable_df, "url", "body") == [("b", b"\xff\x81")]


def test_checkpoint_advance_preserves_other_checkpoints_and_json_format(
    spark, tmp_path
):
    all_races = [["01", "20230201", str(rno)] for rno in range(1, 61)]
    for folder, collector_ids, done_items in (
        ("both", (1, 2), []),
        ("second", (2,), all_races[:5]),
    ):
        saves = [
            save(collector_id, "2023-02", make_checkpoint_json(done_items, all_races))
            for collector_id in collector_ids
        ]
        data_dir = write_inputs(tmp_path / folder, checkpoint_saves=saves)
        checkpoints.checkpoint_advance(spark, data_dir, tmp_path / "out")
    bodies = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/checkpoints"), "collector_id", "body"
    )
    for (_, body), n_done in zip(bodies, (50, 55), strict=True):
        checkpoint = json.loads(body)
        assert checkpoint.pop("saved_at")
        assert checkpoint == {
            "year": 2023,
            "month": 2,
            "done_items": all_races[:n_done],
            "all_races": all_races,
        }


def test_handover_writes_consistent_files_without_affecting_other_collectors(
    spark, tmp_path
):
    races = [["01", "20230201", rno] for rno in ("2", "01", "3")]
    csv_lines = [
        make_csv_line(f"20230201010{rno}", waku)
        for rno, n in ((1, 6), (2, 5))
        for waku in "123456"[:n]
    ]
    data_dir = write_inputs(
        tmp_path,
        checkpoint_saves=[
            save(900, "2023-02", make_checkpoint_json(races[:2], races)),
            save(7, "2023-02", make_checkpoint_json(races)),
        ],
        partial_lines=make_partial_file_rows("2023-02", CSV_HEADER, *csv_lines),
    )
    checkpoints.collector_handover(spark, data_dir, tmp_path / "out")

    def read_handover_file(kind: str, collector_id: int) -> str:
        (path,) = tmp_path.glob(
            f"out/{kind}/collector_id={collector_id}/file_month=2023-02/part-*"
        )
        return path.read_text(encoding="utf-8")

    checkpoint_900, checkpoint_7 = (
        json.loads(read_handover_file("checkpoints", collector_id))
        for collector_id in (900, 7)
    )
    assert (
        checkpoint_900["done_items"]
        == checkpoint_900["all_races"][1:2]
        == [["01", "20230201", "1"]]
    )
    assert (
        list(checkpoint_7) == ["year", "month", "done_items", "saved_at"]
        and not checkpoint_7["done_items"]
    )
    assert read_handover_file("partial", 900).splitlines() == [
        f"\N{BYTE ORDER MARK}{CSV_HEADER}",
        *csv_lines[:6],
    ]
    assert read_handover_file("partial", 7).splitlines() == [
        f"\N{BYTE ORDER MARK}{CSV_HEADER}"
    ]

    mtimes_before = get_file_mtimes(tmp_path, "out/*/collector_id=900/**/*")
    rerun_df = checkpoints.collector_handover(
        spark, data_dir, tmp_path / "out", collector_id=7
    )
    assert (
        collect_sorted_tuples(rerun_df, "collector_id", "reopened") == [(7, True)] * 3
    )
    assert get_file_mtimes(tmp_path, "out/*/collector_id=900/**/*") == mtimes_before


def test_logging_the_same_runs_again_adds_only_new_records(spark, tmp_path):
    active_run = run("2023-02", 0, None, None)
    ended_run = run("2023-02", 0, 60, 1, run_id=active_run["run_id"])
    for version, runs in enumerate([[active_run], [ended_run], [ended_run]]):
        data_dir = write_inputs(tmp_path / str(version), collector_runs=runs)
        log_df = monitoring.run_log_records(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(log_df, "step", "status") == [
        ("end", "error"),
        ("start", "running"),
    ]


def test_history_tables_are_optional_only_for_build_and_planning_jobs(spark, tmp_path):
    with pytest.raises(AnalysisException, match="entry_archive"):
        statistics.racer_statistics(spark, str(tmp_path))
    assert (
        worklists.next_month_plan(spark, str(tmp_path)).first().next_month == "2023-01"
    )
    inputs = Inputs(spark, str(tmp_path)).with_optional_history()
    assert inputs.archive.isEmpty() and inputs.saves.isEmpty()
    assert inputs.venues.count() == 24


def test_shared_folder_requires_checkpoint_dir_on_a_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_cleanup_removes_only_working_tables_created_in_its_context(spark):
    materialize(spark.range(1), "scoped-before")
    with removing_working_tables():
        assert materialize(spark.range(3), "scoped-inside").count() == 3
    (remaining_dir,) = Path(get_shared_folder(spark)).glob("wakeline/scoped-*")
    assert remaining_dir.name.startswith("scoped-before")
