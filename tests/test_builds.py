"""Tests for monthly builds: interruption, resumption, failure handling, scheduling and the CLI."""

import re
from itertools import count
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support import site
from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.rows import (
    CSV_HEADER,
    make_checkpoint_json,
    make_csv_line,
    make_fetch_row,
    make_meeting_pages,
    make_partial_file_rows,
    save,
    make_archive_row,
    write_inputs,
)
from wakeline import cli
from wakeline.functions.urls import DEFAULT_SITE
from wakeline.inputs import Inputs
from wakeline.plans import month_build, pacing, schedule
from wakeline.plans.month_build import MonthReport, build_month
from wakeline.plans.schedule import Backlog, backfill, run_scheduled
from wakeline.plans.store import Store
from wakeline.plans.year_build import select_months
from wakeline.queries import builds

PAGES = [
    *make_meeting_pages("01", "20230105", races=5),
    *make_meeting_pages("02", "20230207", races=2),
]


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, write_inputs(tmp_path / "data", race_pages=PAGES))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_two_half_runs_complete_month_and_third_is_noop(inputs, store, tmp_path):
    def run_half_build() -> MonthReport:
        return build_month(inputs, store, 2023, 1, resume=True, half=True)

    assert run_half_build() == MonthReport(
        "2023-01", total=5, done=2, rows=12, complete=False
    )
    assert Backlog(inputs, store, "2023-01").resumes("2023-01")
    assert run_half_build() == MonthReport(
        "2023-01", total=5, done=5, rows=30, complete=True
    )
    files = set(tmp_path.glob("store/**/*"))
    assert run_half_build().complete
    assert set(tmp_path.glob("store/**/*")) == files
    assert collect_sorted_tuples(store.month_files.counts()) == [("2023-01", 5, 30)]


def patch_clock(monkeypatch, seconds: float) -> None:
    """Patch the pacing clock to advance by `seconds` on each call."""
    monkeypatch.setattr(
        pacing, "time", SimpleNamespace(monotonic=count(0, seconds).__next__)
    )


def test_build_saves_progress_when_time_budget_expires(inputs, store, monkeypatch):
    patch_clock(monkeypatch, 40)
    partial_report = build_month(inputs, store, 2023, 1, budget_minutes=1, first_step=3)
    assert partial_report == MonthReport(
        "2023-01", total=5, done=3, rows=18, complete=False
    )

    assert build_month(inputs, store, 2023, 1, resume=True, budget_minutes=0).done == 3
    assert build_month(inputs, store, 2023, 1, resume=True, budget_minutes=310).complete
    assert collect_sorted_tuples(store.ledger.read(), "run_no") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_time_budget_run_stops_mid_month_and_resume_matches_full_build(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path / "data", race_pages=make_meeting_pages("01", "20230105", races=70)
    )
    patch_clock(monkeypatch, 200 * 60)
    for expected in ((50, 70, False), (70, 70, True)):
        report_df = builds.time_budget_run(spark, data_dir, tmp_path / "store")
        assert collect_sorted_tuples(report_df, "done", "total", "complete") == [
            expected
        ]
    assert collect_sorted_tuples(store.month_files.read()) == collect_sorted_tuples(
        builds.month_build(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("seconds", "budget_minutes", "next_step"),
    [(1, None, 800), (3_600, None, 100), (60, 5, 150)],
)
def test_step_size_scales_with_throughput_and_fits_remaining_budget(
    monkeypatch, seconds, budget_minutes, next_step
):
    patch_clock(monkeypatch, seconds)
    pacer = pacing.StepPacer(budget_minutes, first_step=50)
    assert pacer.begin_step()
    pacer.end_step()
    assert pacer.step_races == next_step


def test_failed_race_stays_pending_until_valid_page_is_fetched(
    spark, store, tmp_path, failing_text
):
    failing_url, completed_url = (
        site.card_url("01", "20230105", rno) for rno in (2, 3)
    )
    pages = [
        *PAGES,
        make_fetch_row(failing_url, site.render_card(site.FAULT), seconds=1),
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "before", race_pages=pages))
    report = build_month(inputs, store, 2023, 1, first_step=2)
    assert report == MonthReport("2023-01", 5, 4, 24, complete=False)
    assert collect_sorted_tuples(store.failures(), "race_id") == [("202301050102",)]

    pages += [
        make_fetch_row(url, site.render_card("newer"), seconds=2)
        for url in (failing_url, completed_url)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "after", race_pages=pages))
    assert build_month(inputs, store, 2023, 1, resume=True).complete
    rebuilt_df = store.month_files.read().where("player_name = 'newer'")
    assert collect_sorted_tuples(rebuilt_df, "race_id") == [("202301050102",)] * 6
    assert store.failures().isEmpty()


def test_month_split_across_files_keeps_all_rows(inputs, store, monkeypatch):
    monkeypatch.setattr("wakeline.sources.csv_files.RECORDS_PER_FILE", 12)
    build_month(inputs, store, 2023, 1)
    assert len(store.month_files.folder.find("file_month=2023_01/*.csv")) == 3
    assert collect_sorted_tuples(store.month_files.counts()) == [("2023-01", 5, 30)]


def test_full_rebuild_removes_previous_output(spark, inputs, store, tmp_path):
    build_month(inputs, store, 2023, 1)
    empty_inputs = Inputs(spark, write_inputs(tmp_path / "empty"))
    assert build_month(empty_inputs, store, 2023, 1) == MonthReport(
        "2023-01", 0, 0, 0, complete=False
    )
    assert store.month_files.read().isEmpty()


def test_scheduler_advances_until_backlog_is_empty(inputs, store):
    first_run = run_scheduled(Backlog(inputs, store, "2023-02"), year=2030)
    assert (first_run.file_month, first_run.race_count, first_run.remaining_months) == (
        "2023-01",
        5,
        1,
    )
    assert [run.file_month for run in backfill(Backlog(inputs, store, "2023-02"))] == [
        "2023-02"
    ]
    backlog = Backlog(inputs, store, "2023-02")
    assert run_scheduled(backlog) is None
    assert backlog.total_races() == 7
    assert store.run_log.read().count() == 4
    notices = collect_sorted_tuples(store.notices.read())
    assert [notice[:-1] for notice in notices] == [
        (1, "start", "2023年1月", 2, None, None, None),
        (2, "start", "2023年2月", 1, None, None, None),
        (3, "all_done", None, 0, 2, 3_000, 7),
        (4, "all_done", None, 0, 2, 576, 7),
    ]
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d JST", notice[-1]) for notice in notices
    )


def test_month_built_before_month_end_reopens_and_keeps_restored_rows(
    spark, store, tmp_path
):
    races = [["01", "20230105", "1"], ["09", "20230101", "1"]]
    lines = (make_csv_line("202301010901", waku) for waku in "123456")
    history = {
        "checkpoint_saves": [
            save(900, "2023-01", make_checkpoint_json(races[1:], races))
        ],
        "partial_lines": make_partial_file_rows("2023-01", CSV_HEADER, *lines),
        "entry_archive": [make_archive_row("202302010101", "1")],
    }
    pages = make_meeting_pages("01", "20230105", races=1)
    inputs = Inputs(
        spark, write_inputs(tmp_path / "early", race_pages=pages, **history)
    )
    assert run_scheduled(Backlog(inputs, store, "2023-01")).row_count == 12
    assert not Backlog(inputs, store, "2023-01").open_months

    pages += make_meeting_pages("03", "20230131", races=1)
    inputs = Inputs(spark, write_inputs(tmp_path / "late", race_pages=pages, **history))
    resumed_run = run_scheduled(Backlog(inputs, store, "2023-02"))
    assert (resumed_run.resumed, resumed_run.status, resumed_run.row_count) == (
        True,
        "done",
        18,
    )
    expected = [("202301010901",), ("202301050101",), ("202301310301",)]
    assert (
        collect_sorted_tuples(store.month_files.read().select("race_id").distinct())
        == expected
    )
    assert not Backlog(inputs, store, "2023-02").open_months


def test_top_up_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, store, tmp_path, monkeypatch
):
    unfetched_race = ["01", "20230105", "5"]
    unlisted_race = ["01", "20230105", "4"]
    listed_races = [["01", "20230105", "1"], ["01", "20230105", "2"], unfetched_race]
    checkpoint_rows = [
        save(900, "2023-01", make_checkpoint_json([unlisted_race], listed_races))
    ]
    initial_pages = [page for page in PAGES if "rno=5" not in page["url"]]
    builds.month_resume(
        spark,
        write_inputs(
            tmp_path / "a", race_pages=initial_pages, checkpoint_saves=checkpoint_rows
        ),
        tmp_path / "store",
    )
    initial_rows = collect_sorted_tuples(store.month_files.read())
    february_mtimes = get_file_mtimes(tmp_path, "store/months/*_02/*")
    revised_page = make_fetch_row(
        site.result_url("01", "20230105", 2), site.render_result("654321"), seconds=1
    )
    data_dir = write_inputs(tmp_path / "b", race_pages=[*PAGES, revised_page])

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "mark_done", raise_interrupted)
        builds.month_top_up(spark, data_dir, tmp_path / "store")
    assert collect_sorted_tuples(store.month_files.read()) == initial_rows

    result_df = builds.month_top_up(spark, data_dir, tmp_path / "store").where(
        "jcd = '01' AND waku = '1'"
    )
    actions = ["kept", "updated", "added", "added", "added"]
    assert collect_sorted_tuples(result_df, "race_no", "action", "rank") == list(
        zip(range(1, 6), actions, "16111")
    )
    state = store.progress(["2023-01"])["2023-01"]
    assert (state.total, state.done, state.rows) == (5, 5, 30)
    assert get_file_mtimes(tmp_path, "store/months/*_02/*") == february_mtimes

    mtimes = get_file_mtimes(tmp_path, "store/*/file_month=*/**/*")
    assert set(
        collect_sorted_tuples(
            builds.month_top_up(spark, data_dir, tmp_path / "store"), "action"
        )
    ) == {("kept",)}
    assert get_file_mtimes(tmp_path, "store/*/file_month=*/**/*") == mtimes


@pytest.fixture
def three_of_five_built(spark, tmp_path):
    initial_dir = write_inputs(
        tmp_path / "early", race_pages=make_meeting_pages("01", "20230105", races=3)
    )
    builds.month_build(spark, initial_dir, tmp_path / "store")


def test_top_up_scans_pages_once_each_for_completed_and_new_races(
    spark, tmp_path, monkeypatch, three_of_five_built
):
    monkeypatch.setattr(pacing, "FIRST_STEP_RACES", 1)
    read_races_spy = Mock(wraps=month_build.read_races)
    monkeypatch.setattr(month_build, "read_races", read_races_spy)
    data_dir = write_inputs(
        tmp_path / "data", race_pages=make_meeting_pages("01", "20230105", races=5)
    )
    result_df = builds.month_top_up(spark, data_dir, tmp_path / "store").where(
        "waku = '1'"
    )
    assert (
        collect_sorted_tuples(result_df, "action") == [("added",)] * 2 + [("kept",)] * 3
    )
    assert read_races_spy.call_count == 2


def test_top_up_handles_duplicate_null_and_unparseable_pages(
    spark, store, tmp_path, three_of_five_built, failing_text
):
    # Injected faults: race 6 has null HTML, and the result pages of races 2 and 5 fail to parse.
    pages = make_meeting_pages("01", "20230105", races=6)
    pages = [
        page | {"html": None} if "rno=6" in page["url"] else page for page in pages
    ]
    unparseable_html = site.table(site.render_row("1", "3", "", site.FAULT))
    pages += [
        make_fetch_row(site.result_url("01", "20230105", rno), unparseable_html, 1)
        for rno in (2, 5)
    ]
    data_dir = write_inputs(tmp_path / "data", race_pages=pages * 2)
    result_df = builds.month_top_up(spark, data_dir, tmp_path / "store").where(
        "waku = '1'"
    )
    actions = ["kept", "kept", "kept", "added"]
    assert collect_sorted_tuples(result_df, "race_no", "action", "rank") == list(
        zip(range(1, 5), actions, "1111")
    )
    assert collect_sorted_tuples(store.failures(), "race_id") == [("202301050105",)]
    state = store.progress(["2023-01"])["2023-01"]
    assert (state.total, state.done, state.rows) == (6, 5, 24)


@pytest.mark.parametrize(
    "minutes, races", [(None, 4_000), (60, 4_000), (15, 2_000), (5, 50)]
)
def test_step_size_after_top_up_does_not_grow_and_fits_remaining_budget(
    monkeypatch, minutes, races
):
    monkeypatch.setattr(
        pacing, "time", SimpleNamespace(monotonic=iter([0, 0, 600]).__next__)
    )
    pacer = pacing.StepPacer(minutes)
    pacer.begin_step()
    pacer.follow(4_000)
    assert pacer.step_races == races


def test_interrupted_run_logs_end_record_and_keeps_completed_steps(
    inputs, store, monkeypatch
):
    def raise_keyboard_interrupt(_pacer):
        raise KeyboardInterrupt

    monkeypatch.setattr(pacing.StepPacer, "end_step", raise_keyboard_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_scheduled(Backlog(inputs, store, "2023-01", first_step=2))
    log = collect_sorted_tuples(store.run_log.read(), "step", "status", "error")
    assert log == [("end", "error", "KeyboardInterrupt"), ("start", "running", "")]
    assert collect_sorted_tuples(store.notices.read(), "kind") == [("start",)]
    assert store.progress(["2023-01"])["2023-01"].done == 2


def test_incomplete_range_does_not_report_stale_year_file(spark, inputs, tmp_path):
    complete_df = builds.year_build(spark, inputs.folder, tmp_path / "store")
    assert collect_sorted_tuples(complete_df, "year_rows") == [(42,)] * 2
    data_dir = write_inputs(
        tmp_path / "later",
        race_pages=[*PAGES, make_fetch_row(site.index_url("20230301"), "")],
    )
    incomplete_df = builds.year_build(spark, data_dir, tmp_path / "store")
    assert collect_sorted_tuples(incomplete_df, "status", "year_rows") == [
        ("complete", None)
    ] * 2 + [("incomplete", None)]


def test_failed_run_logs_truncated_error_message(inputs, store, monkeypatch):
    def raise_os_error(*_args, **_kwargs):
        raise OSError("x" * 600)

    monkeypatch.setattr(schedule, "build_months", raise_os_error)
    with pytest.raises(OSError):
        run_scheduled(Backlog(inputs, store, "2023-02"))
    log = collect_sorted_tuples(store.run_log.read(), "step", "status", "error")
    assert log == [("end", "error", "x" * 500), ("start", "running", "")]


@pytest.mark.parametrize(
    "choice",
    [{}, {"start_month": 1}, {"start_month": 3, "end_month": 2}, {"month": 13}],
)
def test_select_months_rejects_invalid_selection(choice):
    with pytest.raises(ValueError):
        select_months(2023, **choice)


def test_cli_exit_code_reflects_build_completeness(inputs, store, tmp_path, capsys):
    build_args = [
        "build",
        "--data",
        inputs.folder,
        "--store",
        f"{tmp_path}/store",
        "--year",
        "2023",
    ]
    assert cli.main([*build_args, "--start-month", "1", "--end-month", "4"]) == 2
    assert capsys.readouterr().out.split()[1::2] == ["complete"] * 2 + [
        "incomplete",
        "skipped",
    ]
    assert store.year_files.read().isEmpty()

    assert (
        cli.main([*build_args, "--start-month", "1", "--end-month", "2", "--resume"])
        == 0
    )
    assert collect_sorted_tuples(store.year_files.counts()) == [("2023", 7, 42)]
    with pytest.raises(SystemExit, match="1"):
        cli.main(["build"])


def test_cli_writes_job_output(spark, inputs, tmp_path):
    output_path = f"{tmp_path}/races"
    assert (
        cli.main(
            ["run", "meeting_races", "--data", inputs.folder, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 7


def test_cli_forwards_site_and_job_parameters(spark, tmp_path):
    mirror = "https://mirror.example"
    mirror_pages = [
        page | {"url": page["url"].replace(DEFAULT_SITE, mirror)} for page in PAGES
    ]
    run_args = [
        "run",
        "day_scan_plan",
        "--data",
        write_inputs(tmp_path, race_pages=mirror_pages),
        "--site",
        mirror,
    ]
    assert (
        cli.main(
            [*run_args, "--current-month", "2023-01", "--output", f"{tmp_path}/plan"]
        )
        == 0
    )
    status_counts_df = spark.read.parquet(f"{tmp_path}/plan").groupBy("status").count()
    assert collect_sorted_tuples(status_counts_df) == [
        ("landed", 1),
        ("never_fetched", 30),
    ]
    with pytest.raises(SystemExit, match="1"):
        cli.main([*run_args, "--budget-minutes", "5"])
