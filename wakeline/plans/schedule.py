"""Scheduled jobs: build the next open month, a specified month, or backfill all open months."""

import secrets
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from wakeline.inputs import Inputs
from wakeline.operators import run_log
from wakeline.operators.calendar import (
    FIRST_MONTH,
    build_month_calendar,
    month_storage_status,
    month_name,
    get_current_month,
)
from wakeline.operators.summaries import month_summary
from wakeline.plans.month_build import MonthRun, build_months
from wakeline.plans.notices import NoticeWriter
from wakeline.plans.store import Store
from wakeline.sources.tables import create_literal_df

_STEP_SCHEMA = (
    "run_id bigint, file_month string, resumed boolean, remaining_months int, status string, "
    "race_count bigint, row_count bigint, error_text string, "
    "step string, started_at timestamp, run_at timestamp, repo_url string"
)


@dataclass(frozen=True)
class RunState:
    """A month's run state as recorded in the run log. Counts come from the written month file."""

    run_id: int
    file_month: str
    resumed: bool
    remaining_months: int
    status: str = run_log.RUNNING
    race_count: int = 0
    row_count: int = 0
    error_text: str | None = None


class Backlog:
    """Tracks the months from `first_month` to `current_month` that still need to be built.

    A month is closed if it is in the archive, or if its month file has rows and none of its races
    are pending. A month without rows therefore stays open. A month listed before it ended is
    missing its later days, so it reopens after month end for an incremental refresh that preserves
    existing data. All runs share the time budget.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        current_month: str | None = None,
        repo_url: str | None = None,
        budget_minutes: float | None = None,
        first_month: str = FIRST_MONTH,
        first_step: int | None = None,
    ):
        self.inputs = inputs.with_optional_history()
        self.store = store
        self.repo_url = repo_url
        self.current_month = current_month or get_current_month()
        self.notices = NoticeWriter(store.notices)
        self._budget_minutes = budget_minutes
        self._opened = time.monotonic()
        self._first_step = first_step
        months = build_month_calendar(inputs.spark, self.current_month, first_month)
        storage_status = month_storage_status(
            months, self.inputs.archive, self.inputs.saves
        ).collect()
        self.months = sorted(row["file_month"] for row in storage_status)
        files = store.month_files
        unfinished = {
            month
            for month, state in store.progress(self.months).items()
            if state.pending
            or (state.total and not files.has_version(month, state.version))
        }
        self._outdated = {
            month for month in store.listed_early() if month < self.current_month
        }
        archived, checkpointed = (
            {row["file_month"] for row in storage_status if row[flag]}
            for flag in ("archived", "checkpointed")
        )
        closed = (files.periods_with_rows() | archived) - unfinished - self._outdated
        self.open_months = [month for month in self.months if month not in closed]
        self._checkpointed = unfinished | checkpointed | self._outdated

    def resumes(self, month: str) -> bool:
        return month in self.open_months and month in self._checkpointed

    def run(self, months: Sequence[str]) -> list[RunState]:
        """Build the given months in one pass, writing start and end records to the run log.

        A failed or interrupted run still logs an end record and keeps its completed steps.
        """
        started_at = datetime.now(UTC)
        runs = [
            RunState(
                secrets.randbits(63), month, self.resumes(month), len(self.open_months)
            )
            for month in months
        ]
        self._append("start", runs, started_at)
        try:
            final_states = self._build(runs)
        except BaseException as error:
            error_text = str(error) or type(error).__name__
            failed_states = [
                replace(run, status=run_log.ERROR, error_text=error_text)
                for run in runs
            ]
            self._append("end", failed_states, started_at)
            raise
        self._append("end", final_states, started_at)
        if not self.open_months:
            self.report_all_done(after_work=True)
        return final_states

    def report_all_done(self, after_work: bool) -> None:
        self.notices.all_done(len(self.months), self.total_races(), after_work)

    def total_races(self) -> int:
        """Count races in all months, using non-empty month files and the archive as a fallback."""
        files = self.store.month_files
        exported_months = files.periods_with_rows() & set(self.months)
        archived = self.inputs.archive.where(
            col("file_month").isin(*set(self.months) - exported_months)
        )
        counts = files.counts(exported_months).unionByName(
            month_summary(archived).drop("last_saved_at")
        )
        return counts.agg(zeroifnull(F.sum("race_count"))).first()[0]

    def _build(self, runs: Sequence[RunState]) -> list[RunState]:
        months = [run.file_month for run in runs]
        self.notices.starting({months[0]: len(self.open_months)})
        reports = build_months(
            self.inputs,
            self.store,
            months,
            resume=[run.file_month for run in runs if run.resumed],
            top_up=self._outdated.intersection(months),
            budget_minutes=self._minutes_left(),
            first_step=self._first_step,
            current_month=self.current_month,
            when_listed=lambda run: self._announce_later_months(months, run),
        )
        reports_by_month = {report.file_month: report for report in reports}
        exported_counts = self.store.month_files.counts(months).collect()
        counts_by_month = {month: counts for month, *counts in exported_counts}
        final_states = []
        for run in runs:
            report = reports_by_month[run.file_month]
            race_count, row_count = counts_by_month.get(run.file_month, (0, 0))
            if (
                row_count
                and report.done == report.total
                and run.file_month in self.open_months
            ):
                self.open_months.remove(run.file_month)
            final_states.append(
                replace(
                    run,
                    remaining_months=len(self.open_months),
                    status=run_log.DONE if report.complete else run_log.RUNNING,
                    race_count=race_count,
                    row_count=row_count,
                )
            )
        return final_states

    def _announce_later_months(self, months: Sequence[str], run: MonthRun) -> None:
        """Write start notices for every month after the first.

        The months of a pass are built together, but the remaining count decreases as if they ran
        sequentially.
        """
        if len(months) > 1:
            expected_to_close = run.months_with_rows_in_sight().intersection(
                self.open_months
            )
            remaining_by_month = {
                month: len(self.open_months)
                - len(expected_to_close.intersection(months[:position]))
                for position, month in enumerate(months[1:], start=1)
            }
            self.notices.starting(remaining_by_month)

    def _minutes_left(self) -> float | None:
        if self._budget_minutes is None:
            return None
        return self._budget_minutes - (time.monotonic() - self._opened) / 60

    def _append(
        self, step: str, runs: Sequence[RunState], started_at: datetime
    ) -> None:
        run_at = started_at if step == "start" else datetime.now(UTC)
        rows = [
            (*astuple(run), step, started_at, run_at, self.repo_url) for run in runs
        ]
        steps = create_literal_df(self.inputs.spark, rows, _STEP_SCHEMA)
        self.store.run_log.append(
            run_log.to_log_records(steps, "resumed", "remaining_months")
        )


def run_scheduled(
    backlog: Backlog, year: int | None = None, month: int | None = None
) -> RunState | None:
    """Run the earliest open month, or a specific month if both `year` and `month` are given."""
    if year is not None and month is not None:
        return backlog.run([month_name(year, month)])[0]
    if not backlog.open_months:
        backlog.report_all_done(after_work=False)
        return None
    return backlog.run(backlog.open_months[:1])[0]


def backfill(backlog: Backlog, months_per_pass: int = 24) -> list[RunState]:
    """Run every open month once, earliest first. Months in the same pass share page scans."""
    months = list(backlog.open_months)
    if not months:
        backlog.report_all_done(after_work=False)
    batches = (
        months[i : i + months_per_pass] for i in range(0, len(months), months_per_pass)
    )
    return [run for batch in batches for run in backlog.run(batch)]
