"""Build months into a store: from scratch, by resuming a run, or as an incremental refresh.

Each step processes all months of a run together, so the number of Spark jobs does not grow
with the number of months. Pages are parsed in the scan stage and are never shuffled.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, zeroifnull

from wakeline.functions import keys
from wakeline.functions.urls import CARD, RESULT
from wakeline.inputs import Inputs
from wakeline.operators.calendar import month_name, get_current_month
from wakeline.operators.entries import assemble_entries, read_races
from wakeline.operators.ordering import bucket_of, running_totals
from wakeline.operators.pages import filter_by_months, filter_successful_fetches
from wakeline.operators.sieve import sieve
from wakeline.plans.day_scan import DayScan
from wakeline.plans.pacing import StepPacer
from wakeline.plans.store import RACE_KEY, RESTORE_STEP, Progress, Store
from wakeline.plans.takeover import CollectorState
from wakeline.schemas import ENTRY_COLUMNS
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthReport:
    """Build status of a month: complete if it has a race list or meeting and no pending races."""

    file_month: str
    total: int
    done: int
    rows: int
    complete: bool


def _with_queue_no(races: DataFrame) -> DataFrame:
    """Add `queue_no`, the row number within each month ordered by `work_no`."""
    return running_totals(
        races, ["file_month"], bucket_of("work_no"), ["work_no"], queue_no=lit(1)
    )


def _with_done_flag(races: DataFrame, done: DataFrame) -> DataFrame:
    done_flags = done.select(*RACE_KEY, lit(True).alias("was_done"))
    return races.join(done_flags, RACE_KEY, "left").fillna({"was_done": False})


class MonthRun:
    """A single build run over a set of months. All run state is loaded from the store.

    Starting a run writes a race list for every month that lacks one and records `current_month`
    as its listing month. `resume` is True to resume all months, or a collection of months to
    resume; the others start from scratch. A resumed month that is new to the store is first
    restored from the collectors' checkpoints and partial files.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        months: Iterable[str],
        resume: bool | Collection[str] = False,
        scan: DayScan | None = None,
        current_month: str | None = None,
    ):
        self.inputs = inputs.with_optional_history()
        self.store = store
        self.months = sorted(months)
        self._current_month = current_month or get_current_month()
        resumed_months = set(self.months if resume is True else resume or ())
        reset_months = set(self.months) - resumed_months
        store.reset(reset_months)
        self.progress = store.progress(sorted(resumed_months))
        unlisted_months = {
            month for month, state in self.progress.items() if not state.total
        }
        collector_state = CollectorState(self.inputs, unlisted_months)
        months_to_scan = reset_months | (
            unlisted_months - collector_state.months_with_list
        )
        self._scan = scan or DayScan(self.inputs.attempts, months_to_scan)
        if reset_months or unlisted_months:
            store.note_listing(reset_months | unlisted_months, self._current_month)
            self._store_race_lists(collector_state, months_to_scan)
            self._load_progress()
        self._run_no = {
            month: state.last_run + 1 for month, state in self.progress.items()
        }

    def pending(self) -> DataFrame:
        """Return the listed races that are not marked done."""
        in_run = col("file_month").isin(self.months)
        done = self.store.ledger.read().where(in_run)
        return (
            self.store.race_list.read().where(in_run).join(done, RACE_KEY, "left_anti")
        )

    def first_pending(self, limits: Mapping[str, int]) -> DataFrame:
        """Return the first pending races of each month, up to that month's limit."""
        if all(
            limits[month] >= state.pending for month, state in self.progress.items()
        ):
            return self.pending()
        queue = self._with_figures(
            _with_queue_no(self.pending()), limits.items(), "limit bigint"
        )
        return queue.where("queue_no <= limit").drop("queue_no", "limit")

    def first_half(self) -> DataFrame:
        """Return pending races up to each list's midpoint, or all of them once it is reached."""

        def get_limit(state: Progress) -> int:
            races_to_midpoint = max(state.total // 2, 1) - state.done
            return races_to_midpoint if races_to_midpoint > 0 else state.pending

        return self.first_pending(
            {month: get_limit(state) for month, state in self.progress.items()}
        )

    def months_with_rows_in_sight(self) -> set[str]:
        """Return months that have rows or a pending race with a fetched page. Parses no pages."""
        pending = self.pending()
        fetched_races = (
            filter_successful_fetches(self._attempts_for(pending), CARD, RESULT)
            .select("race_id")
            .distinct()
        )
        months = (
            pending.join(fetched_races, "race_id")
            .select("file_month")
            .distinct()
            .collect()
        )
        return {month for (month,) in months} | {
            m for m, p in self.progress.items() if p.rows
        }

    def entries_of(self, taken: DataFrame) -> DataFrame:
        """Build entry rows for the races in `taken`, keeping its columns and the `pages` found."""
        parsed_races = read_races(self._attempts_for(taken)).join(taken, "race_id")
        page_coverage = (
            when(col("result").isNull(), "card_only")
            .when(col("card").isNull(), "result_only")
            .otherwise("both")
        )
        passthrough_cols = [*taken.drop("race_id").columns, "pages"]
        return assemble_entries(
            parsed_races.withColumn("pages", page_coverage),
            self.inputs.venues,
            passthrough_cols,
        )

    def build(self, races: DataFrame) -> None:
        """Run one step: build the given pending races and mark them done."""
        if any(state.pending for state in self.progress.values()):
            self.mark_done(self.write_rows(races))

    def write_rows(self, races: DataFrame) -> DataFrame:
        """Write the entry rows and return the step's races (first phase of a step)."""
        step_races = self._take(races)
        self.store.rows.replace_partitions(self.entries_of(step_races))
        return step_races

    def mark_done(self, taken: DataFrame) -> None:
        """Mark the races done in the ledger and reload progress (second phase of a step)."""
        steps = {month: state.last_step + 1 for month, state in self.progress.items()}
        self.store.mark_done(taken, steps)
        self._load_progress()

    def build_in_steps(self, pacer: StepPacer) -> None:
        """Attempt every pending race within the time budget, checkpointing after each step."""
        failed = dict.fromkeys(self.months, 0)
        while (
            any(p.pending > failed[m] for m, p in self.progress.items())
            and pacer.begin_step()
        ):
            previous = self.progress
            # Failed races stay at the head of the queue and must not block the rest.
            limits = {
                m: min(failed[m] + pacer.step_races, p.pending)
                for m, p in previous.items()
            }
            self.build(self.first_pending(limits))
            failed = {
                m: limits[m] - (p.done - previous[m].done)
                for m, p in self.progress.items()
            }
            pacer.end_step()

    def top_up(self, months: Collection[str]) -> int:
        """Rescan the given months, append new races to their lists and refresh completed races.

        Restored rows are skipped because their pages may no longer exist. Races are never removed
        from a list. Returns the number of races reprocessed, whether or not they changed.
        """
        self._extend_lists(months)
        refreshed_count = self._refresh(months)
        self.store.note_listing(months, self._current_month)
        return refreshed_count

    def finish(self) -> list[MonthReport]:
        """Export month files that are stale relative to the ledger and return a report per month."""
        files = self.store.month_files
        stale = {
            m: p
            for m, p in self.progress.items()
            if not files.has_version(m, p.version)
        }
        self.store.export(stale, files)
        files.write_empty(month for month, state in stale.items() if not state.rows)
        for month, state in stale.items():
            files.set_version(month, state.version)

        reports = []
        for month, state in self.progress.items():
            has_list_or_meeting = (
                state.total > 0 or month in self._scan.months_with_meetings
            )
            is_complete = has_list_or_meeting and not state.pending
            reports.append(
                MonthReport(month, state.total, state.done, state.rows, is_complete)
            )
            log.info("%s", reports[-1])
        return reports

    def _extend_lists(self, months: Collection[str]) -> None:
        listed = self.store.race_list.read().where(col("file_month").isin(*months))
        new_races = (
            DayScan(self.inputs.attempts, months)
            .worklist(months)
            .join(listed, RACE_KEY, "left_anti")
        )
        new_races = _with_done_flag(new_races, self.store.latest_marks(months))
        # One row per month, so small enough to broadcast.
        offsets = listed.groupBy("file_month").agg(F.max("work_no").alias("last_no"))
        work_no = zeroifnull("last_no") + col("queue_no")
        self.store.race_list.append(
            _with_queue_no(materialize(new_races, "new-races"))
            .join(broadcast(offsets), "file_month", "left")
            .withColumns({"work_no": work_no, "batch_no": keys.batch_number(work_no)})
        )

    def _refresh(self, months: Collection[str]) -> int:
        """Run a step that rewrites completed races whose reparsed rows differ from the store."""
        is_restored = (col("step") == RESTORE_STEP) & (col("n_rows") > 0)
        done = self.store.latest_marks(months).where(~is_restored)
        races = self.store.race_list.read().where(col("file_month").isin(*months))
        step_races = self._take(
            races.join(
                done.select(*RACE_KEY, col("n_rows").alias("replaces")), RACE_KEY
            )
        )
        rows = materialize(
            self.entries_of(step_races).where("error IS NULL"), "refreshed-rows"
        )
        stored = self.store.entries({month: self.progress[month] for month in months})
        changed_rows = rows.join(stored, ["file_month", *ENTRY_COLUMNS], "left_anti")
        changed_races = materialize(
            step_races.join(changed_rows, RACE_KEY, "left_semi"), "changed-races"
        )
        self.store.rows.replace_partitions(
            rows.join(changed_races, RACE_KEY, "left_semi")
        )
        self.mark_done(changed_races)
        return step_races.count()

    def _take(self, races: DataFrame) -> DataFrame:
        steps = [
            (m, state.last_step + 1, self._run_no[m])
            for m, state in self.progress.items()
        ]
        return materialize(
            self._with_figures(races, steps, "step int, run_no int"), "taken-races"
        )

    def _with_figures(
        self, races: DataFrame, month_values: Iterable[tuple], schema: str
    ) -> DataFrame:
        lookup = create_literal_df(
            self.store.spark, month_values, f"file_month string, {schema}"
        )
        return races.join(broadcast(lookup), "file_month")

    def _attempts_for(self, races: DataFrame) -> DataFrame:
        """Return the fetch attempts for these races, plus a few Bloom filter false positives."""
        # A cached list may include races held in another month.
        months = races.select(keys.format_month("race_id")).distinct().collect()
        return sieve(
            filter_by_months(self.inputs.attempts, [m for (m,) in months]),
            races,
            "race_id",
        )

    def _load_progress(self) -> None:
        self.progress = self.store.progress(self.months)

    def _store_race_lists(
        self, collector_state: CollectorState, months_to_scan: Collection[str]
    ) -> None:
        """Restore any collector state, then write the race lists.

        The lists are written last because a month that has one is not restored again.
        """
        race_lists = [self._scan.worklist(months_to_scan)] if months_to_scan else []
        if collector_state.months_with_list:
            race_lists.append(collector_state.race_list())
        races = reduce(DataFrame.unionByName, race_lists)
        if collector_state.months_with_done_races:
            collector_state.restore(self.store)
            races = _with_done_flag(races, collector_state.done_races())
        else:
            races = races.withColumn("was_done", lit(False))
        self.store.race_list.replace_partitions(races)


def months_with_cached_list(
    inputs: Inputs, store: Store, months: Collection[str]
) -> set[str]:
    """Return the months that a resumed run would build without a day scan."""
    stored_months = {
        month for month, state in store.progress(months).items() if state.total
    }
    collector_state = CollectorState(
        inputs.with_optional_history(), set(months) - stored_months
    )
    return stored_months | collector_state.months_with_list


def build_months(
    inputs: Inputs,
    store: Store,
    months: Iterable[str],
    *,
    resume: bool | Collection[str] = False,
    top_up: Collection[str] = (),
    half: bool = False,
    budget_minutes: float | None = None,
    first_step: int | None = None,
    current_month: str | None = None,
    scan: DayScan | None = None,
    when_listed: Callable[[MonthRun], None] = lambda run: None,
) -> list[MonthReport]:
    """Build the given months and write their month files, leaving other months unchanged.

    Months in `top_up` are resumed and also refreshed with pages fetched since their last build.
    `half` stops at the midpoint of each race list. Otherwise the build runs in steps, starting
    with `first_step` races per month, and stops when `budget_minutes` is exhausted. The reports
    show which months are incomplete; rerun with `resume` to continue them.
    """
    if half and budget_minutes is not None:
        raise ValueError("choose half mode or a time budget, not both")
    pacer = StepPacer(budget_minutes, first_step)
    months = set(months)
    top_up = months.intersection(top_up)
    resumed = resume is True or {*(resume or ()), *top_up}
    run = MonthRun(inputs, store, months, resumed, scan, current_month)
    when_listed(run)
    if top_up:
        pacer.begin_step()
        refreshed_count = run.top_up(top_up)
        # Throughput is now known, so starting with a small step would only add page scans.
        if first_step is None:
            pacer.follow(refreshed_count // len(months))
    if half:
        run.build(run.first_half())
    else:
        run.build_in_steps(pacer)
    return run.finish()


def build_month(
    inputs: Inputs, store: Store, year: int, month: int, **options
) -> MonthReport:
    """Build a single month. Accepts the same options as `build_months`."""
    return build_months(inputs, store, [month_name(year, month)], **options)[0]
