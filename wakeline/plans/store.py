"""Storage layout for month build checkpoints and output.

    race_list/  each month's races in processing order
    listed/     a marker file per month and calendar month in which its race list was built
    rows/       entry rows, partitioned by month and by the step that wrote them
    ledger/     completed races, partitioned by month and step
    months/     monthly CSV files
    years/      yearly CSV files
    run_log/    a start and an end record per scheduled run
    notices/    the schedule's start and all-done notices

The race list and the ledger together form a month's checkpoint. A step writes its rows first and
its ledger partition second, and rows are committed only once the ledger records their step. A step
interrupted between the two writes is retried with the same number and overwrites its own rows. A
top-up commits a race again in a later step, whose rows supersede the earlier ones.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from wakeline.operators.ordering import latest_per_key
from wakeline.operators.summaries import file_year
from wakeline.plans.notices import NOTICE_SCHEMA
from wakeline.schemas import ENTRY_DDL
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.files import Folder
from wakeline.sources.tables import Table

# The step reserved for data restored from the collectors' own checkpoints.
RESTORE_STEP = 0
RACE_KEY = ["file_month", "race_id"]

# `was_done` flags a race that was already in the ledger, with no batch number, when it was listed.
_RACE_LIST_SCHEMA = (
    "file_month string, race_id string, work_no bigint, batch_no int, was_done boolean"
)
_ROWS_SCHEMA = f"file_month string, step int, {ENTRY_DDL}, pages string, error string"
# `replaces` holds the previous row count of a race that is committed again.
_LEDGER_SCHEMA = (
    "file_month string, step int, race_id string, batch_no int, run_no int, pages string, "
    "n_rows bigint, saved_at timestamp, replaces bigint"
)
_RUN_LOG_SCHEMA = (
    "run_id bigint, step string, title string, status string, target_month string, "
    "race_count bigint, row_count bigint, run_at timestamp, elapsed_min decimal(12,1), "
    "error string, repo_url string, resumed boolean, remaining_months int"
)


@dataclass(frozen=True)
class Progress:
    """Summary of a month's checkpoint. `done` counts only races in the race list."""

    total: int = 0
    done: int = 0
    rows: int = 0
    last_step: int = RESTORE_STEP
    last_run: int = 0
    steps_with_rows: Collection[int] = ()
    has_replaced_rows: bool = False
    # Changes whenever the month's rows change; used to detect a stale month file.
    version: int = 0

    @property
    def pending(self) -> int:
        return self.total - self.done


def _partition(month: str, step: int | str) -> str:
    return f"file_month={month}/step={step}"


class Store:
    """Build state and output. Supports one writer per month; different months may run concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.race_list = Table(
            spark, f"{root}/race_list", _RACE_LIST_SCHEMA, ["file_month"]
        )
        self.rows = Table(spark, f"{root}/rows", _ROWS_SCHEMA, ["file_month", "step"])
        self.ledger = Table(
            spark, f"{root}/ledger", _LEDGER_SCHEMA, ["file_month", "step"]
        )
        self.run_log = Table(spark, f"{root}/run_log", _RUN_LOG_SCHEMA)
        self.notices = Table(spark, f"{root}/notices", NOTICE_SCHEMA)
        self._listed = Folder(spark, f"{root}/listed")
        self.month_files = CsvFiles(spark, f"{root}/months", "file_month")
        self.year_files = CsvFiles(spark, f"{root}/years", "file_year")

    def progress(self, months: Collection[str]) -> dict[str, Progress]:
        if not months or not self.race_list.folder.exists():
            return dict.fromkeys(months, Progress())
        listed_races = self.race_list.read().select("file_month", "was_done")
        step = col("step")
        has_rows = col("n_rows") > 0
        is_first_listed_commit = col("batch_no").isNotNull() & col("replaces").isNull()
        counts = (
            listed_races.unionByName(self.ledger.read(), allowMissingColumns=True)
            .where(col("file_month").isin(*months))
            .groupBy("file_month")
            .agg(
                count_if(step.isNull()).alias("total"),
                count_if(is_first_listed_commit | col("was_done")).alias("done"),
                F.sum(col("n_rows") - zeroifnull("replaces")).alias("rows"),
                F.max(step).alias("last_step"),
                F.max("run_no").alias("last_run"),
                collect_set(when(has_rows, step)).alias("steps_with_rows"),
                bool_or(zeroifnull("replaces") > 0).alias("has_replaced_rows"),
                unix_micros(F.max(when(has_rows, col("saved_at")))).alias("version"),
            )
        )
        by_month = {
            month: Progress(*stats) for month, *stats in counts.fillna(0).collect()
        }
        return {month: by_month.get(month, Progress()) for month in months}

    def mark_done(self, races: DataFrame, step_by_month: dict[str, int]) -> None:
        """Commit one step per month by recording its races in the ledger.

        Races with no rows also count as done. Races with an unreadable page stay pending.
        """
        rows = self.rows.read(
            _partition(month, step) for month, step in step_by_month.items()
        )
        row_counts = rows.groupBy(*RACE_KEY, "pages", "error").agg(
            count("*").alias("n_rows")
        )
        default_pages = when(col("step") != RESTORE_STEP, "none")
        ledger_columns = {
            "pages": coalesce("pages", default_pages),
            "n_rows": zeroifnull("n_rows"),
            "saved_at": current_timestamp(),
        }
        if "replaces" not in races.columns:
            ledger_columns["replaces"] = lit(None).cast("bigint")
        done_races = races.join(row_counts, RACE_KEY, "left").where(
            col("error").isNull()
        )
        self.ledger.replace_partitions(done_races.withColumns(ledger_columns))

    def latest_marks(self, months: Collection[str]) -> DataFrame:
        """Return the latest ledger record for each completed race in the given months."""
        ledger_records = self.ledger.read().where(col("file_month").isin(*months))
        return latest_per_key(ledger_records, RACE_KEY, "step")

    def entries(self, progress: dict[str, Progress]) -> DataFrame:
        """Return the entry rows of the completed races in the given months."""
        rows = self.rows.read(
            _partition(month, step)
            for month, state in progress.items()
            for step in state.steps_with_rows
        ).where(col("error").isNull())
        if any(state.has_replaced_rows for state in progress.values()):
            return rows.join(
                self.latest_marks(progress), [*RACE_KEY, "step"], "left_semi"
            )
        return rows

    def export(self, progress: dict[str, Progress], files: CsvFiles) -> None:
        """Write the rows of the given months to the month files or the year files."""
        if any(state.rows for state in progress.values()):
            files.write(self.entries(progress).select("*", file_year()))

    def note_listing(self, months: Iterable[str], current_month: str) -> None:
        for month in months:
            self._listed.touch(f"{month}_in_{current_month}")

    def listed_early(self) -> set[str]:
        """Return the months whose race list was last built before the month ended."""
        last_listed = dict(
            name.split("_in_") for name in self._listed.find("[0-9]*_in_*")
        )
        return {month for month, listed_in in last_listed.items() if listed_in <= month}

    def failures(self) -> DataFrame:
        """Return the races that are still pending because of an unreadable page."""
        failed_rows = self.rows.read().where(col("error").isNotNull())
        latest_errors = failed_rows.groupBy(*RACE_KEY).agg(
            max_by("error", "step").alias("error")
        )
        return latest_errors.join(self.ledger.read(), RACE_KEY, "left_anti")

    def reset(self, months: Collection[str]) -> None:
        """Clear the build state of the given months. Month files remain until overwritten."""
        step_partitions = [_partition(month, "*") for month in months]
        self.ledger.empty_partitions(step_partitions)
        self.rows.empty_partitions(step_partitions)
        self.race_list.empty_partitions(f"file_month={month}" for month in months)
