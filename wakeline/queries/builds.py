"""Jobs that build months into a store. `output` is the store root and can be reused across runs."""

from dataclasses import astuple
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, max_by, min_by, when

from wakeline.functions.keys import BATCH_SIZE
from wakeline.inputs import Inputs
from wakeline.operators.calendar import FIRST_MONTH, month_name, month_range
from wakeline.operators.fetch_log import RUN_BUDGET_MINUTES
from wakeline.operators.summaries import file_year
from wakeline.plans.day_scan import DayScan, indexed_months
from wakeline.plans.month_build import MonthRun, build_months
from wakeline.plans.schedule import Backlog, backfill, run_scheduled
from wakeline.plans.store import RACE_KEY, RESTORE_STEP, Store
from wakeline.plans.year_build import COMPLETE, build_ranges
from wakeline.queries import CURRENT_MONTH
from wakeline.queries.output import output_folder
from wakeline.schemas import ENTRY_COLUMNS
from wakeline.sources.tables import create_literal_df


def _open_inputs_and_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Inputs, Store]:
    return Inputs(spark, data_dir), Store(spark, output_folder(spark, output, "store"))


def month_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build every month that has a day index from scratch; return the month files' rows."""
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    scan = DayScan(inputs.attempts)
    build_months(inputs, store, scan.indexed_months, scan=scan)
    return store.month_files.read(scan.indexed_months)


def month_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finish every month that has a day index, building only the pending races.

    Returns the month files' rows with their `origin`: 'restored' from a partial file, or 'built'.
    """
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    months = indexed_months(inputs.attempts)
    build_months(inputs, store, months, resume=True)
    restored_races = (
        store.ledger.read().where(col("step") == RESTORE_STEP).where("n_rows > 0")
    )
    origins = restored_races.select(*RACE_KEY, lit("restored").alias("origin"))
    rows = store.month_files.read(months).join(origins, RACE_KEY, "left")
    return rows.select("file_month", "origin", *ENTRY_COLUMNS).fillna(
        {"origin": "built"}
    )


def month_top_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the store's months with pages that landed after they were built.

    Returns the month files' rows with this run's `action` on their race: 'added', 'updated' or
    'kept', and 'restored' for rows from partial files, which never change. Only changed months
    are rewritten.
    """
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    months = indexed_months(inputs.attempts)
    initial_progress = {}
    build_months(
        inputs,
        store,
        months,
        top_up=months,
        when_listed=lambda run: initial_progress.update(run.progress),
    )
    last_steps = [(month, state.last_step) for month, state in initial_progress.items()]
    action = (
        when(col("step") == RESTORE_STEP, "restored")
        .when(col("step") <= col("last_earlier_step"), "kept")
        .when(col("replaces") > 0, "updated")
        .otherwise("added")
    )
    last_steps_df = create_literal_df(
        spark, last_steps, "file_month string, last_earlier_step int"
    )
    ledger_records = store.latest_marks(months).join(
        broadcast(last_steps_df), "file_month"
    )
    rows = store.month_files.read(months).join(
        ledger_records.select(*RACE_KEY, action.alias("action")), RACE_KEY
    )
    return rows.select("file_month", "action", *ENTRY_COLUMNS)


def month_half_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume every month in half mode; report the races processed and which months are complete."""
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    run = MonthRun(inputs, store, indexed_months(inputs.attempts), resume=True)
    initial_progress = run.progress
    processed_races = run.write_rows(run.first_half())
    run.mark_done(processed_races)
    month_stats = [
        (
            after.file_month,
            after.total,
            before.done,
            after.rows - before.rows,
            after.complete,
        )
        for after, before in zip(run.finish(), initial_progress.values())
        if after.total
    ]
    schema = "file_month string, total long, done_before long, rows_built long, complete boolean"
    race_ranges = processed_races.groupBy("file_month").agg(
        count("*").alias("taken"),
        min_by("race_id", "work_no").alias("first_race_id"),
        max_by("race_id", "work_no").alias("last_race_id"),
    )
    return (
        create_literal_df(spark, month_stats, schema)
        .join(race_ranges, "file_month", "left")
        .select(
            "file_month",
            "total",
            "done_before",
            *race_ranges.columns[1:],
            "rows_built",
            "complete"
        )
        .fillna(0)
    )


def build_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a build during its second batch, then restart it twice.

    Returns the ledger, with each race's row count taken from the month files.
    """
    inputs = Inputs(spark, data_dir).without("checkpoint_saves")
    root = output_folder(spark, output, "store")
    scan = DayScan(inputs.attempts)
    months = scan.indexed_months

    interrupted_run = MonthRun(inputs, Store(spark, root), months, scan=scan)
    interrupted_run.build(interrupted_run.pending().where(col("batch_no") == 1))
    interrupted_run.write_rows(interrupted_run.pending().where(col("batch_no") == 2))
    for _ in range(2):
        build_months(inputs, Store(spark, root), months, resume=True)

    store = Store(spark, root)
    counts = (
        store.month_files.read(months)
        .groupBy(*RACE_KEY)
        .agg(count("*").alias("n_rows"))
    )
    ledger = (
        store.ledger.read()
        .drop("n_rows")
        .join(counts, RACE_KEY, "left")
        .fillna({"n_rows": 0})
    )
    return ledger.select(
        "race_id", "file_month", "batch_no", "run_no", "pages", "n_rows"
    )


def time_budget_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget_minutes: float = RUN_BUDGET_MINUTES,
    first_step: int = BATCH_SIZE,
) -> DataFrame:
    """Resume every month until the time budget is exhausted; report each month's progress.

    The first step processes `first_step` races per month; later steps are sized to fit the budget.
    """
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    months = indexed_months(inputs.attempts)
    reports = build_months(
        inputs,
        store,
        months,
        resume=True,
        budget_minutes=budget_minutes,
        first_step=first_step,
    )
    schema = "file_month string, total bigint, done bigint, row_count bigint, complete boolean"
    return (
        create_literal_df(spark, map(astuple, reports), schema)
        .withColumn("remaining", col("total") - col("done"))
        .withColumn("budget_minutes", lit(float(budget_minutes)))
    )


def year_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each year from its first to its last indexed month, writing a year file if complete."""
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    scan = DayScan(inputs.attempts)
    years = (
        list(months)
        for _, months in groupby(scan.indexed_months, lambda month: month[:4])
    )
    ranges = [month_range(months[0], months[-1]) for months in years]
    reports = build_ranges(inputs, store, ranges, scan)
    statuses = [item for report in reports for item in report.statuses.items()]
    month_counts = store.month_files.counts(
        m for m, status in statuses if status == COMPLETE
    )
    written_years = [
        min(report.statuses)[:4] for report in reports if report.year_written
    ]
    year_counts = store.year_files.counts(written_years).selectExpr(
        "file_year", "row_count AS year_rows"
    )
    return (
        create_literal_df(spark, statuses, "file_month string, status string")
        .join(month_counts, "file_month", "left")
        .fillna(0)
        .select("*", file_year())
        .join(year_counts, "file_year", "left")
        .drop("file_year")
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_month: str = CURRENT_MONTH,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Build or resume the earliest month without output; return its two run-log records."""
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    run = run_scheduled(Backlog(inputs, store, current_month, first_month=first_month))
    records = store.run_log.read().where(col("run_id") == (run.run_id if run else None))
    return records.select(
        "step",
        "target_month",
        "status",
        "resumed",
        "race_count",
        "row_count",
        "remaining_months",
        "run_at",
        "elapsed_min",
    )


def forced_month_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2026,
    month: int = 5,
) -> DataFrame:
    """Populate a store from the archive and rebuild one month; return counts per month file.

    The month is run twice to show that a rebuild overwrites its rows without creating duplicates.
    """
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    store.month_files.write(inputs.clean_entries)
    for _ in range(2):
        run_scheduled(
            Backlog(inputs.without("entry_archive"), store, CURRENT_MONTH), year, month
        )
    is_forced = col("file_month") == month_name(year, month)
    return store.month_files.counts().withColumn("forced", is_forced)


def backfill_all_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_month: str = CURRENT_MONTH,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Backfill every month without output, earliest first, resuming from any checkpoint."""
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    runs = backfill(Backlog(inputs, store, current_month, first_month=first_month))
    running_totals = accumulate(run.race_count for run in runs)
    rows = [
        (
            r.file_month,
            run_no,
            r.resumed,
            r.race_count,
            r.row_count,
            r.remaining_months,
            total,
        )
        for run_no, (r, total) in enumerate(zip(runs, running_totals), start=1)
    ]
    schema = (
        "file_month string, run_no int, resumed boolean, race_count bigint, row_count bigint, "
        "remaining_months int, races_so_far bigint"
    )
    return create_literal_df(spark, rows, schema)


def schedule_notices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_month: str = CURRENT_MONTH,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Run the schedule to completion, and return the stored notices without sending them.

    A 'start' notice precedes each month. Once no months remain, an 'all_done' notice records
    the totals, and a final run confirms from the store that no work is left.
    """
    inputs, store = _open_inputs_and_store(spark, data_dir, output)
    backlog = Backlog(inputs, store, current_month, first_month=first_month)
    if backfill(backlog) and not backlog.open_months:
        run_scheduled(Backlog(inputs, store, current_month, first_month=first_month))
    return store.notices.read()
