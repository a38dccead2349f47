"""Jobs on the checkpoints and partial CSV files of interrupted runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    lit,
    posexplode,
    size,
    try_element_at,
    zeroifnull,
)

from wakeline.inputs import Inputs
from wakeline.operators import calendar, checkpoints, partial_files, repair
from wakeline.operators.checkpoints import CHECKPOINT_KEY, get_latest_checkpoints
from wakeline.plans.handover import COLLECTOR_RACE_KEY, Handover
from wakeline.queries import CURRENT_MONTH
from wakeline.queries.output import output_folder
from wakeline.sources.checkpoint_files import checkpoint_table, write_checkpoints
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import write_table


def checkpoint_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each collector's latest checkpoint, and quarantine unreadable saves."""
    saves = Inputs(spark, data_dir).saves
    output_dir = output_folder(spark, output, "checkpoint-load")
    write_table(
        saves.where(~checkpoints.is_json_object()).distinct(),
        f"{output_dir}/unreadable",
    )
    return checkpoints.checkpoint_report(saves)


def checkpoint_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all collectors' checkpoints into a ledger with a row per race, partitioned by month."""
    merged = checkpoints.merge_race_lists(
        get_latest_checkpoints(Inputs(spark, data_dir).saves)
    )
    ledger = checkpoints.ledger(materialize(merged, "merged-races"))
    return write_table(
        ledger, f"{output_folder(spark, output, 'ledger')}/ledger", "file_month"
    )


def pending_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's pending races in list order, in batches of 50."""
    return checkpoints.pending_races(
        get_latest_checkpoints(Inputs(spark, data_dir).saves)
    )


def checkpoint_advance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Advance the checkpoints by one batch, write them, then read back and summarize them."""
    output_dir = output_folder(spark, output, "checkpoint-advance")
    table = checkpoint_table(spark, f"{output_dir}/checkpoints")
    advanced = checkpoints.advance_one_batch(
        get_latest_checkpoints(Inputs(spark, data_dir).saves)
    )
    advanced = materialize(advanced, "advanced-saves")
    write_checkpoints(table, checkpoints.serialize_checkpoints(advanced))
    return (
        get_latest_checkpoints(table.read())
        .join(advanced.select(*CHECKPOINT_KEY, "added"), CHECKPOINT_KEY)
        .select(
            *CHECKPOINT_KEY,
            size("done").cast("bigint").alias("done_count"),
            size("listed").cast("bigint").alias("listed_count"),
            "added",
            try_element_at("done", lit(-1)).alias("last_done"),
            checkpoints.is_finished().alias("complete"),
            "saved_at",
        )
    )


def collector_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_month: str = CURRENT_MONTH,
    collector_id: int | None = None,
    file_month: str | None = None,
) -> DataFrame:
    """Write a checkpoint and a matching partial file for each collector of an unfinished month.

    A race stays done only if that collector's own lines contain all six lanes; otherwise it is
    `reopened`. Returns each race in the old checkpoints with its positions in the new lists and its
    row count, read back from the output. `collector_id` and `file_month` filter the checkpoints.
    """
    inputs = Inputs(spark, data_dir)
    archive = inputs.with_optional_history().archive
    months = calendar.month_storage_status(
        calendar.build_month_calendar(spark, current_month), archive, inputs.saves
    )
    unfinished_months = [
        row.file_month for row in months.where("NOT archived").collect()
    ]
    saves = inputs.saves.where(col("file_month").isin(unfinished_months))
    for column, filter_value in zip(CHECKPOINT_KEY, (collector_id, file_month)):
        saves = (
            saves if filter_value is None else saves.where(col(column) == filter_value)
        )
    old_checkpoints = materialize(
        get_latest_checkpoints(saves).where("readable"), "stopped-saves"
    )
    handover = Handover(spark, output_folder(spark, output, "handover"))
    handover.write(old_checkpoints, inputs.partial_lines)

    new_checkpoints = materialize(handover.saves(), "handed-over-saves")

    def get_positions(array_col: str, position_col: str) -> DataFrame:
        exploded = new_checkpoints.select(
            *CHECKPOINT_KEY, posexplode(array_col).alias("index", "race_id")
        )
        return exploded.select(
            *COLLECTOR_RACE_KEY, (col("index").cast("bigint") + 1).alias(position_col)
        )

    is_reopened = col("was_done").isNotNull() & col("done_pos").isNull()
    previously_done = old_checkpoints.select(
        *CHECKPOINT_KEY, explode("done").alias("race_id"), lit(True).alias("was_done")
    )
    return (
        old_checkpoints.select(
            *CHECKPOINT_KEY, explode(array_union("listed", "done")).alias("race_id")
        )
        .join(previously_done, COLLECTOR_RACE_KEY, "left")
        .join(get_positions("listed", "list_pos"), COLLECTOR_RACE_KEY, "left")
        .join(get_positions("done", "done_pos"), COLLECTOR_RACE_KEY, "left")
        .join(
            handover.rows().groupBy(COLLECTOR_RACE_KEY).count(),
            COLLECTOR_RACE_KEY,
            "left",
        )
        .withColumns({"n_rows": zeroifnull("count"), "reopened": is_reopened})
        .drop("was_done", "count")
    )


def month_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed, completed and remaining races per month."""
    return checkpoints.month_progress(Inputs(spark, data_dir).saves)


def partial_csv_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore entry rows from partial CSV files, and quarantine invalid files and lines."""
    output_dir = output_folder(spark, output, "partial-restore")
    lines = materialize(
        partial_files.validate_lines(Inputs(spark, data_dir).partial_lines), "lines"
    )
    write_table(partial_files.filter_rejected_lines(lines), f"{output_dir}/quarantine")
    return partial_files.restore_entry_rows(lines)


def checkpoint_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find races marked done whose rows are missing, and stored rows not marked done."""
    inputs = Inputs(spark, data_dir)
    lane_key = ["file_month", *repair.ENTRY_KEY]
    valid_lines = partial_files.filter_valid_lines(
        partial_files.validate_lines(inputs.partial_lines)
    )
    stored_lanes = valid_lines.select(lane_key).unionByName(
        repair.filter_valid_rows(inputs.archive).select(lane_key)
    )
    states = materialize(
        checkpoints.race_states(get_latest_checkpoints(inputs.saves)), "race-states"
    )
    return checkpoints.reconcile(states, stored_lanes)
