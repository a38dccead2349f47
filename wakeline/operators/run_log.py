"""Build run log records and notification text. This module does not send anything."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    format_number,
    lit,
    substring,
    when,
    zeroifnull,
)

from wakeline.functions import keys, times
from wakeline.functions.text import or_blank, empty_to_null

EXIT_COMPLETE = 0
EXIT_FAILED = 1
EXIT_INCOMPLETE = 2
RUNNING, DONE, ERROR = "running", "done", "error"

# Maximum error message length, in characters, for log records and notifications.
LOG_ERROR_LENGTH = 500
NOTICE_ERROR_LENGTH = 300


def to_log_records(steps: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert run start and end steps to the run log schema."""
    month = times.format_month_title("file_month")
    outcome = (
        when(col("step") == "start", "started")
        .when(col("status") == DONE, "complete")
        .when(col("status") == RUNNING, "stopped early")
        .otherwise("failed")
    )
    return steps.select(
        "run_id",
        "step",
        concat_ws(" ", month, outcome).alias("title"),
        "status",
        month.alias("target_month"),
        zeroifnull("race_count").alias("race_count"),
        zeroifnull("row_count").alias("row_count"),
        "run_at",
        times.elapsed_minutes("started_at", "run_at").alias("elapsed_min"),
        or_blank(substring("error_text", 1, LOG_ERROR_LENGTH)).alias("error"),
        empty_to_null("repo_url").alias("repo_url"),
        *passthrough_cols,
    )


def _get_finished_runs(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Return finished runs. Runs with no monthly file count as failed, regardless of exit code."""
    exit_code = col("exit_code")
    succeeded = (
        exit_code.isin(EXIT_COMPLETE, EXIT_INCOMPLETE) & col("row_count").isNotNull()
    )
    status = when(exit_code == EXIT_COMPLETE, DONE).otherwise(RUNNING)
    return (
        runs.where(col("ended_at").isNotNull())
        .join(broadcast(summary), "file_month", "left")
        .withColumns(
            {
                "status": when(succeeded, status).otherwise(ERROR),
                "race_count": when(succeeded, col("race_count")),
                "row_count": when(succeeded, col("row_count")),
            }
        )
    )


def run_records(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Return a start record for every run and an end record for every finished run.

    `summary` is the output of `summaries.month_summary`, which has one row per month.
    """
    starts = runs.drop("error_text").withColumns(
        {"step": lit("start"), "status": lit(RUNNING), "run_at": col("started_at")}
    )
    ends = _get_finished_runs(runs, summary).withColumns(
        {"step": lit("end"), "run_at": col("ended_at")}
    )
    return to_log_records(starts.unionByName(ends, allowMissingColumns=True))


def run_notices(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Format the completion or error notification fields for each finished run."""
    failed = col("status") == ERROR
    excerpt = or_blank(substring("error_text", 1, NOTICE_ERROR_LENGTH))
    return _get_finished_runs(runs, summary).select(
        "run_id",
        when(failed, ERROR).otherwise(DONE).alias("kind"),
        keys.file_label("file_month").alias("file_label"),
        format_number("race_count", 0).alias("races_text"),
        format_number("row_count", 0).alias("rows_text"),
        when(failed, excerpt).alias("error_excerpt"),
        times.format_local_minute("ended_at").alias("footer"),
    )
