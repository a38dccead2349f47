"""Helpers for resolving output paths and writing job results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import keys
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import write_table

log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    folder = str(output) if output else create_scratch_folder(spark, job_name).path
    log.info("%s writes to %s", job_name, folder)
    return folder


def write_by_race_month(df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by race year and month, then read it back."""
    stored_df = write_table(
        df.withColumns(keys.year_month_partitions()), path, "year", "month"
    )
    return stored_df.drop("year", "month")


def report(summary_df: DataFrame, path: str) -> None:
    """Write a small summary table and log each of its rows."""
    for row in write_table(summary_df, path).collect():
        log.info("%s: %s", path.rpartition("/")[2], row.asDict())
