"""Jobs that stream an input table into a live table and return the stored result.

Input files are read in place, in micro-batches of at most `batch_bytes`, and a later run with
the same `output` processes only new files. `landing` overrides the input table's default
location under `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.inputs import Inputs
from wakeline.queries.output import output_folder
from wakeline.sources.files import Folder
from wakeline.streaming.live_table import BATCH_BYTES, LiveTable
from wakeline.streaming.pages import (
    FetchHealth,
    PagePairing,
    RaceDiscovery,
    RaceEntries,
)
from wakeline.streaming.records import CleanArchive, MonthProgress


def _run_stream(
    table: LiveTable,
    data_dir: str,
    landing: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    landing = landing or Inputs(table.spark, data_dir).path(table.source)
    if not Folder(table.spark, landing).exists():
        raise FileNotFoundError(landing)
    table.catch_up(landing, batch_bytes)
    return table.read()


def stream_race_entries(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Update the entry table (six rows per race) as cards and results arrive independently."""
    root = output_folder(spark, output, "live-entries")
    venues_df = Inputs(spark, data_dir).venues
    return _run_stream(RaceEntries(spark, root, venues_df), data_dir, **source)


def stream_race_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Update the race list as day indexes and result lists arrive."""
    table = RaceDiscovery(spark, output_folder(spark, output, "live-races"))
    return _run_stream(table, data_dir, **source)


def stream_page_pairing(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Track races with a missing card or result, and measure the delay between the two."""
    table = PagePairing(spark, output_folder(spark, output, "live-pairing"))
    return _run_stream(table, data_dir, **source)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Incrementally count fetch attempts, throttling and failures per collector and hour."""
    table = FetchHealth(spark, output_folder(spark, output, "live-health"))
    return _run_stream(table, data_dir, **source)


def stream_month_progress(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Update each month's progress as checkpoint saves arrive."""
    table = MonthProgress(spark, output_folder(spark, output, "live-progress"))
    return _run_stream(table, data_dir, **source)


def stream_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, **source
) -> DataFrame:
    """Merge incoming month-file rows into the clean table, handling corrections and duplicates."""
    table = CleanArchive(spark, output_folder(spark, output, "live-archive"))
    return _run_stream(table, data_dir, **source)
