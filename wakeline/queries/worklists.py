"""Jobs that determine which months, days, meetings, races and pages to collect."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import urls
from wakeline.inputs import Inputs
from wakeline.operators import calendar, discovery, link_graph
from wakeline.plans.day_scan import DayScan
from wakeline.queries import CURRENT_MONTH
from wakeline.queries.output import output_folder
from wakeline.sources.tables import write_table


def month_coverage(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Classify each calendar month as complete, partial or missing, and flag those to reopen."""
    inputs = Inputs(spark, data_dir).with_optional_history()
    months_df = calendar.build_month_calendar(spark, current_month)
    return calendar.month_coverage(months_df, inputs.archive, inputs.saves)


def next_month_plan(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the next month to collect and the number of months remaining."""
    inputs = Inputs(spark, data_dir).with_optional_history()
    months_df = calendar.build_month_calendar(spark, current_month)
    return calendar.next_month_plan(months_df, inputs.archive, inputs.saves)


def day_scan_plan(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """List the day indexes expected from the calendar and whether each has been fetched."""
    inputs = Inputs(spark, data_dir)
    months_df = calendar.build_month_calendar(spark, current_month)
    return calendar.day_scan_plan(months_df, inputs.attempts, inputs.site)


def month_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the meetings in each month's day indexes, in first-seen order."""
    day_indexes_df = discovery.parse_listing_pages(
        Inputs(spark, data_dir).attempts, urls.INDEX
    )
    return discovery.month_meetings(day_indexes_df)


def meeting_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race numbers on each meeting's result list."""
    result_lists_df = discovery.parse_listing_pages(
        Inputs(spark, data_dir).attempts, urls.RESULT_LIST
    )
    return discovery.meeting_races(result_lists_df)


def race_worklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each month's ordered list of races, with batch assignments and page URLs."""
    inputs = Inputs(spark, data_dir)
    races_df = discovery.race_worklist(DayScan(inputs.attempts).listings, inputs.site)
    return write_table(
        races_df, f"{output_folder(spark, output, 'worklist')}/worklist", "file_month"
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of listed races that need refetching, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    races_df = discovery.listed_races(DayScan(inputs.attempts).listings)
    return discovery.refetch_worklist(races_df, inputs.attempts, inputs.site)


def unlisted_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings with no usable result list; a month counts as complete without their races."""
    inputs = Inputs(spark, data_dir)
    listings = DayScan(inputs.attempts).listings
    return discovery.find_meetings_without_races(listings, inputs.attempts, inputs.site)


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link distance from a day index, or null if it is unreachable."""
    inputs = Inputs(spark, data_dir)
    return link_graph.link_depth(inputs.attempts, inputs.site)
