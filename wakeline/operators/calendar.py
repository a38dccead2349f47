"""Build the collection calendar and report its coverage by month and day.

Months are formatted as yyyy-MM. The calendar's size is independent of data volume, so tables with
one row per month or day are safe to broadcast or collect.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    day,
    explode,
    last_day,
    lit,
    sequence,
    struct,
    translate,
    when,
    zeroifnull,
)

from wakeline.functions import urls
from wakeline.functions.text import empty_to_null
from wakeline.functions.times import LOCAL_UTC_OFFSET_HOURS
from wakeline.operators.checkpoints import month_progress
from wakeline.operators.pages import is_successful_fetch
from wakeline.sources.tables import create_literal_df

FIRST_MONTH = "2023-01"


def month_name(year: int, month: int) -> str:
    if not (1 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"no such month: year {year}, month {month}")
    return f"{year:04d}-{month:02d}"


def get_current_month() -> str:
    return f"{datetime.now(timezone(timedelta(hours=LOCAL_UTC_OFFSET_HOURS))):%Y-%m}"


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return the months from `start_month` to `end_month`, inclusive."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (start_month, end_month)
    )
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [month_name(index // 12, index % 12 + 1) for index in month_indices]


def build_month_calendar(
    spark: SparkSession, end_month: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    return create_literal_df(
        spark, zip(month_range(start_month, end_month)), "file_month string"
    )


def day_scan_plan(
    months: DataFrame, attempts: DataFrame, site: str = urls.DEFAULT_SITE
) -> DataFrame:
    """Return the index page URL and its fetch status for every day in `months`."""
    first_day = concat("file_month", lit("-01")).cast("date")
    hd = translate(col("day").cast("string"), "-", "")
    days = months.withColumn(
        "day", explode(sequence(first_day, last_day(first_day)))
    ).select(
        hd.alias("hd"),
        "file_month",
        day(last_day("day")).alias("days_in_month"),
        urls.index_url(hd, site).alias("url"),
    )
    fetch_stats = (
        attempts.where(col("url").startswith(urls.page_prefix(urls.INDEX, site)))
        .groupBy("url")
        .agg(
            count_distinct("page_id").alias("attempts"),
            bool_or(is_successful_fetch()).alias("good"),
        )
    )
    status = when(col("good"), "landed").when(col("attempts") > 0, "failed")
    return days.join(fetch_stats, "url", "left").select(
        *days.columns,
        zeroifnull("attempts").alias("attempts"),
        status.otherwise("never_fetched").alias("status"),
    )


def month_storage_status(
    months: DataFrame, archive: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Add `archived` and `checkpointed` flags to each month."""
    for flag, df in {"archived": archive, "checkpointed": checkpoints}.items():
        stored_months = df.select("file_month").distinct().withColumn(flag, lit(True))
        months = months.join(broadcast(stored_months), "file_month", "left")
    return months.fillna(False)


def month_coverage(
    months: DataFrame, archive: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Classify each month as complete, partial or missing.

    `reopen` flags archived months that still have pending races.
    """
    remaining = month_progress(checkpoints).select("file_month", "remaining")
    status = when(col("archived"), "complete").when(col("checkpointed"), "partial")
    return (
        month_storage_status(months, archive, checkpoints)
        .join(remaining, "file_month", "left")
        .select(
            "file_month",
            status.otherwise("missing").alias("status"),
            "remaining",
            (col("archived") & (zeroifnull("remaining") > 0)).alias("reopen"),
        )
    )


def next_month_plan(
    months: DataFrame, archive: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return one row with the earliest unarchived month, its resume flag and overall totals."""
    is_pending = ~col("archived")
    next_month = F.min(when(is_pending, struct("file_month", "checkpointed")))
    archive_stats = archive.agg(
        count_distinct(empty_to_null("race_id")).alias("stored_races")
    )
    return (
        month_storage_status(months, archive, checkpoints)
        .unionByName(archive_stats, allowMissingColumns=True)
        .agg(
            next_month["file_month"].alias("next_month"),
            coalesce(next_month["checkpointed"], lit(False)).alias("resume"),
            count_if(is_pending).cast("int").alias("remaining_months"),
            count("file_month").cast("int").alias("total_months"),
            F.max("stored_races").alias("stored_races"),
        )
    )
