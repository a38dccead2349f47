"""Timestamp arithmetic and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_dt_interval,
    substring,
    substring_index,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

# Races are run, and logs are read, in Japan Standard Time.
LOCAL_UTC_OFFSET_HOURS = 9


def epoch_hour(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / 3600)


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(epoch_hour(timestamp) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return _micros_between(start, end) / 1e6


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return elapsed minutes, rounded half up to one decimal place using exact arithmetic."""
    return (_micros_between(start, end).cast("decimal(20,0)") / 60_000_000).cast(
        "decimal(12,1)"
    )


def format_local_time(timestamp: Column | str) -> Column:
    """Format a timestamp in local time as yyyy-MM-dd HH:mm:ss."""
    epoch = lit(f"1970-01-01 {LOCAL_UTC_OFFSET_HOURS:02d}:00:00").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=unix_seconds(timestamp))).cast("string")


def format_local_minute(timestamp: Column | str) -> Column:
    """Format a timestamp in local time to the minute, e.g. 2024-03-05 10:07 JST."""
    return concat(substring_index(format_local_time(timestamp), ":", 2), lit(" JST"))


def format_month_title(file_month: Column | str) -> Column:
    """Format a month such as 2024-03 as 2024年3月."""
    year = substring(file_month, 1, 4)
    month = substring(file_month, 6, 2).try_cast("int")
    return format_string("%s年%d月", year, month)
