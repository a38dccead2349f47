"""Race IDs and the labels derived from them.

A meeting is keyed by venue `jcd` and day `hd` (yyyyMMdd); a race adds the race number `rno`.
The race ID concatenates day, venue and number, so the month can be derived from the ID alone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    lit,
    substr,
    substring,
    translate,
    when,
)

BATCH_SIZE = 50

# Matches exactly the valid yyyyMMdd dates, so a single regex can validate a whole key.
_NON_LEAP_MONTH_DAY = (
    "(?!0229|0230|0[2469]31|1131)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
)
_MULTIPLE_OF_4 = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}{_MULTIPLE_OF_4}|{_MULTIPLE_OF_4}00)"
VALID_DATE_PATTERN = f"(?:(?!0000)[0-9]{{4}}{_NON_LEAP_MONTH_DAY}|{_LEAP_YEAR}0229)"


def race_id(
    jcd: Column | str = "jcd", hd: Column | str = "hd", rno: Column | str = "rno"
) -> Column:
    """Build the race ID. The race number is zero-padded to two digits and never truncated."""
    number = col(rno) if isinstance(rno, str) else rno
    return concat(hd, jcd, when(number < 10, "0").otherwise(""), number.cast("string"))


def day_of(race: Column | str) -> Column:
    return substring(race, 1, 8)


def venue_of(race: Column | str) -> Column:
    return substring(race, 9, 2)


def number_of(race: Column | str) -> Column:
    return substr(race, lit(11)).try_cast("int")


def parse_date(day_or_race: Column | str) -> Column:
    """Parse the date from a yyyyMMdd string or a race ID. Invalid dates become null."""
    return format_iso_date(day_or_race).try_cast("date")


def format_iso_date(day_or_race: Column | str) -> Column:
    return concat(format_month(day_or_race), lit("-"), substring(day_or_race, 7, 2))


def format_month(day_or_race: Column | str) -> Column:
    """Format the month as yyyy-MM."""
    return concat(substring(day_or_race, 1, 4), lit("-"), substring(day_or_race, 5, 2))


def year_month_partitions(race: Column | str = "race_id") -> dict[str, Column]:
    """Return the year and month columns for tables partitioned by race date."""
    return {
        "year": substring(race, 1, 4).cast("int"),
        "month": substring(race, 5, 2).cast("int"),
    }


def file_label(file_month: Column | str) -> Column:
    """Format a month such as 2024-03 as 2024_03."""
    return translate(file_month, "-", "_")


def batch_number(position: Column) -> Column:
    """Map positions 1 to 50 to batch 1, the next 50 to batch 2, and so on."""
    return ceil(position / BATCH_SIZE).cast("int")
