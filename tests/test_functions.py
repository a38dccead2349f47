"""Tests for the key, text and time column functions."""

import re
from calendar import monthrange
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import lit, timestamp_seconds

from tests.support.compare import collect_dicts
from wakeline.functions import keys, text, times, urls


def values(spark, *columns):
    aliased_columns = (
        column.alias(f"c{index}") for index, column in enumerate(columns)
    )
    return list(collect_dicts(spark.range(1).select(*aliased_columns))[0].values())


def test_date_pattern_matches_exactly_the_valid_dates():
    match_date = re.compile(keys.VALID_DATE_PATTERN).fullmatch
    candidate_dates = product((0, 1, 1900, 2000, 2023, 2024), range(100), range(100))
    leap_days = product(range(10_000), [2], [29])
    for year, month, day in (*candidate_dates, *leap_days):
        is_valid = (
            year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        )
        assert bool(match_date(f"{year:04}{month:02}{day:02}")) == is_valid


def test_race_id_zero_pads_race_number_without_truncating(spark):
    ids = (keys.race_id(lit("01"), lit("20240101"), lit(rno)) for rno in (7, 12, 1234))
    assert values(spark, *ids) == ["202401010107", "202401010112", "20240101011234"]


def test_is_page_url_uses_given_site(spark):
    url = lit("https://mirror.example/owpc/pc/race/index?hd=20240229")
    matches_mirror = urls.is_page_url(url, "https://mirror.example")
    assert values(spark, matches_mirror, urls.is_page_url(url)) == [True, False]


def test_batch_size_is_fifty_races(spark):
    assert values(spark, *(keys.batch_number(lit(n)) for n in (1, 50, 51, 101))) == [
        1,
        1,
        2,
        3,
    ]


def test_invalid_numeric_strings_cast_to_null(spark):
    samples = [
        lit(value) for value in ("007", ".125", "", "-1", " 1", "1\n", "１", "9" * 11)
    ]
    integers = values(spark, *map(text.to_integer, samples))
    decimals = values(
        spark, *(text.to_decimal(sample, "decimal(4,2)") for sample in samples)
    )
    assert integers == [7, *[None] * 7]
    assert decimals == [Decimal("7.00"), Decimal("0.13"), *[None] * 6]


def test_time_functions_ignore_session_time_zone(spark):
    start_ts = timestamp_seconds(lit(1_704_067_200))
    end_ts = timestamp_seconds(lit(1_704_067_203))
    assert values(
        spark,
        times.utc_date(start_ts).cast("string"),
        times.format_local_time(start_ts),
        times.elapsed_minutes(start_ts, end_ts),
        times.format_month_title(lit("2024-03")),
    ) == ["2024-01-01", "2024-01-01 09:00:00", Decimal("0.1"), "2024年3月"]
