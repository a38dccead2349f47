"""Build URLs for the four page types from keys, and parse keys from URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from wakeline.functions.keys import VALID_DATE_PATTERN, day_of, number_of, venue_of

DEFAULT_SITE = "https://www.sixlane.example"
RACE_PATH = "/owpc/pc/race/"

INDEX = "index"
RESULT_LIST = "resultlist"
CARD = "racelist"
RESULT = "raceresult"
OTHER = "other"

_NUMBER_PATTERN = "[1-9][0-9]{0,8}"
_DAY_PATTERN = f"hd={VALID_DATE_PATTERN}"
_MEETING_PATTERN = f"jcd=[0-9]{{2}}&{_DAY_PATTERN}"
_QUERY_PATTERNS = {
    INDEX: _DAY_PATTERN,
    RESULT_LIST: f"{_MEETING_PATTERN}(?:&page={_NUMBER_PATTERN})?",
    CARD: f"rno={_NUMBER_PATTERN}&{_MEETING_PATTERN}",
    RESULT: f"rno={_NUMBER_PATTERN}&{_MEETING_PATTERN}",
}


def page_prefix(kind: str, site: str = DEFAULT_SITE) -> str:
    return f"{site}{RACE_PATH}{kind}?"


def index_url(hd: Column | str, site: str = DEFAULT_SITE) -> Column:
    return concat(lit(f"{page_prefix(INDEX, site)}hd="), hd)


def result_list_url(
    jcd: Column | str, hd: Column | str, site: str = DEFAULT_SITE
) -> Column:
    return concat(lit(f"{page_prefix(RESULT_LIST, site)}jcd="), jcd, lit("&hd="), hd)


def race_url(kind: str, site: str = DEFAULT_SITE) -> Column:
    """Build the race card or result URL from the `race_id` column."""
    rno, jcd, hd = (extract("race_id") for extract in (number_of, venue_of, day_of))
    prefix = lit(f"{page_prefix(kind, site)}rno=")
    return concat(prefix, rno.cast("string"), lit("&jcd="), jcd, lit("&hd="), hd)


def is_page_url(url: Column, site: str = DEFAULT_SITE) -> Column:
    """Check whether the full URL matches one of the four page types."""
    page_pattern = "|".join(
        rf"{kind}\?{query}" for kind, query in _QUERY_PATTERNS.items()
    )
    return url.rlike(rf"^{re.escape(site + RACE_PATH)}(?:{page_pattern})\z")


def page_name(url: Column) -> Column:
    return substring_index(substring_index(url, "?", 1), "/", -1)


def get_query_param(url: Column, name: str) -> Column:
    """Return the value of a query parameter in a page URL, or null if it is absent."""
    value = substring_index(substring_index(url, f"{name}=", -1), "&", 1)
    return when(url.contains(f"{name}="), value)
