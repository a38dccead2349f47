"""Discover the races to build: meetings from day indexes, and their races from result lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    inline,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from wakeline.functions import keys, urls
from wakeline.operators.ordering import bucket_of, running_totals
from wakeline.operators.pages import (
    PAGE_VERSION,
    get_latest_fetches,
    is_successful_fetch,
    with_hrefs,
)
from wakeline.operators.sections import RESULT_TABLES, Section, read_sections

# Patterns that extract meeting keys (preferring the result list pattern) and race keys from links.
MEETING_LINK_PATTERN = r"(?d)jcd=(\d{2}).*?hd=(\d{8})"
RESULT_LIST_LINK_PATTERN = r"(?d)resultlist\?.*?jcd=(\d{2}).*?hd=(\d{8})"
RACE_LINK_PATTERN = r"rno=(\d+)&jcd=(\d+)&hd=(\d+)"
MAX_RACE_NUMBER = 999_999_999

LISTING_SCHEMA = """url string, kind string, jcd string, hd string, fetched_at timestamp,
    page_id bigint, meetings array<struct<jcd: string, hd: string>>,
    race_numbers array<struct<rno: int, own_link: boolean>>"""


def _extract_meetings(hrefs_column: str) -> Column:
    def parse_meeting_link(href: Column) -> Column:
        preferred, fallback = (
            struct(
                regexp_extract(href, pattern, 1).alias("jcd"),
                regexp_extract(href, pattern, 2).alias("hd"),
            )
            for pattern in (RESULT_LIST_LINK_PATTERN, MEETING_LINK_PATTERN)
        )
        return when(href.rlike(RESULT_LIST_LINK_PATTERN), preferred).otherwise(fallback)

    return transform(
        F.filter(hrefs_column, lambda href: href.rlike(MEETING_LINK_PATTERN)),
        parse_meeting_link,
    )


def _extract_race_numbers(hrefs_column: str) -> Column:
    def parse_race_link(href: Column) -> Column:
        rno, jcd, hd = (
            regexp_extract(href, RACE_LINK_PATTERN, group) for group in (1, 2, 3)
        )
        is_same_meeting = (jcd == col("jcd")) & (hd == col("hd"))
        return struct(
            rno.try_cast("int").alias("rno"), is_same_meeting.alias("own_link")
        )

    races = transform(
        F.filter(hrefs_column, lambda href: href.rlike(RACE_LINK_PATTERN)),
        parse_race_link,
    )
    return F.filter(races, lambda race: race["rno"] <= MAX_RACE_NUMBER)


def parse_listing_pages(attempts: DataFrame, *kinds: str) -> DataFrame:
    """Extract meetings and race numbers from the latest day indexes and result lists.

    Use `kinds` to select only one of the two. These pages are few but polled often, so their
    fetches are deduplicated before parsing.
    """
    pages = with_hrefs(
        get_latest_fetches(attempts, *(kinds or (urls.INDEX, urls.RESULT_LIST)))
    )
    kind = col("kind")
    return pages.select(
        "url",
        kind,
        "jcd",
        "hd",
        *PAGE_VERSION,
        when(kind == urls.INDEX, _extract_meetings("hrefs")).alias("meetings"),
        when(kind == urls.RESULT_LIST, _extract_race_numbers("hrefs")).alias(
            "race_numbers"
        ),
    )


def month_meetings(listings: DataFrame) -> DataFrame:
    """Return the meetings linked from each month's day indexes, numbered in first-seen order.

    A month has at most 31 deduplicated indexes, which bounds the size of each window partition.
    """
    first_seen_window = Window.partitionBy("scan_month").orderBy("first_seen")
    return (
        listings.select(
            col("hd").alias("day"), posexplode("meetings").alias("pos", "meeting")
        )
        .select(keys.format_month("day").alias("scan_month"), "meeting.*", "day", "pos")
        .groupBy("scan_month", "jcd", "hd")
        .agg(F.min(struct("day", "pos")).alias("first_seen"))
        .select(
            "scan_month",
            "jcd",
            "hd",
            row_number().over(first_seen_window).alias("meeting_no"),
            (keys.format_month("hd") == col("scan_month")).alias("in_month"),
        )
    )


def meeting_races(listings: DataFrame) -> DataFrame:
    """Return the distinct race numbers across all pages of each meeting's result list.

    `own_link` is false if the number appears only in links to other venues or days.
    """
    return (
        listings.select("jcd", "hd", inline("race_numbers"))
        .groupBy("jcd", "hd", "rno")
        .agg(bool_or("own_link").alias("own_link"))
    )


def listed_races(listings: DataFrame) -> DataFrame:
    """Return the races of meetings that are linked from a day index of the same month."""
    meetings = month_meetings(listings).where("in_month")
    return (
        meeting_races(listings)
        .join(meetings, ["jcd", "hd"])
        .select(
            keys.race_id().alias("race_id"),
            col("scan_month").alias("file_month"),
            "jcd",
            "hd",
            "rno",
            "meeting_no",
        )
    )


def race_worklist(listings: DataFrame, site: str = urls.DEFAULT_SITE) -> DataFrame:
    """Return each month's races with their processing order, batch, and card and result URLs."""
    bucket = struct("meeting_no", bucket_of("rno"))
    races = running_totals(
        listed_races(listings), ["file_month"], bucket, ["rno"], work_no=lit(1)
    )
    return races.select(
        "race_id",
        "file_month",
        "jcd",
        "hd",
        "rno",
        "work_no",
        keys.batch_number(col("work_no")).alias("batch_no"),
        urls.race_url(urls.CARD, site).alias("card_url"),
        urls.race_url(urls.RESULT, site).alias("result_url"),
    )


def _filter_fetches_by_kind(attempts: DataFrame, *kinds: str) -> DataFrame:
    """Filter by the URL's page name, since a link's date or race number may not match a route."""
    kind = urls.page_name(col("url"))
    columns = [
        "url",
        *PAGE_VERSION,
        "http_status",
        "html",
        is_successful_fetch().alias("good"),
    ]
    return attempts.where(kind.isin(*kinds)).select(kind.alias("kind"), *columns)


def _find_urls_to_refetch(
    expected_urls: DataFrame, fetches: DataFrame, defect: Column
) -> DataFrame:
    """Return the expected URLs with no successful fetch, or whose latest one has a `defect`."""
    versioned_defect = struct(*PAGE_VERSION, defect.alias("defect"))
    history = fetches.groupBy("url").agg(
        count_distinct("page_id").alias("attempts"),
        F.max(struct(*PAGE_VERSION, "http_status")).alias("last"),
        F.max(when(col("good"), versioned_defect)).alias("copy"),
    )
    reason = (
        when(col("copy").isNotNull(), col("copy.defect"))
        .when(col("last").isNull(), "never_fetched")
        .when(col("last.http_status") == 404, "not_found")
        .otherwise("failed")
    )
    return (
        expected_urls.join(history, "url", "left")
        .select(
            *expected_urls.columns,
            reason.alias("reason"),
            zeroifnull("attempts").alias("attempts"),
            col("last.fetched_at").alias("last_fetched_at"),
        )
        .where(col("reason").isNotNull())
    )


def refetch_worklist(
    races: DataFrame, attempts: DataFrame, site: str = urls.DEFAULT_SITE
) -> DataFrame:
    """Return the pages of `races` that are missing or have no result yet, with the reason."""
    pages = [
        struct(
            urls.race_url(kind, site).alias("url"), "race_id", lit(kind).alias("kind")
        )
        for kind in (urls.CARD, urls.RESULT)
    ]
    table_count_section = Section("tables", urls.RESULT, RESULT_TABLES.count())
    fetches = read_sections(
        _filter_fetches_by_kind(attempts, urls.CARD, urls.RESULT), table_count_section
    )
    no_result = when((col("kind") == urls.RESULT) & (col("tables") == 0), "no_result")
    return _find_urls_to_refetch(
        races.select(inline(array(*pages))), fetches, no_result
    )


def find_meetings_without_races(
    listings: DataFrame, attempts: DataFrame, site: str = urls.DEFAULT_SITE
) -> DataFrame:
    """Return the meetings listed in their month's indexes that have no races, with the reason."""
    meetings = (
        month_meetings(listings)
        .where("in_month")
        .join(listings.where(size("race_numbers") > 0), ["jcd", "hd"], "left_anti")
        .select(col("scan_month").alias("file_month"), "jcd", "hd")
        .withColumn("url", urls.result_list_url("jcd", "hd", site))
    )
    return _find_urls_to_refetch(
        meetings, _filter_fetches_by_kind(attempts, urls.RESULT_LIST), lit("no_races")
    )
