"""From fetch attempts to pages: route each url and keep its current copy.

Most urls have one good copy, and what is read from a page is a small part of it. Pages are
therefore read where they are scanned, and only the extract is shuffled to choose the current
copy. That choice starts before the shuffle, which disarms urls fetched over and over.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, posexplode, when

from wakeline.functions import keys, urls
from wakeline.functions.selectors import Elements, pick
from wakeline.operators.ordering import latest_per_key
from wakeline.session import use_small_batches

PAGE_VERSION = ("fetched_at", "page_id")


def with_route(rows: DataFrame, site: str = urls.SITE) -> DataFrame:
    """Add the url's `kind`, `jcd`, `hd`, `rno`, `sheet` and `race_id`; null where it has none."""
    url = col("url")
    is_page = col("_is_page")
    jcd, hd, rno, page = (
        urls.parameter(url, name) for name in ("jcd", "hd", "rno", "page")
    )
    is_list = is_page & (urls.page_name(url) == urls.RESULT_LIST)
    route = {
        "kind": when(is_page, urls.page_name(url)).otherwise(urls.OTHER),
        "jcd": when(is_page, jcd),
        "hd": when(is_page, hd),
        "rno": when(is_page, rno.try_cast("int")),
        "sheet": when(is_list, coalesce(page.try_cast("int"), lit(1))),
    }
    routed = rows.withColumn("_is_page", urls.is_page_url(url, site)).withColumns(route)
    return routed.withColumn("race_id", keys.race_id()).drop("_is_page")


def is_good_copy() -> Column:
    return (col("http_status") == 200) & col("html").isNotNull()


def good_copies(attempts: DataFrame, *kinds: str) -> DataFrame:
    """The attempts that brought a page, of these kinds or of any.

    If the table is divided by kind as `page_kind`, the other kinds are not opened at all.
    """
    copies = attempts.where(is_good_copy())
    if kinds and "page_kind" in attempts.columns:
        copies = copies.where(col("page_kind").isin(*kinds))
    return copies.where(col("kind").isin(*kinds)) if kinds else copies


def about_months(attempts: DataFrame, months: Collection[str]) -> DataFrame:
    """The attempts whose url names a day of these months, as a filter that reaches the scan.

    If the table is divided by that month as `page_month`, the other months are not opened at all.
    """
    if "page_month" in attempts.columns:
        return attempts.where(col("page_month").isin(*months))
    tests = (col("url").contains(f"hd={month.replace('-', '')}") for month in months)
    return attempts.where(reduce(or_, tests, lit(False)))


def current_copies(attempts: DataFrame, *kinds: str) -> DataFrame:
    """The latest good copy of each url. A later failure does not withdraw it."""
    return latest_per_key(good_copies(attempts, *kinds), ["url"], *PAGE_VERSION)


def race_copies(attempts: DataFrame, *kinds: str) -> DataFrame:
    """All good copies of cards, of results, or of both, with the race that each is about."""
    return good_copies(attempts, *kinds).select(
        "race_id", "kind", *PAGE_VERSION, "html"
    )


def current_pages(attempts: DataFrame) -> DataFrame:
    """The current copy of each url, and how many good copies it has had."""
    copies = (
        good_copies(attempts)
        .groupBy("url")
        .agg(count_distinct("page_id").alias("copies"))
    )
    current = current_copies(attempts).select("url", "page_id", "fetched_at", "html")
    return current.join(copies, "url")


def with_hrefs(pages: DataFrame) -> DataFrame:
    """Replace `html` with `hrefs`, the page's link targets in document order."""
    use_small_batches(pages.sparkSession)
    links = Elements("a", "href")
    return pages.withColumn(
        "hrefs", pick("html", links.each(links.value_of("href")))
    ).drop("html")


def current_hrefs(attempts: DataFrame) -> DataFrame:
    """The `url`, `kind`, `page_id` and `hrefs` of every current page.

    Cards and results are many and seldom repeated, so they are read before the shuffle. The other
    pages are few and are polled often, so they are reduced first.
    """
    copies = good_copies(attempts).select("url", "kind", *PAGE_VERSION, "html")
    is_race = col("kind").isin(urls.CARD, urls.RESULT)
    races = latest_per_key(with_hrefs(copies.where(is_race)), ["url"], *PAGE_VERSION)
    return races.union(
        with_hrefs(latest_per_key(copies.where(~is_race), ["url"], *PAGE_VERSION))
    )


def page_links(attempts: DataFrame) -> DataFrame:
    """One row per link of each current page."""
    links = current_hrefs(attempts).select(
        "*", posexplode("hrefs").alias("position", "href")
    )
    return links.select(
        "page_id", (col("position") + 1).alias("link_no"), "url", "href"
    )
