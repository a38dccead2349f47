"""Compute each fetched page's shortest link distance from a day index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    transform,
    try_add,
    when,
)

from wakeline.functions import urls
from wakeline.operators.hot_keys import salted_join
from wakeline.operators.pages import get_latest_hrefs
from wakeline.sources.scratch import WorkingTable, materialize


def link_depth(attempts: DataFrame, site: str = urls.DEFAULT_SITE) -> DataFrame:
    """Return the link `depth` of the latest version of each page, or null if it is unreachable.

    Each iteration propagates depths from the pages whose depth just improved. A page with only
    one inbound link also uses pointer jumping: it keeps a shortcut to an ancestor that doubles in
    length with each iteration. A paginated list of n pages thus takes about log n iterations, not n.
    """
    links = materialize(_extract_outgoing_links(attempts, site), "links")
    state_table = WorkingTable("link-depth")
    pages = state_table.save(_build_initial_state(links))
    while not pages.where("improved").isEmpty():
        pages = state_table.save(_propagate_depths(pages, links))
    return pages.select("url", "kind", "depth")


def _extract_outgoing_links(attempts: DataFrame, site: str) -> DataFrame:
    def to_absolute_url(href: Column) -> Column:
        return when(href.startswith("/"), concat(lit(site), href)).otherwise(href)

    targets = array_except(transform("hrefs", to_absolute_url), array("url"))
    return get_latest_hrefs(attempts).select("url", "kind", targets.alias("targets"))


def _build_initial_state(links: DataFrame) -> DataFrame:
    single_parent_urls = (
        links.select(col("url").alias("source"), explode("targets").alias("url"))
        .groupBy("url")
        .agg(F.min("source").alias("source"), count("*").alias("sources"))
        .where(col("sources") == 1)
    )
    is_index = col("kind") == urls.INDEX
    return links.join(single_parent_urls, "url", "left").select(
        "url",
        "kind",
        when(is_index, 0).alias("depth"),
        is_index.alias("improved"),
        when(~is_index, col("source")).alias("ancestor"),
        lit(1).cast("bigint").alias("hops"),
    )


def _propagate_depths(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Update each page to its minimum candidate depth and extend its ancestor shortcut."""
    link_candidates = (
        pages.where("improved")
        .join(links, "url")
        .select(explode("targets").alias("url"), (col("depth") + 1).alias("offer"))
    )
    ancestors = pages.select("url", "depth", "ancestor", "hops")
    ancestors = ancestors.toDF("ancestor", "its_depth", "next_ancestor", "next_hops")
    # The join key is skewed: all pages of a long paginated list converge on the same ancestor.
    descendants = pages.select("url", "ancestor", "hops").where("ancestor IS NOT NULL")
    shortcut_candidates = salted_join(
        descendants, ancestors, "ancestor", spread_by="url"
    ).selectExpr("url", "int(its_depth + hops) AS offer", "next_ancestor", "next_hops")
    best_candidates = (
        link_candidates.unionByName(shortcut_candidates, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("offer", "next_ancestor", "next_hops")
            )
        )
    )
    new_depth = least("depth", "offer")
    extra_hops = when(col("next_ancestor").isNotNull(), col("next_hops")).otherwise(0)
    return pages.join(best_candidates, "url", "left").select(
        "url",
        "kind",
        new_depth.alias("depth"),
        (~new_depth.eqNullSafe(col("depth"))).alias("improved"),
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        # In an unreachable cycle, the hop count grows without bound and could overflow.
        try_add("hops", extra_hops).alias("hops"),
    )
