"""Data quality checks on parsed pages: layout changes, parse failures and revised results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from wakeline.functions.markup import REPLACEMENT_CHAR
from wakeline.functions.selectors import SPAN, extract_fields, with_class
from wakeline.functions.text import true_condition_names, or_blank
from wakeline.functions.times import epoch_hour
from wakeline.functions.urls import CARD, RESULT
from wakeline.operators import sections
from wakeline.operators.extraction import extract_latest_sections
from wakeline.operators.ordering import latest_per_key, with_previous
from wakeline.operators.pages import PAGE_VERSION, race_copies
from wakeline.operators.sections import ENTRY_SECTIONS, RESULT_TABLES, Section
from wakeline.sources.scratch import materialize

# Start and end offsets of the page and of the elements that contain its sections.
_CARD_LAYOUT = Section(
    "card", CARD, extract_fields(page=SPAN, rows=sections.ENTRANT_ROWS.each(SPAN))
)
_RESULT_LAYOUT = Section(
    "result",
    RESULT,
    extract_fields(
        page=SPAN,
        tables=RESULT_TABLES.each(SPAN),
        readings=with_class("div", sections.WEATHER_BLOCK_CLASS).each(SPAN),
    ),
)


def layout_issues(attempts: DataFrame) -> DataFrame:
    """Check card and result pages for incomplete data, returning one row per page and issue."""
    html = col("html")
    is_card = col("kind") == CARD
    # The substring check is cheaper than the regex and short-circuits for almost every page.
    is_complete = html.contains("</html>") | html.rlike("(?i)</html>")
    fetches = race_copies(attempts, CARD, RESULT).withColumn("cut_off", ~is_complete)
    entrant_count = when(is_card, size(array_distinct("lanes.waku")))
    table_count = when(~is_card, size("result.tables"))
    readings = array(*(f"conditions.{name}" for name in sections.WEATHER_BLOCKS))
    issues = true_condition_names(
        cut_off=col("cut_off"),
        no_entrants=entrant_count == 0,
        few_entrants=entrant_count.between(1, 5),
        no_tables=table_count == 0,
        few_tables=table_count.between(1, 2),
        no_finish=(table_count > 0) & (size("finish") == 0),
        no_start=(table_count > 0) & (size("start") == 0),
        no_payouts=(table_count > 0) & (size("payouts") == 0),
        weather_gap=(table_count > 0) & array_contains(readings, ""),
    )
    result_sections = (section for section in ENTRY_SECTIONS if section.kind == RESULT)
    parsed = sections.read_sections(
        fetches, sections.FILLED_LANES, *result_sections, _RESULT_LAYOUT
    )
    pages = latest_per_key(
        parsed.withColumn("issues", issues), ["race_id", "kind"], *PAGE_VERSION
    )
    return pages.select("page_id", explode("issues").alias("issue"), "race_id")


def section_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the parse status of each section of each card and result page.

    A section is `failed` if parsing raised an error, if it contains undecodable text, or if the
    page is truncated inside it; it is `missing` if the page lacks it. `records` holds whatever was
    extracted, as JSON, and the page's other sections are parsed as usual.
    """

    def build_outcome(
        name: str, layout_column: str, spans: Column, records: Column
    ) -> Column:
        return struct(
            lit(name).alias("section"),
            (size(spans) > 0).alias("found"),
            array_contains(spans["stop"], col(f"{layout_column}.page.stop")).alias(
                "unclosed"
            ),
            col(f"errors.{name}").alias("raised"),
            size(records).alias("record_count"),
            to_json(records).alias("records"),
        )

    def build_table_outcome(name: str, table_index: int) -> Column:
        return build_outcome(
            name, "result", F.slice("result.tables", table_index + 1, 1), col(name)
        )

    has_conditions = (size("result.readings") > 0) | (col("conditions.kimari_te") != "")
    conditions = when(has_conditions, array("conditions")).otherwise(array())
    card_outcomes = array(
        build_outcome("entrants", "card", col("card.rows"), col("entrants"))
    )
    result_outcomes = array(
        build_table_outcome("finish", sections.FINISH_TABLE),
        build_table_outcome("start", sections.START_TABLE),
        build_table_outcome("payouts", sections.PAYOUT_TABLE),
        build_outcome("conditions", "result", col("result.readings"), conditions),
    )
    error = coalesce(
        "raised",
        when(col("records").contains(REPLACEMENT_CHAR), "some text cannot be decoded"),
        when(col("unclosed"), "the page ends inside the section"),
    )
    status = (
        when(error.isNotNull(), "failed").when(col("found"), "ok").otherwise("missing")
    )
    fetches = race_copies(attempts, CARD, RESULT)
    return (
        extract_latest_sections(fetches, *ENTRY_SECTIONS, _CARD_LAYOUT, _RESULT_LAYOUT)
        .select(
            "*",
            inline(when(col("kind") == CARD, card_outcomes).otherwise(result_outcomes)),
        )
        .withColumns({"status": status, "error": error})
        .select(
            "page_id",
            "section",
            "race_id",
            "status",
            "error",
            "record_count",
            "records",
        )
    )


def _find_refetched_results(attempts: DataFrame) -> DataFrame:
    """Find the result URLs with more than one HTTP 200 response, without reading the HTML."""
    return (
        attempts.where((col("kind") == RESULT) & (col("http_status") == 200))
        .groupBy("url")
        .agg((F.min("page_id") < F.max("page_id")).alias("refetched"))
        .where("refetched")
    )


def result_revisions(attempts: DataFrame) -> DataFrame:
    """Return the lanes whose rank or time changed between consecutive versions of a result page."""
    refetched_urls = materialize(_find_refetched_results(attempts), "refetched-results")
    fetches = race_copies(attempts.join(refetched_urls, "url", "left_semi"), RESULT)
    finishes = sections.read_sections(fetches, sections.FINISH)
    finishes = finishes.select("race_id", *PAGE_VERSION, "finish").distinct()
    lagged_finishes = with_previous(
        finishes, ["race_id"], epoch_hour("fetched_at"), PAGE_VERSION, ["finish"]
    )
    old = sections.for_lane("previous.finish")
    new = sections.for_lane("finish")
    return (
        lagged_finishes.where(col("finish") != col("previous.finish"))
        .select("*", sections.explode_lanes())
        .select(
            "page_id",
            "waku",
            "race_id",
            "fetched_at",
            or_blank(old["rank"]).alias("old_rank"),
            or_blank(new["rank"]).alias("new_rank"),
            or_blank(old["result_time"]).alias("old_time"),
            or_blank(new["result_time"]).alias("new_time"),
        )
        .where(
            (col("old_rank") != col("new_rank")) | (col("old_time") != col("new_time"))
        )
    )
