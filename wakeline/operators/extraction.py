"""Extract each section of the latest card and result pages into its own table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    posexplode,
    raise_error,
    row_number,
    when,
)

from wakeline.operators import sections
from wakeline.operators.ordering import latest_per_key
from wakeline.operators.pages import PAGE_VERSION, race_copies
from wakeline.operators.sections import Section
from wakeline.schemas import CARD_COLUMNS


def extract_latest_sections(
    fetches: DataFrame, *requested_sections: Section
) -> DataFrame:
    """Parse sections from the output of `race_copies`, keeping each page's latest version.

    If all sections belong to one page kind, the result is partitioned by race, so downstream
    per-race operations need no further shuffle.
    """
    page_keys = (
        ["race_id", "kind"]
        if len(sections.get_page_kinds(*requested_sections)) > 1
        else ["race_id"]
    )
    return latest_per_key(
        sections.read_sections(fetches, *requested_sections), page_keys, *PAGE_VERSION
    )


def _extract_race_section(attempts: DataFrame, section: Section) -> DataFrame:
    """Extract one section for each race.

    These tables have no error column, so a parse error fails the job and reports the race ID.
    """
    pages = extract_latest_sections(race_copies(attempts, section.kind), section)
    error = col(f"errors.{section.name}")
    failure = raise_error(concat_ws(": ", "race_id", error))
    records = when(error.isNull(), col(section.name)).otherwise(failure)
    return pages.select("race_id", records.alias(section.name))


def _extract_all_lanes(attempts: DataFrame, section: Section) -> DataFrame:
    lanes = _extract_race_section(attempts, section).select(
        "*", sections.explode_lanes()
    )
    return lanes.withColumn("row", sections.for_lane(section.name))


def _extract_populated_lanes(attempts: DataFrame, section: Section) -> DataFrame:
    is_populated = array_contains(f"{section.name}.waku", col("waku"))
    return (
        _extract_all_lanes(attempts, section)
        .where(is_populated)
        .select("race_id", "row.*")
    )


def card_lanes(attempts: DataFrame) -> DataFrame:
    """Return six rows per card, filling empty lanes with ''."""
    lanes = _extract_all_lanes(attempts, sections.ENTRANTS)
    return lanes.select(
        "race_id", "waku", *(f"row.{name}" for name in CARD_COLUMNS)
    ).fillna("")


def race_card(attempts: DataFrame) -> DataFrame:
    """Return each lane's racer, motor and boat."""
    return _extract_populated_lanes(attempts, sections.ENTRANTS)


def card_form_figures(attempts: DataFrame) -> DataFrame:
    """Return each lane's false and late starts, mean start timing, and racer/motor/boat rates."""
    return _extract_populated_lanes(attempts, sections.FORM)


def race_finish(attempts: DataFrame) -> DataFrame:
    """Return the rank and time of each lane that finished."""
    return _extract_populated_lanes(attempts, sections.FINISH)


def race_start(attempts: DataFrame) -> DataFrame:
    """Return each lane's start course and timing, with a flag for false and late starts."""
    return _extract_populated_lanes(attempts, sections.START)


def race_payouts_long(attempts: DataFrame) -> DataFrame:
    """Return one row per payout, including dead-heat payouts that the wide format omits."""
    payouts = _extract_race_section(attempts, sections.PAYOUTS).select(
        "race_id", posexplode("payouts")
    )
    seq = row_number().over(
        Window.partitionBy("race_id", "col.bet_type").orderBy("pos")
    )
    return payouts.select(
        "race_id", "col.bet_type", seq.alias("seq"), "col.combo", "col.amount"
    )


def race_payouts_wide(attempts: DataFrame) -> DataFrame:
    """Return one row per result page with the 14 payout columns."""
    return _extract_race_section(attempts, sections.PAYOUTS).select(
        "race_id", *sections.payout_columns()
    )


def race_conditions(attempts: DataFrame) -> DataFrame:
    """Return one row per result page with weather, water conditions and the winning move."""
    return _extract_race_section(attempts, sections.CONDITIONS).select(
        "race_id", "conditions.*"
    )
