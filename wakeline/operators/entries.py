"""Assemble the entry table: 37 columns, six rows per race."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when

from wakeline.functions import keys
from wakeline.functions.text import empty_to_null
from wakeline.functions.urls import CARD, RESULT
from wakeline.operators import sections
from wakeline.operators.pages import PAGE_VERSION, race_copies
from wakeline.operators.typed import typed_entries
from wakeline.schemas import (
    CARD_COLUMNS,
    CONDITION_COLUMNS,
    ENTRY_COLUMNS,
    FINISH_COLUMNS,
    PAYOUT_COLUMNS,
    RACE_COLUMNS,
    RESULT_COLUMNS,
    START_COLUMNS,
)


def filter_valid_venues(venues: DataFrame) -> DataFrame:
    """Broadcast the venues with a two-digit code. Codes are unique, so at most 100 rows remain."""
    return broadcast(venues.where(col("jcd").rlike(r"^[0-9]{2}\z")))


def read_races(attempts: DataFrame) -> DataFrame:
    """Return one row per race with its latest parsed `card` and `result`; either may be null.

    Equivalent to a full outer join of the latest cards and results, but needs only one shuffle.
    """

    def aggregate_latest_page(kind: str) -> Column:
        section_names = [
            section.name for section in sections.ENTRY_SECTIONS if section.kind == kind
        ]
        version = struct(*PAGE_VERSION).alias("version")
        error = coalesce(*(f"errors.{name}" for name in section_names)).alias("error")
        return F.max(when(col("kind") == kind, struct(version, error, *section_names)))

    pages = sections.read_sections(
        race_copies(attempts, CARD, RESULT), *sections.ENTRY_SECTIONS
    )
    return pages.groupBy("race_id").agg(
        aggregate_latest_page(CARD).alias("card"),
        aggregate_latest_page(RESULT).alias("result"),
    )


def assemble_entries(
    races: DataFrame, venues: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of `read_races` into six entry rows, without a shuffle.

    Missing values are filled with ''. The entry columns are followed by `extra_columns`, two flags
    that the entry schema omits (`st_flag` and `below_zero`), and the `error` of the first section
    of either page that failed to parse.
    """
    enriched_races = (
        races.withColumn("jcd", keys.venue_of("race_id"))
        .join(filter_valid_venues(venues), "jcd", "left")
        .select(
            "race_id",
            *extra_columns,
            keys.format_iso_date("race_id").alias("date"),
            "jcd",
            coalesce("venue", "jcd").alias("venue"),
            keys.number_of("race_id").alias("race_no"),
            "card.entrants",
            *(
                f"result.{name}"
                for name in ("finish", "start", "payouts", "conditions")
            ),
            coalesce("card.error", "result.error").alias("error"),
        )
        .select("*", *sections.payout_columns())
    )
    lanes = enriched_races.select("*", sections.explode_lanes()).withColumns(
        {
            "entrant": sections.for_lane("entrants"),
            "finisher": sections.for_lane("finish"),
            "starter": sections.for_lane("start"),
        }
    )
    return lanes.select(
        *RACE_COLUMNS,
        "waku",
        *(f"entrant.{column}" for column in CARD_COLUMNS),
        *(f"finisher.{column}" for column in FINISH_COLUMNS),
        *(f"starter.{column}" for column in START_COLUMNS),
        *PAYOUT_COLUMNS,
        *(f"conditions.{column}" for column in CONDITION_COLUMNS),
        *extra_columns,
        "starter.st_flag",
        "conditions.below_zero",
        "error",
    ).fillna("", [*CARD_COLUMNS, *RESULT_COLUMNS])


def race_entries(attempts: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the entries of every race with a card or result page, plus a nullable `error`."""
    return assemble_entries(read_races(attempts), venues).select(
        *ENTRY_COLUMNS, "error"
    )


def failed_races(entries: DataFrame) -> DataFrame:
    """Return the races to quarantine because a page did not parse in full, with the error."""
    return entries.where(col("error").isNotNull()).select("race_id", "error").distinct()


def typed_race_entries(attempts: DataFrame, venues: DataFrame) -> DataFrame:
    """Return `race_entries` with typed columns. `st_flag` is F, L or null, and `temp` is signed."""
    entries = typed_entries(
        assemble_entries(read_races(attempts), venues), "st_flag", "below_zero", "error"
    )
    signed_temp = when(col("below_zero"), -col("temp")).otherwise(col("temp"))
    return entries.withColumns(
        {"temp": signed_temp, "st_flag": empty_to_null("st_flag")}
    ).drop("below_zero")
