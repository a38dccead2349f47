"""Jobs that compute racer, venue and payout statistics from the archive."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import betting, racers, rivalry, venues
from wakeline.inputs import Inputs
from wakeline.queries.output import output_folder
from wakeline.sources.tables import write_table


def racer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the racer history table, with validity periods for each name, branch and grade."""
    history_df = racers.build_racer_history(Inputs(spark, data_dir).typed_entries)
    return write_table(
        history_df, f"{output_folder(spark, output, 'racer-history')}/racers"
    )


def racer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each racer's win rates and mean start timing, nationally and per venue."""
    return racers.compute_racer_record(Inputs(spark, data_dir).typed_entries)


def racer_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time racer form for each entry, using only data from before race day."""
    return racers.compute_racer_form(Inputs(spark, data_dir).typed_entries)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of racers."""
    return rivalry.compute_head_to_head(Inputs(spark, data_dir).typed_entries)


def racer_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for each racer, adjusted for opponent strength."""
    return rivalry.estimate_racer_strength(head_to_head(spark, data_dir))


def equipment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and rank motors and boats per venue and year."""
    return venues.compute_equipment_rates(Inputs(spark, data_dir).typed_entries)


def course_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the advantage of each start course by venue and grade, with subtotals."""
    return venues.compute_course_advantage(Inputs(spark, data_dir).typed_entries)


def winning_move_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of winning moves by venue and course."""
    return venues.compute_winning_move_mix(Inputs(spark, data_dir).typed_entries)


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of weather and wind on inside wins, winning times and payouts."""
    return venues.compute_weather_effect(Inputs(spark, data_dir).typed_entries)


def series_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each series of consecutive race days at a venue."""
    return venues.compute_series_standings(Inputs(spark, data_dir).typed_entries)


def flat_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns from staking 100 yen on the same combination in every race."""
    return betting.compute_flat_bet_returns(
        Inputs(spark, data_dir).winning_combinations
    )


def top_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest payouts per bet type, venue and year."""
    return betting.get_top_payouts(Inputs(spark, data_dir).winning_combinations)


def payout_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payouts per bet type and venue."""
    return betting.estimate_payout_quantiles(
        Inputs(spark, data_dir).winning_combinations
    )
