"""Betting payout statistics, computed from the output of `payouts.winning_combinations`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    percentile_approx,
    row_number,
    try_sum,
)

from wakeline.analytics.starts import label_subtotals
from wakeline.functions import keys
from wakeline.operators.ordering import top_per_key

# Payouts are quoted in yen for a stake of this size.
STAKE = 100
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most 1/2000 of the group's row count.
QUANTILE_ACCURACY = 2_000


def _get_paid_combinations(combinations_df: DataFrame) -> DataFrame:
    paid_df = combinations_df.where(col("amount").isNotNull())
    return paid_df.withColumn("jcd", keys.venue_of("race_id"))


def compute_flat_bet_returns(combinations_df: DataFrame) -> DataFrame:
    """Compute hit and return rates for betting on the same combination in every race at a venue."""
    wins_df = (
        _get_paid_combinations(combinations_df)
        .where(col("combo").rlike(r"^[-=1-6]+\z"))
        .groupBy("race_id", "jcd", "bet_type", "combo")
        .agg(min_by("amount", "seq").alias("amount"))
    )
    # Flag exactly one row per race and bet type, so summing the flags counts distinct races.
    race_window = Window.partitionBy("race_id", "bet_type").orderBy("combo")
    flagged_df = wins_df.withColumn("marks_race", row_number().over(race_window) == 1)
    race_count = F.sum("marks").over(Window.partitionBy("jcd", "bet_type"))
    return (
        flagged_df.groupBy("jcd", "bet_type", "combo")
        .agg(
            count_if("marks_race").alias("marks"),
            count("*").alias("hits"),
            try_sum("amount").alias("returned"),
        )
        .select(
            "jcd", "bet_type", "combo", race_count.alias("races"), "hits", "returned"
        )
        .withColumn("hit_rate", col("hits") / col("races"))
        .withColumn("return_rate", col("returned") / (col("races") * STAKE))
    )


def get_top_payouts(combinations_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest payouts for each venue, year and bet type."""
    group_keys = ["jcd", "race_year", "bet_type"]
    paid_df = _get_paid_combinations(combinations_df).withColumn(
        "race_year", keys.year_month_partitions()["year"]
    )
    top_df = top_per_key(
        paid_df, group_keys, [desc("amount"), "race_id", "seq"], top_n, "standing"
    )
    return top_df.select(*group_keys, "standing", "race_id", "combo", "amount")


def estimate_payout_quantiles(combinations_df: DataFrame) -> DataFrame:
    """Estimate median and upper payout quantiles for each bet type, per venue and overall."""
    approx_quantiles = percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _get_paid_combinations(combinations_df)
        .groupingSets([["bet_type", "jcd"], ["bet_type"]], "bet_type", "jcd")
        .agg(count("*").alias("entries"), approx_quantiles.alias("estimates"))
        .select(
            "bet_type",
            label_subtotals("jcd"),
            "entries",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
