"""Unpivot the stored payout columns to one row per winning combination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from wakeline.schemas import BET_TYPES


def winning_combinations(races: DataFrame) -> DataFrame:
    """Explode payouts, given one entry row per race. Missing or non-numeric amounts are null."""
    bets = [
        struct(
            lit(bet_type).alias("bet_type"),
            split(combos_col, r"\|").alias("combos"),
            split(amounts_col, r"\|").alias("amounts"),
        )
        for bet_type, (_, combos_col, amounts_col) in BET_TYPES.items()
    ]
    amount = get("amounts", col("position"))
    return (
        races.select("race_id", inline(array(*bets)))
        .select("*", posexplode("combos").alias("position", "combo"))
        .where(col("combo") != "")
        .select(
            "race_id",
            "bet_type",
            (col("position") + 1).alias("seq"),
            "combo",
            when(amount.rlike(r"^[0-9]{1,18}\z"), amount.cast("bigint")).alias(
                "amount"
            ),
        )
    )
