"""Score race cards with a saved model. The model directory holds all required artifacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.functions import keys
from wakeline.functions.text import to_integer
from wakeline.models.features import (
    MOTOR_HISTORY,
    RACER_HISTORY,
    VENUE_HISTORY,
    with_history_features,
)
from wakeline.models.finish_order import (
    PlaceModel,
    group_into_races,
    predict_win_probabilities,
)

_CARD_HISTORY_GROUPS = (RACER_HISTORY, VENUE_HISTORY)


def _mask_unavailable_features(entries: DataFrame) -> DataFrame:
    """Set the wind speed and motor history features to null.

    Race cards have no weather data, and a new season's motors have no history. Both are masked
    in training and scoring so that the model does not depend on them.
    """
    null_double = lit(None).cast("double")
    return entries.withColumns(
        dict.fromkeys(["wind_speed", *MOTOR_HISTORY.measures], null_double)
    )


def train_and_save(entries: DataFrame, path: str) -> None:
    """Train the win model and save it with history features as of the last training race."""
    features_df = _mask_unavailable_features(
        with_history_features(entries, *_CARD_HISTORY_GROUPS)
    )
    PlaceModel.fit(group_into_races(features_df, "rank")).save(f"{path}/win")
    for group in _CARD_HISTORY_GROUPS:
        group.overall(entries).write.parquet(f"{path}/{group.name}_records")


def score_cards(card_lanes: DataFrame, path: str) -> DataFrame:
    """Predict a win probability for each row of `extraction.card_lanes`."""
    entries = card_lanes.select(
        "race_id",
        keys.parse_date("race_id").alias("date"),
        keys.venue_of("race_id").alias("jcd"),
        *(to_integer(col(name)).alias(name) for name in ("waku", "reg_no")),
        "grade",
        col("reg_no").alias("printed_reg_no"),
    )
    for group in _CARD_HISTORY_GROUPS:
        history = entries.sparkSession.read.parquet(f"{path}/{group.name}_records")
        entries = group.attach(entries, history)
    races = group_into_races(_mask_unavailable_features(entries), "printed_reg_no")
    predictions = predict_win_probabilities(races, PlaceModel.load(f"{path}/win"))
    return predictions.withColumnRenamed("printed_reg_no", "reg_no")
