"""Jobs that train a model on earlier races and apply it to later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.inputs import Inputs
from wakeline.models import card_scoring, evaluation, start_timing
from wakeline.models.evaluation import (
    prepare_model_entries,
    build_model_races,
    split_by_date,
)
from wakeline.models.finish_order import (
    PlaceModel,
    predict_top_trifectas,
    predict_win_probabilities,
)
from wakeline.operators.extraction import card_lanes
from wakeline.queries.output import output_folder, report
from wakeline.sources.tables import write_table

# Default scoring start dates for archived races and landed race cards, respectively.
FIRST_SCORED_DAY = date(2025, 1, 1)
FIRST_CARD_DAY = date(2026, 1, 1)
TRIFECTA_PICKS = 5


def _races(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_races(
        prepare_model_entries(Inputs(spark, data_dir).typed_entries)
    )


def win_score_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train and save a win model, report its loss, and predict win probability per test-set lane."""
    output_dir = output_folder(spark, output, "win-model")
    train_df, test_df = split_by_date(_races(spark, data_dir), since)
    model = PlaceModel.fit(train_df)
    model.save(f"{output_dir}/model")
    report(evaluation.win_report(train_df, test_df, model), f"{output_dir}/loss")
    return predict_win_probabilities(test_df, model).select(
        "race_id", "waku", "win_prob"
    )


def trifecta_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train and save win and place models, and predict the top five trifectas per test-set race."""
    output_dir = output_folder(spark, output, "trifecta-model")
    train_df, test_df = split_by_date(_races(spark, data_dir), since)
    win_model = PlaceModel.fit(train_df)
    place_model = PlaceModel.fit(train_df, places=(2, 3))
    win_model.save(f"{output_dir}/model/win")
    place_model.save(f"{output_dir}/model/place")
    picks = write_table(
        predict_top_trifectas(test_df, win_model, place_model, TRIFECTA_PICKS),
        f"{output_dir}/picks",
    )
    report(
        evaluation.trifecta_report(train_df, test_df, picks, TRIFECTA_PICKS),
        f"{output_dir}/hits",
    )
    return picks


def start_timing_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train and save a start timing model, report its error, and return test-set predictions."""
    output_dir = output_folder(spark, output, "timing-model")
    features = start_timing.build_timing_features(
        prepare_model_entries(Inputs(spark, data_dir).typed_entries)
    )
    train_df, test_df = split_by_date(features, since)
    model = start_timing.fit(train_df)
    model.save(f"{output_dir}/model")
    predictions = start_timing.predict(test_df, model)
    report(start_timing.error_report(train_df, predictions), f"{output_dir}/error")
    return predictions.select("race_id", "waku", "reg_no", "predicted_st")


def score_new_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FIRST_CARD_DAY,
) -> DataFrame:
    """Train a win model on the archive, save and reload it, and write scores for newer cards."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_folder(spark, output, "card-scores")
    train_df, _ = split_by_date(inputs.typed_entries, since)
    card_scoring.train_and_save(prepare_model_entries(train_df), f"{output_dir}/model")
    cards = card_lanes(inputs.attempts.where(col("hd") >= f"{since:%Y%m%d}"))
    return write_table(
        card_scoring.score_cards(cards, f"{output_dir}/model"), f"{output_dir}/scores"
    )


def score_walk_forward(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Backtest bets on each race's favourite, retraining quarterly; report hit rate and return."""
    output_dir = output_folder(spark, output, "walk-forward")
    bets = write_table(
        evaluation.walk_forward(_races(spark, data_dir), since), f"{output_dir}/bets"
    )
    report(evaluation.quarter_report(bets), f"{output_dir}/quarters")
    return bets
