"""Evaluate models against simple baselines using time-based train/test splits."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    format_string,
    length,
    lit,
    ln,
    trunc,
    when,
    year,
    zeroifnull,
)

from wakeline.analytics.betting import STAKE
from wakeline.models.features import FINISH_HISTORY_GROUPS, with_history_features
from wakeline.models.finish_order import (
    PlaceModel,
    group_into_races,
    build_pairwise_examples,
    lane_at_place,
    lane_probabilities,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import cached, create_literal_df

# Columns of the typed entries used for training and evaluation.
MODEL_COLUMNS = [
    *("race_id", "date", "jcd", "waku", "reg_no", "grade", "motor_no", "wind_speed"),
    *("rank", "course", "st", "tansho_waku", "tansho_payout"),
]
CONCURRENT_FITS = 4


def prepare_model_entries(typed_entries: DataFrame) -> DataFrame:
    return materialize(typed_entries.select(*MODEL_COLUMNS), "model-entries")


def build_model_races(entries: DataFrame) -> DataFrame:
    """Build features and outcomes for each six-entry race from `prepare_model_entries`."""
    features_df = with_history_features(entries, *FINISH_HISTORY_GROUPS)
    return materialize(
        group_into_races(features_df, "rank", "tansho_waku", "tansho_payout"),
        "model-races",
    )


def split_by_date(df: DataFrame, test_start_date: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before `test_start_date` and test rows on or after it."""
    is_train = col("date") < lit(test_start_date.isoformat()).cast("date")
    return df.where(is_train), df.where(~is_train)


def win_report(train_df: DataFrame, test_df: DataFrame, model: PlaceModel) -> DataFrame:
    """Compare the model's log loss with a baseline using each lane's training win rate."""
    winner = lane_at_place(1)["waku"].alias("winner")
    wins_by_lane = dict(train_df.groupBy(winner).count().dropna().collect())
    baseline_probs = lit(
        [
            wins_by_lane.get(lane, 0) / max(sum(wins_by_lane.values()), 1)
            for lane in range(1, 7)
        ]
    )

    def log_loss(probs: Column) -> Column:
        return avg(coalesce(-ln(element_at(probs, col("winner"))), lit(float("inf"))))

    labeled_races = test_df.select("*", winner).dropna(subset="winner")
    return labeled_races.agg(
        F.count("*").alias("races"),
        log_loss(model.chances()).alias("loss"),
        log_loss(baseline_probs).alias("baseline_loss"),
    )


def trifecta_report(
    train_df: DataFrame, test_df: DataFrame, picks: DataFrame, top_k: int
) -> DataFrame:
    """Compare the hit rate of `picks` with that of the most frequent training trifectas."""

    def extract_trifectas(races: DataFrame) -> DataFrame:
        top_three = array(
            *(lane_at_place(place)["waku"].cast("string") for place in (1, 2, 3))
        )
        combos = races.select("race_id", array_join(top_three, "-").alias("combo"))
        return combos.where(length("combo") == len("1-2-3"))

    combo_counts = (
        extract_trifectas(train_df)
        .groupBy("combo")
        .count()
        .orderBy(desc("count"), "combo")
    )
    baseline_combos = [row["combo"] for row in combo_counts.take(top_k)]
    return (
        extract_trifectas(test_df)
        .join(picks, ["race_id", "combo"], "left")
        .agg(
            F.count("*").alias("races"),
            avg(col("pick_no").isNotNull().cast("int")).alias("hit_rate"),
            avg(col("combo").isin(baseline_combos).cast("int")).alias(
                "baseline_hit_rate"
            ),
        )
    )


def walk_forward(races: DataFrame, test_start_date: date) -> DataFrame:
    """Backtest betting on each race's predicted winner, retraining before every quarter.

    There are only four models per year, so their weights are safe to collect and broadcast.
    """
    spark = races.sparkSession
    races = races.withColumn("quarter_start", trunc("date", "quarter").cast("string"))
    has_winner = lane_at_place(1).isNotNull()
    labeled_counts = dict(
        races.groupBy("quarter_start").agg(count_if(has_winner)).collect()
    )
    examples = build_pairwise_examples(races)

    def train_before(quarter_start: str) -> tuple[str, int, list[float]]:
        train_df, _ = split_by_date(examples, date.fromisoformat(quarter_start))
        n_train_races = sum(
            count
            for quarter, count in labeled_counts.items()
            if quarter < quarter_start
        )
        return quarter_start, n_train_races, PlaceModel.fit_duels(train_df).weights

    test_quarters = [
        quarter for quarter in labeled_counts if quarter >= test_start_date.isoformat()
    ]
    with cached(examples), ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        model_rows = list(
            pool.map(inheritable_thread_target(spark)(train_before), test_quarters)
        )
    models = create_literal_df(
        spark,
        model_rows,
        "quarter_start string, train_races bigint, weights array<double>",
    )

    quarter_start = col("quarter_start")
    pick = col("pick")
    pick_position = array_position("chances", array_max("chances")).cast("int")
    payout = when(pick["tansho_waku"] == pick["waku"], pick["tansho_payout"])
    return (
        races.join(broadcast(models), "quarter_start")
        .withColumn("chances", lane_probabilities(col("weights")))
        .withColumn("pick", element_at("lanes", pick_position))
        .select(
            "race_id",
            format_string(
                "%d-Q%d", year(quarter_start), F.quarter(quarter_start)
            ).alias("quarter"),
            "train_races",
            pick["waku"].alias("pick_waku"),
            array_max("chances").alias("win_prob"),
            pick["rank"].eqNullSafe(1).alias("won"),
            zeroifnull(payout).alias("returned"),
        )
    )


def quarter_report(bets: DataFrame) -> DataFrame:
    """Compute quarterly hit and return rates for the bets from `walk_forward`."""
    return bets.groupBy("quarter").agg(
        F.count("*").alias("races"),
        avg(col("won").cast("int")).alias("hit_rate"),
        avg("win_prob").alias("expected_hit_rate"),
        (avg("returned") / STAKE).alias("return_rate"),
    )
