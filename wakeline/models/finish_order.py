"""A Plackett-Luce model of the finishing order.

Each lane has a linear score, and each place is assigned to a remaining lane with probability
proportional to exp(score). Given that one of two lanes took a place, predicting which one reduces
to logistic regression on their feature differences, so MLlib can fit the model.

Each race is one row holding its six `lanes`, so pairwise examples and probabilities can be
computed without a shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wakeline.functions import keys
from wakeline.models.features import FINISH_FEATURES, feature_array
from wakeline.sources.tables import cached, create_literal_df

# L2 penalty expressed in training rows, so regularization weakens as the dataset grows.
PENALTY_ROWS = 30
# Clip scores to this magnitude so that no probability rounds to 0 or 1.
SCORE_LIMIT = 12.0


def group_into_races(entries: DataFrame, *lane_columns: str) -> DataFrame:
    """Group entries into one row per race, keeping only races with exactly six entries.

    `entries` must include the features from `features.FINISH_HISTORY_GROUPS`.
    """
    lane = struct(
        "waku", *lane_columns, feature_array(FINISH_FEATURES).alias("features")
    )
    return (
        entries.groupBy("race_id")
        .agg(sort_array(collect_list(lane)).alias("lanes"))
        .where(size("lanes") == 6)
        .withColumn("date", keys.parse_date("race_id"))
    )


def lane_at_place(place: int) -> Column:
    """Return the lane that finished in `place`, or null if there is none or a tie."""
    matching_lanes = F.filter("lanes", lambda lane: lane["rank"] == place)
    return when(size(matching_lanes) == 1, matching_lanes[0])


def build_pairwise_examples(races: DataFrame, place: int = 1) -> DataFrame:
    """Pair the lane that finished in `place` with each lane behind it.

    Labels and feature differences are from the perspective of each pair's inner lane.
    """
    feature_diffs = (
        f"(get(holder.features, {index}) - get(rival.features, {index})) * side"
        for index in range(len(FINISH_FEATURES))
    )
    return (
        races.select("date", "lanes", lane_at_place(place).alias("holder"))
        .select("date", "holder", explode("lanes").alias("rival"))
        .withColumn("side", signum(col("rival.waku") - col("holder.waku")))
        .where(col("side").isNotNull() & (coalesce("rival.rank", lit(7)) > place))
        .selectExpr(
            "date",
            "(side + 1) / 2 AS label",
            f"array({', '.join(feature_diffs)}) AS gap",
        )
    )


@dataclass(frozen=True)
class PlaceModel:
    """Pairwise ranking model that scores lanes for one or more finishing places."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, races: DataFrame, places: tuple[int, ...] = (1,)) -> "PlaceModel":
        examples = reduce(
            lambda a, b: a.union(b),
            (build_pairwise_examples(races, place) for place in places),
        )
        with cached(examples):
            return cls.fit_duels(examples)

    @classmethod
    def fit_duels(cls, examples: DataFrame) -> "PlaceModel":
        # Add one zero-difference example per class so empty input gives uniform probabilities.
        seed_rows = [(label, [0.0] * len(FINISH_FEATURES)) for label in (0.0, 1.0)]
        train_df = create_literal_df(
            examples.sparkSession, seed_rows, "label double, gap array<double>"
        )
        train_df = train_df.union(examples.select("label", "gap"))
        reg_param = PENALTY_ROWS / train_df.count()
        estimator = LogisticRegression(fitIntercept=False, regParam=reg_param, tol=1e-4)
        return cls(
            estimator.fit(
                train_df.select("label", array_to_vector("gap").alias("features"))
            )
        )

    @classmethod
    def load(cls, path: str) -> "PlaceModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    @property
    def weights(self) -> list[float]:
        return self.regression.coefficients.toArray().tolist()

    def chances(self) -> Column:
        return lane_probabilities(lit(self.weights))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def lane_probabilities(weights: Column) -> Column:
    """Return the softmax probabilities of a race's six lanes, in lane order."""

    def exp_score(features: Column) -> Column:
        score = _array_sum(
            zip_with(features, weights, lambda feature, weight: feature * weight)
        )
        return exp(greatest(least(score, lit(SCORE_LIMIT)), lit(-SCORE_LIMIT)))

    def normalize(exp_scores: Column) -> Column:
        return transform(exp_scores, lambda x: x / _array_sum(exp_scores))

    return transform(array(transform("lanes.features", exp_score)), normalize)[0]


def predict_win_probabilities(races: DataFrame, model: PlaceModel) -> DataFrame:
    """Return one row per lane with the lane's columns and its predicted `win_prob`."""
    predictions = races.withColumn("win_prob", model.chances())
    lanes = predictions.select("race_id", inline(arrays_zip("lanes", "win_prob")))
    return lanes.select("race_id", "lanes.*", "win_prob").drop("features")


def predict_top_trifectas(
    races: DataFrame, win_model: PlaceModel, place_model: PlaceModel, top_k: int
) -> DataFrame:
    """Return the `top_k` most probable of the 120 possible trifectas for each race."""
    trifectas_sql = ", ".join(f"array{order}" for order in permutations(range(1, 7), 3))

    def score_trifecta(order: Column) -> Column:
        p_first, p_second, p_third = (
            element_at("to_place", order[index]) for index in range(3)
        )
        p_win = element_at("to_win", order[0])
        probability = (
            p_win * p_second / (1 - p_first) * p_third / (1 - p_first - p_second)
        )
        return struct((-probability).alias("doubt"), order.alias("order"))

    top_trifectas = F.slice(
        sort_array(transform(expr(f"array({trifectas_sql})"), score_trifecta)), 1, top_k
    )
    probs = struct(
        win_model.chances().alias("to_win"), place_model.chances().alias("to_place")
    )
    return (
        # Use a generator so the optimizer cannot inline and recompute probabilities per trifecta.
        races.select("race_id", inline(array(probs)))
        .select("race_id", posexplode(top_trifectas).alias("index", "pick"))
        .select(
            "race_id",
            (col("index") + 1).alias("pick_no"),
            array_join(col("pick.order").cast("array<string>"), "-").alias("combo"),
            (-col("pick.doubt")).alias("probability"),
        )
    )
