"""Linear regression model that predicts start timing from lane, grade and racer history."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sqrt

from wakeline.models.features import (
    START_HISTORY,
    TIMING_FEATURES,
    TYPICAL_ST,
    feature_array,
    with_history_features,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import create_literal_df


def build_timing_features(entries: DataFrame) -> DataFrame:
    """Build features for entries with a non-null `reg_no`. The `st` label is null for non-starters."""
    with_history = with_history_features(
        entries.where(col("reg_no").isNotNull()), START_HISTORY
    )
    inputs = feature_array(TIMING_FEATURES).alias("inputs")
    features_df = with_history.select(
        "race_id", "waku", "reg_no", "date", col("st").cast("double"), inputs
    )
    return materialize(features_df, "timing-rows")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))


def fit(train_df: DataFrame) -> LinearRegressionModel:
    # Add one typical middle-lane start so that fitting succeeds on empty input.
    seed_rows = [(TYPICAL_ST, [3.5] + [0.0] * (len(TIMING_FEATURES) - 1))]
    examples = create_literal_df(
        train_df.sparkSession, seed_rows, "st double, inputs array<double>"
    )
    examples = examples.unionByName(train_df.select("st", "inputs").dropna())
    return LinearRegression(labelCol="st", solver="normal", regParam=1e-5).fit(
        _with_feature_vector(examples)
    )


def predict(df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add `predicted_st`, clipped to between 0 and 1 second."""
    clipped = greatest(least("prediction", lit(1.0)), lit(0.0))
    return model.transform(_with_feature_vector(df)).select(
        *df.columns, clipped.alias("predicted_st")
    )


def error_report(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the model's RMSE with a baseline that always predicts the training mean."""
    (train_mean,) = train_df.agg(avg("st")).first()

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("st") - prediction) ** 2))

    return predictions.agg(
        count("st").alias("starts"),
        rmse(col("predicted_st")).alias("error"),
        rmse(lit(train_mean).cast("double")).alias("baseline_error"),
    )
