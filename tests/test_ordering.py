"""Tests that bucketed and salted operators match their plain window and join equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct, zeroifnull

from tests.support.compare import assert_same_rows
from wakeline.operators.hot_keys import salted_join, with_totals
from wakeline.operators.ordering import (
    bucket_of,
    latest_per_key,
    latest_where_repeated,
    running_totals,
    with_previous,
)


def make_reference_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture
def rows(spark):
    """Skewed data (one key has a third of the rows) with nulls and full, single-row and empty buckets."""
    return spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        "id * id AS position",
        "nullif(id % 7, 0) AS value",
    )


def test_running_totals_accumulate_across_buckets(rows):
    amount = zeroifnull("value")
    totals_df = running_totals(
        rows, ["key"], bucket_of("position"), ["position"], total=amount
    )
    assert_same_rows(
        totals_df, rows.withColumn("total", F.sum(amount).over(make_reference_window()))
    )


def test_with_previous_matches_lag_across_buckets(rows):
    actual_df = with_previous(
        rows, ["key"], bucket_of("position"), ["position"], ["value"]
    )
    assert_same_rows(
        actual_df,
        rows.withColumn("previous", lag(struct("value")).over(make_reference_window())),
    )


def test_with_totals_matches_window_aggregates(rows):
    actual_df = with_totals(
        rows, "key", "position", total=(F.sum, "value"), top=(F.max, "position")
    )
    key_window = Window.partitionBy("key")
    expected_columns = {
        "total": F.sum("value").over(key_window),
        "top": F.max("position").over(key_window),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(0, 80, 2).selectExpr("id AS key", "-id AS fact")
    assert_same_rows(
        salted_join(rows, lookup_df, "key", "position", how),
        rows.join(lookup_df, "key", how),
    )


def test_latest_where_repeated_matches_latest_per_key(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, nullif(id % 4, 0), id) AS key", "id"
    )
    latest_df = latest_where_repeated(df, ["key"], "id")
    assert_same_rows(latest_df, latest_per_key(df, ["key"], "id"))
