"""Start metrics from which all rates are derived. They are additive over any grouping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

METRIC_COLUMNS = (
    "starts",
    "wins",
    "top2",
    "top3",
    "unranked",
    "moved_in",
    "st_sum",
    "st_count",
)


def has_started() -> Column:
    return col("course").between(1, 6)


def aggregate_starts(typed_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate start metrics by `keys`. All metrics are 0 for a group with no starts."""
    rank, started = col("rank"), has_started()
    conditions = {
        "starts": started,
        "wins": started & (rank == 1),
        "top2": started & rank.isin(1, 2),
        "top3": started & rank.isin(1, 2, 3),
        "unranked": started & rank.isNull(),
        "moved_in": started & (col("course") < col("waku")),
        "st_count": started & col("st").isNotNull(),
    }
    st_hundredths = when(started, col("st") * 100).cast("bigint")
    return typed_df.groupBy(*keys).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        zeroifnull(F.sum(st_hundredths)).alias("st_sum"),
    )


def sum_metrics(sum_func: Callable[[str], Column] = F.sum) -> list[Column]:
    return [sum_func(name).alias(name) for name in METRIC_COLUMNS]


def safe_ratio(numerator: str, name: str, of: str = "starts") -> Column:
    return try_divide(numerator, of).alias(name)


def mean_st() -> Column:
    return try_divide("st_sum", col("st_count") * 100).alias("mean_st")


def label_subtotals(key: str) -> Column:
    """Replace nulls in a grouping key with 'all' to label subtotal rows."""
    return coalesce(key, lit("all")).alias(key)
