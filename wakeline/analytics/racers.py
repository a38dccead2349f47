"""Performance statistics, recent form and attribute history for each racer.

Per-racer windows run over daily rows rather than raw entries, so window partition size is
bounded by the date range regardless of how many races a racer has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from wakeline.analytics.starts import (
    mean_st,
    label_subtotals,
    safe_ratio,
    sum_metrics,
    aggregate_starts,
)
from wakeline.operators.ordering import latest_per_key

FORM_WINDOW_DAYS = 180


def _filter_known_racers(typed_df: DataFrame) -> DataFrame:
    return typed_df.where(col("reg_no").isNotNull())


def compute_racer_record(typed_df: DataFrame) -> DataFrame:
    """Compute each racer's win and place rates and mean start timing, per venue and overall (jcd 'all')."""
    return (
        aggregate_starts(_filter_known_racers(typed_df), "reg_no", "jcd")
        .where(col("starts") > 0)
        .groupingSets([["reg_no", "jcd"], ["reg_no"]], "reg_no", "jcd")
        .agg(*sum_metrics())
        .select(
            "reg_no",
            label_subtotals("jcd"),
            "starts",
            "wins",
            "unranked",
            safe_ratio("wins", "win_rate"),
            safe_ratio("top2", "top2_rate"),
            safe_ratio("top3", "top3_rate"),
            mean_st(),
        )
    )


def compute_racer_form(
    typed_df: DataFrame, window_days: int = FORM_WINDOW_DAYS
) -> DataFrame:
    """Compute each entry's racer form over the `window_days` before race day, overall and at its venue."""
    join_keys = ["reg_no", "date", "jcd"]
    entries_df = _filter_known_racers(typed_df)
    daily_df = aggregate_starts(entries_df, *join_keys).withColumn(
        "day", unix_date("date")
    )
    day = col("day")

    def make_cumulative_window(days_back: int, *partition_keys: str) -> WindowSpec:
        day_window = Window.partitionBy("reg_no", *partition_keys).orderBy(day)
        return day_window.rangeBetween(Window.unboundedPreceding, -days_back)

    def rolling_sum(metric: str, *partition_keys: str) -> Column:
        """Subtract two cumulative sums, since a sliding frame would be recomputed for every row."""
        total, total_before_window = (
            F.sum(metric).over(make_cumulative_window(days_back, *partition_keys))
            for days_back in (1, window_days + 1)
        )
        return zeroifnull(total) - zeroifnull(total_before_window)

    form_df = daily_df.select(
        *join_keys,
        *sum_metrics(rolling_sum),
        rolling_sum("starts", "jcd").alias("local_starts"),
        rolling_sum("wins", "jcd").alias("local_wins"),
        (
            day - F.max(when(col("starts") > 0, day)).over(make_cumulative_window(1))
        ).alias("rest_days"),
    )
    return entries_df.join(form_df, join_keys).select(
        "race_id",
        "waku",
        "reg_no",
        "starts",
        safe_ratio("wins", "win_rate"),
        safe_ratio("top3", "top3_rate"),
        mean_st(),
        "local_starts",
        safe_ratio("local_wins", "local_win_rate", of="local_starts"),
        "rest_days",
    )


def build_racer_history(typed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 racer table with one row per period of unchanged name, branch and grade."""
    tracked_attributes = struct("player_name", "branch", "grade")
    date_window = Window.partitionBy("reg_no").orderBy("date")
    has_changed = ~tracked_attributes.eqNullSafe(
        lag(tracked_attributes).over(date_window)
    )
    daily_df = latest_per_key(
        _filter_known_racers(typed_df), ["reg_no", "date"], "race_no", "race_id", "waku"
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("reg_no").orderBy("version")
    )
    return (
        daily_df.withColumn("changed", has_changed)
        .withColumn("version", count_if("changed").over(date_window).cast("int"))
        .groupBy("reg_no", "version", tracked_attributes.alias("state"))
        .agg(F.min("date").alias("valid_from"), count("*").alias("race_days"))
        .select(
            "reg_no",
            "version",
            "state.*",
            "valid_from",
            next_valid_from.alias("valid_to"),
            "race_days",
        )
    )
