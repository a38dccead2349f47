"""Race statistics by venue, course, equipment and weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    lit,
    rank,
    row_number,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from wakeline.analytics.starts import (
    mean_st,
    label_subtotals,
    safe_ratio,
    sum_metrics,
    aggregate_starts,
    has_started,
)
from wakeline.functions.text import or_blank
from wakeline.operators.ordering import bucket_of, first_per_key, running_totals
from wakeline.schemas import GRADES
from wakeline.sources.scratch import materialize


def compute_equipment_rates(typed_df: DataFrame) -> DataFrame:
    """Rank motors and boats by top-two finish rate within each venue and year."""
    units = create_map(lit("motor"), "motor_no", lit("boat"), "boat_no")
    group_keys = ["kind", "jcd", "race_year"]
    usage_df = typed_df.select(
        "*", year("date").alias("race_year"), explode(units).alias("kind", "unit_no")
    )
    sort_order = [desc("top2_rate"), desc("starts"), "unit_no"]
    rank_window = Window.partitionBy(*group_keys).orderBy(*sort_order)
    return (
        aggregate_starts(usage_df, *group_keys, "unit_no")
        .where(col("unit_no").isNotNull() & (col("starts") > 0))
        .select(
            *group_keys,
            "unit_no",
            "starts",
            safe_ratio("top2", "top2_rate"),
            safe_ratio("top3", "top3_rate"),
        )
        .withColumn("standing", row_number().over(rank_window))
    )


def compute_course_advantage(typed_df: DataFrame) -> DataFrame:
    """Compute rates per start course by venue and grade, with subtotals labeled 'all'."""
    grade = (
        when(col("grade").isin(*GRADES), col("grade")).otherwise("other").alias("grade")
    )
    grouping_sets = [
        ["course", "jcd", "grade"],
        ["course", "jcd"],
        ["course", "grade"],
        ["course"],
    ]
    return (
        aggregate_starts(typed_df, "course", "jcd", grade)
        .where(col("starts") > 0)
        .groupingSets(grouping_sets, "course", "jcd", "grade")
        .agg(*sum_metrics())
        .select(
            "course",
            label_subtotals("jcd"),
            label_subtotals("grade"),
            "starts",
            safe_ratio("wins", "win_rate"),
            safe_ratio("top3", "top3_rate"),
            safe_ratio("moved_in", "moved_in_rate"),
            mean_st(),
        )
    )


def compute_winning_move_mix(typed_df: DataFrame) -> DataFrame:
    """Compute each winning move's share per venue and course, and its lift versus all venues."""

    def sum_wins_by(*keys: str) -> Column:
        return F.sum("wins").over(Window.partitionBy("course", *keys))

    venue_share = col("wins") / sum_wins_by("jcd")
    return (
        typed_df.where(
            (col("rank") == 1) & has_started() & col("kimari_te").isNotNull()
        )
        .groupBy("jcd", "course", "kimari_te")
        .agg(count("*").alias("wins"))
        .withColumn("overall_share", sum_wins_by("kimari_te") / sum_wins_by())
        .withColumns({"share": venue_share, "lift": venue_share / col("overall_share")})
        .drop("overall_share")
    )


def compute_weather_effect(typed_df: DataFrame) -> DataFrame:
    """Aggregate inside wins, winning times, waves and median trifecta payout by weather and wind.

    The grouping keys have low cardinality, so each group is very large. The exact median is
    computed from a cumulative histogram of payouts to avoid collecting a group in one task.
    """
    group_keys = ["weather", "wind"]
    winners_df = first_per_key(typed_df.where(col("rank") == 1), ["race_id"], "waku")
    metrics = {
        "races": count("*"),
        "paid": count("sanrentan_payout"),
        "inside_wins": count_if(col("course") == 1),
        "seconds": F.sum("result_seconds"),
        "timed": count("result_seconds"),
        "waves": F.sum("wave_height"),
        "gauged": count("wave_height"),
    }
    histogram_df = winners_df.groupBy(
        or_blank("weather").alias("weather"),
        coalesce(floor("wind_speed").cast("int"), lit(-1)).alias("wind"),
        zeroifnull("sanrentan_payout").alias("payout"),
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    histogram_df = materialize(histogram_df, "payout-histogram")
    totals_df = histogram_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )

    def payout_at(position: Column) -> Column:
        return F.min(when(col("paid_so_far") >= position, col("payout"))).cast("double")

    payout_count = col("paid")
    medians_df = (
        running_totals(
            histogram_df,
            group_keys,
            bucket_of("payout"),
            ["payout"],
            paid_so_far=payout_count,
        )
        .where(payout_count > 0)
        .select(*group_keys, "payout", "paid_so_far")
        .join(totals_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            (
                (payout_at(payout_count / 2) + payout_at((payout_count + 1) / 2)) / 2
            ).alias("median_payout")
        )
    )
    return totals_df.join(medians_df, group_keys, "left").select(
        *group_keys,
        "races",
        safe_ratio("inside_wins", "inside_win_rate", of="races"),
        try_divide(col("seconds").cast("double"), "timed").alias("mean_seconds"),
        try_divide(col("waves").cast("double"), "gauged").alias("mean_wave"),
        "median_payout",
    )


def compute_series_standings(typed_df: DataFrame) -> DataFrame:
    """Rank racers by wins within each series (consecutive race days at one venue)."""
    daily_df = materialize(
        aggregate_starts(typed_df, "jcd", "date", "reg_no"), "racer-days"
    )

    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    date_window = Window.partitionBy("jcd").orderBy("date")
    series_window = Window.partitionBy("jcd", "run")
    series_days_df = (
        daily_df.select("jcd", "date")
        .distinct()
        .withColumn("run", unix_date("date") - row_number().over(date_window))
        .withColumns(
            {
                "first_date": F.min("date").over(series_window),
                "last_date": F.max("date").over(series_window),
            }
        )
    )
    rank_window = Window.partitionBy("jcd", "first_date").orderBy(
        desc("wins"), desc("top3")
    )
    return (
        daily_df.where(col("reg_no").isNotNull() & (col("starts") > 0))
        .join(series_days_df, ["jcd", "date"])
        .groupBy("jcd", "first_date", "reg_no", "last_date")
        .agg(*(F.sum(name).alias(name) for name in ("starts", "wins", "top3")))
        .withColumn("standing", rank().over(rank_window))
    )
