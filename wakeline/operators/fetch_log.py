"""Compute collector and site health metrics from the fetch attempt log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from wakeline.functions import times, urls
from wakeline.operators.ordering import running_totals, with_previous
from wakeline.operators.pages import PAGE_VERSION, is_successful_fetch

# Collector limits: attempts per request, base retry backoff, minimum wait before a new request,
# requests per session, and run duration.
MAX_ATTEMPTS = 4
BACKOFF_SECONDS = 15
MIN_WAIT_SECONDS = 0.8
SESSION_REQUESTS = 80
RUN_BUDGET_MINUTES = 310

# Number of counters in the frequent-items sketch; estimation error is under 0.2% of all rows.
TRACKED_URLS = 1_500
SKETCH_GROUPS = 256


def _deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `page_id`. Rows sharing one are identical, so `distinct` is enough."""
    return attempts.select("page_id", *columns).distinct()


def classify_outcome() -> Column:
    """Classify an attempt as ok, not_found, throttled, no_answer or other_errors."""
    status = col("http_status")
    return (
        when(status == 200, "ok")
        .when(status == 404, "not_found")
        .when(status.isin(429, 503), "throttled")
        .when(status.isNull(), "no_answer")
        .otherwise("other_errors")
        .alias("outcome")
    )


def _count_outcomes(*outcomes: str) -> list[Column]:
    return [count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes]


def _is_retryable(outcome_column: str) -> Column:
    return ~col(outcome_column).isin("ok", "not_found")


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Count fetch outcomes per UTC day and page kind."""
    fetch_date = times.utc_date("fetched_at").alias("fetch_date")
    attempt = col("attempt")
    return (
        _deduplicate_attempts(
            attempts, fetch_date, "kind", "url", attempt, classify_outcome()
        )
        .groupBy("fetch_date", "kind")
        .agg(
            count("*").alias("attempts"),
            count_distinct("url").alias("urls"),
            *_count_outcomes(
                "ok", "not_found", "throttled", "no_answer", "other_errors"
            ),
            count_if(attempt > 1).alias("retries"),
            count_if((attempt >= MAX_ATTEMPTS) & _is_retryable("outcome")).alias(
                "gave_up"
            ),
        )
    )


def hourly_attempts(attempts: DataFrame) -> DataFrame:
    """Return the hour and outcome of each attempt that has a collector ID."""
    collector_attempts = attempts.where(col("collector_id").isNotNull())
    hour_start = times.utc_hour("fetched_at").alias("hour_start")
    return collector_attempts.select(
        "page_id", "collector_id", hour_start, classify_outcome()
    )


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Deduplicate the output of `hourly_attempts` and count outcomes per collector and hour."""
    reported_outcomes = ("ok", "not_found", "throttled")
    return (
        _deduplicate_attempts(attempts, "collector_id", "hour_start", "outcome")
        .groupBy("collector_id", "hour_start")
        .agg(
            count("*").alias("attempts"),
            *_count_outcomes(*reported_outcomes),
            count_if(~col("outcome").isin(*reported_outcomes)).alias("failed"),
        )
    )


def retry_waits(attempts: DataFrame) -> DataFrame:
    """Compare each retry's actual wait with the wait required by the backoff policy."""
    collector_attempts = attempts.where(col("collector_id").isNotNull())
    lag_columns = ["fetched_at", "attempt", "outcome", "failure"]
    lagged_attempts = with_previous(
        _deduplicate_attempts(
            collector_attempts,
            "collector_id",
            "url",
            "fetched_at",
            "attempt",
            classify_outcome(),
            "failure",
        ),
        keys=["collector_id", "url"],
        bucket=times.epoch_hour("fetched_at"),
        order=PAGE_VERSION,
        columns=lag_columns,
    )
    previous_attempt = col("previous.attempt")
    backoff_factor = (
        when(
            col("previous.outcome") == "throttled",
            F.pow(2, previous_attempt - 1).cast("int"),
        )
        .when(col("previous.failure") == "connection", previous_attempt)
        .otherwise(1)
    )
    waited_seconds = times.seconds_between("previous.fetched_at", "fetched_at")
    required_seconds = backoff_factor * BACKOFF_SECONDS
    return (
        lagged_attempts.where(
            previous_attempt.between(1, MAX_ATTEMPTS - 1)
            & (col("attempt") == previous_attempt + 1)
        )
        .where(_is_retryable("previous.outcome"))
        .select(
            "page_id",
            "attempt",
            waited_seconds.alias("waited_seconds"),
            required_seconds.alias("required_seconds"),
            (waited_seconds < required_seconds).alias("too_soon"),
        )
    )


def audit_sessions(attempts: DataFrame, site: str = urls.DEFAULT_SITE) -> DataFrame:
    """Check each collector session against the rate and request limits that protect the site.

    Fetching the home page starts a session; fetches before the first such visit form session 0.
    Retries are not counted as requests because `retry_waits` audits them separately.
    """
    is_session_start = col("url") == f"{site}/"
    fetches = _deduplicate_attempts(
        attempts.where(col("collector_id").isNotNull()),
        "collector_id",
        "fetched_at",
        is_session_start.cast("int").alias("opens"),
        (~is_session_start & (col("attempt") == 1)).alias("is_request"),
    )
    window_args = ["collector_id"], times.epoch_hour("fetched_at"), PAGE_VERSION
    sessionized = running_totals(fetches, *window_args, session_no=col("opens"))
    waited_seconds = when(
        col("is_request"), times.seconds_between("previous.fetched_at", "fetched_at")
    )
    return (
        with_previous(sessionized, *window_args, columns=["fetched_at"])
        .groupBy("collector_id", "session_no")
        .agg(
            F.min("fetched_at").alias("opened_at"),
            count_if("is_request").alias("requests"),
            count_if(waited_seconds < MIN_WAIT_SECONDS).alias("too_soon"),
            F.min(waited_seconds).alias("shortest_wait_seconds"),
        )
        .withColumn("overlong", col("requests") > SESSION_REQUESTS)
    )


def run_throughput(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return fetch counts, throughput and an over-budget flag for each run that has ended.

    Runs overlap, so a range join with fetches could multiply rows. Instead, this computes
    cumulative fetch counts per collector and subtracts the counts just before a run's start from
    those at its end.
    """
    ended_runs = runs.where(col("ended_at").isNotNull())
    is_throttled = classify_outcome() == "throttled"
    metrics = {
        "fetches": lit(True),
        "good": is_successful_fetch(),
        "throttled": is_throttled,
    }
    fetches = _deduplicate_attempts(
        attempts.where(col("collector_id").isNotNull()),
        "collector_id",
        col("fetched_at").alias("at"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in metrics.items()
        ),
    )
    # On timestamp ties, starts (-1) sort before fetches (0) and ends (1) sort after them.
    boundary_times = create_map(lit(-1), "started_at", lit(1), "ended_at")
    boundary_events = ended_runs.where(col("started_at") <= col("ended_at")).select(
        "run_id", "collector_id", explode(boundary_times).alias("sign", "at")
    )
    timeline = running_totals(
        fetches.unionByName(boundary_events, allowMissingColumns=True).fillna(
            0, ["sign", *metrics]
        ),
        keys=["collector_id"],
        bucket=times.epoch_hour("at"),
        order=["at", "sign"],
        **{name: col(name) for name in metrics},
    )
    totals = timeline.groupBy("run_id").agg(
        *(F.sum(col("sign") * col(name)).alias(name) for name in metrics)
    )
    duration_minutes = times.seconds_between("started_at", "ended_at") / 60
    return (
        ended_runs.join(totals, "run_id", "left")
        .fillna(0, list(metrics))
        .select(
            "run_id",
            *metrics,
            when(duration_minutes > 0, col("good") / duration_minutes).alias(
                "good_per_minute"
            ),
            (duration_minutes > RUN_BUDGET_MINUTES).alias("over_budget"),
        )
    )


def hot_urls(attempts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every URL with at least `min_share` of all rows, and none with less than half that.

    Fixed-size sketches are merged in two stages, so no task receives one from every input split.
    """
    max_items_tracked = round(TRACKED_URLS * 0.01 / min_share)
    sketches = attempts.groupBy(pmod(spark_partition_id(), lit(SKETCH_GROUPS))).agg(
        expr(f"approx_top_k_accumulate(url, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant: unlike a global aggregate, this is not evaluated on empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")), "total"
        )
        .where(col("count") >= col("total") * min_share * 0.75)
        .select(col("item").alias("url"), col("count").alias("attempts"), "total")
    )
