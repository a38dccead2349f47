"""Test approximate results against exact values, within each job's error tolerance."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.support.compare import collect_dicts, run_sql, run_reference_query
from wakeline.operators.fetch_log import hot_urls
from wakeline.queries import archive, monitoring, statistics


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    races, racers = defaultdict(set), defaultdict(set)
    data_dir = sample_dir("sf0.1")
    for row in run_sql(
        data_dir, "SELECT file_month, race_id, reg_no FROM entry_archive"
    ):
        for period in (row["file_month"], row["file_month"][:4], "all"):
            races[period].add(row["race_id"] or "")
            racers[period].add((row["reg_no"] or "").removesuffix(".0"))
    estimates = collect_dicts(archive.distinct_counts_approx(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(races)
    for row in estimates:
        for column, ids_by_period in {"races": races, "racers": racers}.items():
            exact_count = len(ids_by_period[row["period"]] - {""})
            assert abs(row[column] - exact_count) <= max(0.05 * exact_count, 2)


def test_payout_quantiles_are_observed_amounts_within_rank_tolerance(spark, sample_dir):
    amounts = defaultdict(list)
    for row in run_reference_query(sample_dir("sf0.1"), "archive_payouts"):
        for jcd in (row["race_id"][8:10], "all") if row["amount"] is not None else ():
            amounts[row["bet_type"], jcd].append(row["amount"])
    estimates = collect_dicts(
        statistics.payout_quantiles_approx(spark, sample_dir("sf0.1"))
    )
    assert len(estimates) == len(amounts)
    for row in estimates:
        sorted_amounts = sorted(amounts[row["bet_type"], row["jcd"]])
        assert row["entries"] == len(sorted_amounts)
        tolerance = 0.002 * len(sorted_amounts) + 1
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(sorted_amounts, row[column]) + 1
            max_rank = bisect_right(sorted_amounts, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_amounts)
                <= max_rank + tolerance
            )


def assert_hot_urls(estimates: list[dict], exact_counts: Counter):
    total = exact_counts.total()
    assert {row["url"] for row in estimates} >= {
        u for u, n in exact_counts.items() if n >= total / 100
    }
    for row in estimates:
        assert row["total"] == total
        assert exact_counts[row["url"]] >= total / 200
        assert abs(row["attempts"] - exact_counts[row["url"]]) <= total / 200


def test_hot_urls_are_within_tolerance_on_sample_data(spark, dirty_dir):
    exact_counts = Counter(
        row["url"] for row in run_sql(dirty_dir, "SELECT url FROM race_pages")
    )
    assert_hot_urls(
        collect_dicts(monitoring.hot_urls_approx(spark, dirty_dir)), exact_counts
    )


def test_hot_urls_detects_url_at_threshold_in_high_cardinality_data(spark):
    url_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 201 = 1 THEN 'warm' ELSE string(id) END"
    attempts_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        f"{url_expr} AS url"
    )
    assert_hot_urls(
        collect_dicts(hot_urls(attempts_df)),
        Counter(row["url"] for row in collect_dicts(attempts_df)),
    )
