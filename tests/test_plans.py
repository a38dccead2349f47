"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support.rows import attempts, make_meeting_pages
from wakeline.functions import keys
from wakeline.inputs import Inputs
from wakeline.operators import entries, extraction, page_audits, pages
from wakeline.operators.sieve import sieve
from wakeline.plans.month_build import MonthRun
from wakeline.plans.store import Store
from wakeline.queries import statistics
from wakeline.sources.tables import Table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "read",
    [
        extraction.race_card,
        extraction.race_payouts_long,
        extraction.race_conditions,
        page_audits.layout_issues,
    ],
)
def test_html_is_scanned_once_and_never_shuffled(spark, dirty_dir, plan_of, read):
    plan = plan_of(read(Inputs(spark, dirty_dir).attempts))
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert "html#" not in shuffle
    assert (
        len(find_plan_nodes(plan, "ArrowEvalPython"))
        == len(find_plan_nodes(plan, "Scan parquet"))
        == 1
    )
    assert any(
        "Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_polled_pages_are_deduplicated_before_link_extraction(
    spark, dirty_dir, plan_of
):
    plan = plan_of(pages.page_links(Inputs(spark, dirty_dir).attempts))
    race_shuffle, polled_shuffle = find_plan_nodes(plan, "Exchange")
    assert "html#" not in race_shuffle and "hrefs#" not in polled_shuffle
    assert (
        sum("Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit"))
        == 2
    )


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("mode", ["full", "resume", "half"])
def test_builds_never_shuffle_card_or_result_html(
    spark, dirty_dir, tmp_path, plan_of, monkeypatch, no_automatic_broadcast, mode
):
    run = MonthRun(
        Inputs(spark, dirty_dir), Store(spark, tmp_path), ["2024-10"], mode != "full"
    )
    written_dfs = []
    monkeypatch.setattr(
        Table, "replace_partitions", lambda _table, df: written_dfs.append(df)
    )
    run.write_rows(run.first_half() if mode == "half" else run.pending())
    (plan,) = map(plan_of, written_dfs)
    shuffles = find_plan_nodes(plan, "Exchange")
    assert (
        shuffles
        and "html#" in plan
        and not any("html#" in shuffle for shuffle in shuffles)
    )


def test_size_capped_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("wakeline.operators.sieve.MAX_WORDS", 256)
    matched_keys = {
        key for (key,) in sieve(spark.range(50_000), spark.range(1_000), "id").collect()
    }
    assert matched_keys >= set(range(1_000)) and len(matched_keys) < 1_500


def test_monthly_entries_use_one_shuffle_and_predicate_pushdown(
    spark, dirty_dir, plan_of
):
    inputs = Inputs(spark, dirty_dir)
    march_df = pages.filter_by_months(inputs.attempts, ["2026-03"])
    plan = plan_of(entries.race_entries(march_df, inputs.venues))
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert "html#" not in shuffle and len(find_plan_nodes(plan, "ArrowEvalPython")) == 1
    assert (
        "EqualTo(http_status,200)" in plan and "StringContains(url,hd=202603)" in plan
    )


def test_page_partitions_are_pruned_by_month_and_kind(spark, tmp_path, plan_of):
    pages_df = attempts(
        spark,
        *make_meeting_pages("01", "20260301", 1),
        *make_meeting_pages("01", "20260401", 2),
    )
    partition_columns = {
        "page_month": keys.format_month("hd"),
        "page_kind": pages_df["kind"],
    }
    pages_df.withColumns(partition_columns).write.partitionBy(*partition_columns).save(
        f"{tmp_path}/race_pages.parquet"
    )
    march_df = pages.filter_by_months(
        Inputs(spark, str(tmp_path)).attempts, ["2026-03"]
    )
    cards_df = extraction.race_card(march_df)
    assert re.search(r"PartitionFilters: .*= 2026-03.*= racelist", plan_of(cards_df))
    assert cards_df.count() == 6


def test_statistics_prune_unused_archive_columns(spark, dirty_dir, plan_of):
    (scan,) = find_plan_nodes(
        plan_of(statistics.racer_statistics(spark, dirty_dir)), "Scan parquet"
    )
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert columns == [
        "row_id",
        "saved_at",
        "race_id",
        "waku",
        "reg_no",
        "rank",
        "course",
        "st",
    ]
