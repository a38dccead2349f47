"""Tests for text shuffling, materialization and false positives in the row-filtering operators."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    mutate_text,
    get_executed_plan,
    generate_text,
    table,
)
from wakeline.llm import bloom, exact_dedup, near_dedup, quality_rules, queries


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_near_dedup_tolerates_saturated_bloom_filter_and_keeps_blank_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "membership", lambda *_: lambda key: lit(True))
    text = generate_text(1, 300)
    blank_rows = [(1, ""), (1, ""), (None, None), (None, None), (2, " \n"), (2, " \n")]
    docs = table(
        spark,
        [*blank_rows, (3, text), (3, text), (4, mutate_text(text, 0, 1)), (5, "alone")],
    )
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [*blank_rows, (3, text), (5, "alone")]
    )


def test_exact_dedup_breaks_id_ties_independently_of_row_order(spark):
    rows = [
        (7, text, "en", source) for text in ("tie", "TIE", "Tie") for source in "ab"
    ]
    first, second = (
        to_multiset(
            exact_dedup.drop_exact_copies(
                table(spark, input_rows, 1), max_filter_bytes=8
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and first.total() == 1


def test_exact_dedup_shuffles_rows_once_after_map_side_dedup(spark, without_broadcasts):
    docs = spark.createDataFrame(
        [row[:2] for row in EDGE_CASE_ROWS], "doc_id long, text string"
    )
    plan = get_executed_plan(exact_dedup.drop_exact_copies(docs))
    # The second exchange shuffles the references of the duplicates being dropped.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["ref", "ref"]
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_drop_rejected_does_not_materialize_or_shuffle_text(
    spark, sample_dir, monkeypatch, without_broadcasts
):
    materialized_columns = []
    original_materialize = quality_rules.materialize

    def materialize_spy(df, purpose):
        materialized_columns.extend(df.columns)
        return original_materialize(df, purpose)

    monkeypatch.setattr(quality_rules, "materialize", materialize_spy)
    docs, labels = (
        queries.read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    filtered_df = quality_rules.drop_rejected(docs, labels)
    assert materialized_columns and not {"text", "row"} & set(materialized_columns)
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert get_executed_plan(filtered_df).count("sort_array") == 1
    rule_results_df = quality_rules.apply_rules(docs, labels)
    assert not rule_results_df.where("NOT kept AND NOT base_failed").isEmpty()
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        rule_results_df.where("kept"), "doc_id"
    )
