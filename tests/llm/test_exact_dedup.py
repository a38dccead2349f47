import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_executed_plan,
    generate_text,
    query_multiset,
    table,
)
from wakeline.llm import bloom, queries
from wakeline.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_copies,
    find_exact_copies,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_text(i, 5)) for i in range(200)),
    *((i, "The Same" if i % 2 else "the same") for i in range(200, 400)),
    (400, "the same "),
    (401, "É"),
    (402, "é"),
]


def test_duplicate_groups_match_sql_on_edge_cases(spark):
    docs = table(spark, ROWS)
    assert to_multiset(find_exact_copies(docs)) == query_multiset(
        EXACT_DUPLICATES_SQL, docs
    )


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs = table(spark, ROWS + [(500 + i, generate_text(i, 5)) for i in range(100)])
    assert to_multiset(find_exact_copies(docs, max_filter_bytes=8)) == query_multiset(
        EXACT_DUPLICATES_SQL, docs
    )


def test_job_matches_sql(spark, sample_dir):
    sf_dir = sample_dir("sf0.01")
    expected = query_multiset(EXACT_DUPLICATES_SQL, queries.read_table(spark, sf_dir))
    assert to_multiset(queries.exact_copies(spark, sf_dir)) == expected


def test_dedup_keeps_one_full_row_per_group(spark):
    docs = table(spark, ROWS)
    deduped_df = drop_exact_copies(docs)
    reference_rows = query_multiset(EXACT_DUPLICATES_SQL, docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "kept") == to_multiset(
        (row[0], "kept") for row in reference_rows if row[3]
    )


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_bloom_filter_negatives_skip_shuffle(spark, sample_dir, operator):
    plan = get_executed_plan(operator(queries.read_table(spark, sample_dir("sf0.001"))))
    unique_plan, candidate_plan = re.split(
        r"\n *\+- ", plan.partition("Union")[2], maxsplit=1
    )
    assert (
        "FileScan" in unique_plan
        and "Exchange" not in unique_plan
        and "Exchange" in candidate_plan
    )


def test_handles_empty_input(spark):
    assert find_exact_copies(table(spark, [])).count() == 0


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys = spark.range(40_000, numPartitions=3).union(
        spark.range(0, 40_000, 100, numPartitions=1)
    )
    candidates = {
        key
        for (key,) in keys.where(
            bloom.build_duplicate_filter(keys)(col("id"))
        ).collect()
    }
    assert (
        candidates >= set(range(0, 40_000, 100))
        and len(candidates) < 400 + 0.02 * 40_000
    )
