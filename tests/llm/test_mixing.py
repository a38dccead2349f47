import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    to_multiset,
    fill_defaults,
    generate_text,
    table,
)
from wakeline.llm import queries
from wakeline.llm.mixing import MixConfig, mix, plan_mix


def compute_expected_targets(sizes, weights, volume, max_epochs):
    targets, budget, uncapped = {}, volume * sum(sizes.values()), set(sizes)
    while True:
        budget_per_weight = budget / (sum(weights[source] for source in uncapped) or 1)
        capped = {
            s
            for s in uncapped
            if weights[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not capped:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        budget, uncapped = budget - sum(targets[s] for s in capped), uncapped - capped


def assert_valid_plan(plan, rows, recipe):
    doc_sizes = [(row[0], len(WORD.findall(row[1] or "")), row[3]) for row in rows]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(doc_sizes)
    sizes = Counter()
    for _, size, source in doc_sizes:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(recipe.weights, dict):
        weights = {source: recipe.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = dict(zip(sorted_sources, recipe.weights * len(sorted_sources)))
    for source, target in compute_expected_targets(
        sizes, weights, recipe.volume, recipe.max_epochs
    ).items():
        source_rows = [row for row in plan if row.source == source]
        epochs = target / (sizes[source] or 1)
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert all(row.taken == row.size * row.copies for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_skewed_corpus():
    """Put half the rows in one source. The last two sort differently by code point and UTF-16."""
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "", None, "Ａ", "😀"]
    rows = [
        (i, generate_text(i, rng.choice([5, 5, 40, 90, 900])), "en", sources[i % 12])
        for i in range(900)
    ]
    return fill_defaults(rows + EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "recipe",
    [
        queries.RECIPE,
        MixConfig({"hot": 1, None: 5, "absent": 9}, 0.5, 1.5),
        MixConfig((1,), 9, 2),
    ],
    ids=["cycle", "named", "more than there is"],
)
def test_source_totals_are_within_one_document_of_target(spark, recipe):
    assert_valid_plan(
        plan_mix(table(spark, make_skewed_corpus()), recipe).collect(),
        make_skewed_corpus(),
        recipe,
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = table(spark, make_skewed_corpus(), 5)
    plan = plan_mix(table(spark, make_skewed_corpus(), 1), queries.RECIPE).collect()
    mixed_df = mix(docs, queries.RECIPE)
    assert mixed_df.dtypes == docs.dtypes
    expected = to_multiset(
        (row.doc_id, "copies") for row in plan for _ in range(row.copies)
    )
    assert to_multiset(mixed_df, "doc_id", "copies") == expected


def test_job_meets_source_targets(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir("sf0.01")).select(
        "doc_id", "text", "lang", "source"
    )
    assert_valid_plan(
        queries.source_mix(spark, sample_dir("sf0.01")).collect(),
        docs.collect(),
        queries.RECIPE,
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(table(spark, []), queries.RECIPE).count() == 0
    with pytest.raises(ValueError):
        MixConfig((1, -1))
