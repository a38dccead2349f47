import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, table
from wakeline.llm import queries
from wakeline.llm.token_counts import (
    count_tokens,
    length_profile,
    quantiles,
    truncated_totals,
)
from wakeline.sources.tables import create_literal_df


def get_reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(e.ids)
        for e in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def run_count_tokens(spark, rows):
    return count_tokens(
        table(spark, rows), queries.tokenizer_file(queries.BYTE_PAIR_RANKS)
    )


def test_counts_match_reference_for_edge_cases_and_long_texts(spark):
    long_texts = [
        "a" + "\n" * 1_100_001 + "b",
        "a" + "\n " * 60_000 + " b" + "\n" * 20_000,
        "ab" * 600_000,
    ]
    rows = [*enumerate([*long_texts, "<|endoftext|> it's"]), *EDGE_CASE_ROWS]
    lengths = get_reference_token_counts(row[1] for row in rows)
    assert to_multiset(run_count_tokens(spark, rows)) == to_multiset(
        zip((row[0] for row in rows), lengths)
    )


def test_token_lengths_returns_histogram_and_cumulative_totals(spark, sample_dir):
    texts = [
        row.text for row in queries.read_table(spark, sample_dir("sf0.001")).collect()
    ]
    lengths = np.array(get_reference_token_counts(texts))
    expected = [
        (
            k,
            sum(lengths == k),
            sum(lengths >= k),
            lengths[lengths >= k].sum(),
            lengths.clip(max=k).sum(),
            np.mean(lengths <= k),
            len(lengths),
            lengths.sum(),
        )
        for k in set(lengths)
    ]
    assert to_multiset(
        queries.token_lengths(spark, sample_dir("sf0.001"))
    ) == to_multiset(expected)


def test_computes_truncated_totals_and_quantiles_from_profile(spark):
    lengths = np.array([0, 0, 3, 3, 3, 7, 9_999, 10_000, 10_001, 250_000])
    profile = length_profile(
        create_literal_df(spark, zip(lengths.tolist()), "n_tokens long")
    )
    limits = [0, 1, 3, 4, 10_000, 250_000, 10**9]
    probabilities = [0.0, 0.2, 0.25, 0.5, 0.99, 1.0]
    totals = [
        (
            k,
            sum(lengths > k),
            lengths.clip(max=k).sum(),
            (lengths - k).clip(min=0).sum(),
        )
        for k in limits
    ]
    assert to_multiset(truncated_totals(profile, limits)) == to_multiset(totals)
    assert to_multiset(quantiles(profile, probabilities)) == to_multiset(
        zip(probabilities, np.quantile(lengths, probabilities, method="inverted_cdf"))
    )


def test_empty_input_returns_empty_profile(spark):
    assert length_profile(run_count_tokens(spark, [])).count() == 0
