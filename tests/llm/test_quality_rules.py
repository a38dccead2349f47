import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_executed_plan,
    generate_text,
    query_multiset,
    table,
)
from wakeline.llm import queries, quality_rules
from wakeline.llm.labels import get_consistent_labels
from wakeline.llm.quality_rules import BASE_COUNTS_SQL, RiskControl, apply_rules
from wakeline.sources.tables import create_literal_df

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def exact_binomial_cdf(k, n, p):
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_base_counts_match_sql_and_only_base_rules_apply_without_labels(spark):
    texts = [
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a b c A b c",
            "ab c d a bc d",
            "#*$%&|<> @",
        ),
        "x\nx\n\n\n \n \nx\r\nx",
        *(
            generate_text(1, 49),
            generate_text(1, 50),
            f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
        ),
        f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}",
    ]
    docs = table(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    result_df = apply_rules(docs, make_labels_df(spark, []))
    assert to_multiset(result_df, *BASE_COLUMNS) == query_multiset(
        BASE_COUNTS_SQL, docs
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert [rows[i].n_repeat_words for i in range(5)] == [0, 4, 6, 0, 0]
    assert (rows[5].n_symbols, rows[6].n_dup_lines) == (8, 2)
    assert [rows[i].base_failed for i in range(7, 11)] == [True, False, False, True]
    assert all(row.level == 0 and row.kept != row.base_failed for row in rows.values())


def test_calibrates_cutoffs_per_stratum(spark, monkeypatch):
    """High-quality `code` texts contain many symbols; `rare` has too few labels to calibrate."""
    rng, rows, labels = random.Random(0), [], []
    for lang, n, max_good_symbols in (
        ("code", 1200, 70),
        (None, 600, 2),
        ("rare", 40, 2),
    ):
        for i in range(n):
            is_good = i % 4 < 2
            n_symbols = (
                rng.randint(0, max_good_symbols) if is_good else rng.randint(40, 60)
            )
            rows.append(
                (len(rows), generate_text(len(rows), 100) + "#" * n_symbols, lang)
            )
            labels.append((len(labels), int(is_good)))
    docs = table(spark, rows)
    config = RiskControl(max_false_rejection=0.3)
    labels_df = make_labels_df(spark, labels[::2])

    calibration_rows = quality_rules.calibrate(
        quality_rules.compute_text_metrics(docs, config), labels_df, config
    ).collect()
    strata = {row.stratum[0]: row for row in calibration_rows}
    assert set(strata) == {"code", None}
    assert strata["code"].cutoffs.symbols > 0.45 > 0.2 > strata[None].cutoffs.symbols
    for row in calibration_rows:
        assert row.p_value == pytest.approx(
            exact_binomial_cdf(row.good_rejected, row.n_good, Fraction(3, 10))
        )
        assert row.p_value <= 0.05 / 3

    kept_by_id = dict(
        apply_rules(docs, labels_df, config).select("doc_id", "kept").collect()
    )
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_STRATA", 1)
    assert (
        dict(apply_rules(docs, labels_df, config).select("doc_id", "kept").collect())
        == kept_by_id
    )

    def get_rejection_rate(lang, quality):
        held_out_ids = [
            i for i, label in labels[1::2] if rows[i][2] == lang and label == quality
        ]
        return sum(not kept_by_id[i] for i in held_out_ids) / len(held_out_ids)

    assert 0.1 < get_rejection_rate("code", 1) <= 0.3
    assert (
        get_rejection_rate(None, 1),
        get_rejection_rate(None, 0),
        get_rejection_rate("rare", 0),
    ) == (0, 1, 0)


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 90), (3, 200), (7, 7), (740, 15_000)]
    cdf = quality_rules.binomial_cdf(col("k"), col("n"), 0.05)
    for k, n, actual in (
        create_literal_df(spark, cases, "k long, n long").select("*", cdf).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_job_matches_sql_and_keeps_high_quality_documents(spark, sample_dir):
    sf_dir = sample_dir("sf0.1")
    result_df = queries.rule_verdicts(spark, sf_dir)
    assert to_multiset(result_df, *BASE_COLUMNS) == query_multiset(
        BASE_COUNTS_SQL, queries.read_table(spark, sf_dir)
    )
    labelled_df = result_df.where("not base_failed").join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_text_counts_uses_no_python_udfs(spark):
    counts = spark.range(1).select(quality_rules.text_counts(col("id").cast("string")))
    assert "Python" not in get_executed_plan(
        counts
    ) and "Arrow" not in get_executed_plan(counts)


def test_ignores_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, None), (None, 1)]
    assert to_multiset(
        get_consistent_labels(make_labels_df(spark, rows))
    ) == to_multiset([(1, True), (2, False)])


def test_handles_empty_input(spark):
    assert apply_rules(table(spark, []), make_labels_df(spark, [(1, 1)])).count() == 0
