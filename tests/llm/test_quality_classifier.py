import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table
from wakeline.llm import logistic, queries
from wakeline.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    extract_views,
    score,
)
from wakeline.sources.tables import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    sf_dir = sample_dir("sf0.1")
    scores = queries.quality_scores(spark, sf_dir)
    assert scores.count() == queries.read_table(spark, sf_dir).count()
    pdf = (
        scores.where("held_out")
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.98
        and pdf.kept[pdf.quality == 0].mean() < 0.1
    )
    assert ((pdf.score - pdf.quality) ** 2).mean() < 0.02
    for score_column in ("content_score", "metadata_score"):
        assert pdf[score_column].mean() == pytest.approx(pdf.quality.mean(), abs=0.02)


def test_content_model_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    """Use two types of synthetic spam from the same source, with labels for only the first."""
    clean_rows = [(i, generate_text(i, 100), "en", "books") for i in range(200)]
    labelled_spam = [
        (i, generate_text(i, 100, "$%&#*+<>=@!"), "en", "spam") for i in range(200, 240)
    ]
    unlabelled_spam = [
        (i, generate_text(i, 100, "aeioulmnrstxz"), "en", "spam")
        for i in range(240, 400)
    ]
    views = extract_views(table(spark, clean_rows + labelled_spam + unlabelled_spam))
    labels = create_literal_df(
        spark, [(i, int(i < 200)) for i in range(160, 240)], LABELS_SCHEMA
    )

    def score_unlabelled_spam(rounds):
        model = co_train(
            views,
            labels,
            CoTrainingConfig(rounds=rounds, per_round=300, min_confidence=0.8),
        )
        assert (
            (model.taught["content"] > 0)
            == (model.taught["metadata"] > 0)
            == (rounds > 0)
        )
        return (
            score(views, model)
            .where("doc_id >= 240")
            .agg({"content_score": "avg"})
            .first()[0]
        )

    assert score_unlabelled_spam(1) < score_unlabelled_spam(0) - 0.2


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = [
        (i, generate_text(i, 60, "aeioulmnrst" if i % 2 else "$%&#")) for i in range(60)
    ] + EDGE_CASE_ROWS
    edge_case_labels = [(9001, 0), (9007, 1), (9007, 1), (9008, None), (None, 1)]
    labels = create_literal_df(
        spark, [(i, i % 2) for i in range(30)] + edge_case_labels, LABELS_SCHEMA
    )
    results = []
    for n_partitions in (1, 4):
        views = extract_views(
            table(spark, rows, n_partitions), metadata=("source", "doc_id")
        )
        results.append(
            to_multiset(
                score(views, co_train(views, labels, CoTrainingConfig(20, rounds=1)))
            )
        )
    assert results[0] == results[1]
    assert to_multiset(row[:1] for row in results[0].elements()) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row[1] <= 1 for row in results[0])


@pytest.mark.parametrize(
    ("rows", "labels", "share"), [([], [], None), (EDGE_CASE_ROWS, [(9004, 1)], 2 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, labels, share):
    views = extract_views(table(spark, rows), metadata=())
    scores = score(
        views, co_train(views, create_literal_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([share] * len(rows))


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (20_000, 3))
    labels = rng.random(20_000) < logistic.sigmoid(features @ [2, -1, 0] - 0.5)
    model = logistic.fit(features, labels, ridge=1e-3)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, -0.5], abs=0.1)
    overconfident_model = logistic.LinearModel(model.weights * 5, 3.0)
    assert logistic.calibrate(
        overconfident_model, features, labels
    ).weights == pytest.approx(model.weights, abs=0.05)
