import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table
from wakeline.llm import language_id, queries
from wakeline.llm.language_id import NgramConfig, identify_language, train

# Use ten synthetic languages so the language bitmask spans more than one byte.
ALPHABETS = dict(
    zip(
        "abcdefghij",
        "aeklm aekst oumnp ouprs iybcd äößch αβγδε абвгд 日本語の文 कखगाि".split(),
    )
)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir("sf0.01"))
    rows = queries.languages(spark, sample_dir("sf0.01")).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_handles_multiple_scripts_and_edge_cases(spark):
    train_rows = [
        (i, generate_text(i, 300, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    model = train(
        table(
            spark,
            [*train_rows, train_rows[3], (20, None, "a"), (21, "unlabelled", None)],
        )
    )
    assert model.languages[:2] == ("a", "d") and model.masks.shape[0] == 2

    held_out_rows = [
        (i, generate_text(99, 12, alphabet).upper(), "x")
        for i, alphabet in enumerate(ALPHABETS.values())
    ]
    mixed_language_row = (
        30,
        generate_text(1, 500, ALPHABETS["a"])
        + " "
        + generate_text(2, 50_000, ALPHABETS["h"]),
    )
    rows = [
        *held_out_rows,
        mixed_language_row,
        (31, "12 + 3.4 = ½ 😀"),
        (32, "ש"),
        *EDGE_CASE_ROWS,
    ]
    predictions = identify_language(table(spark, rows), model).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert [by_id[i][0] for i in [*range(10), 30]] == [*ALPHABETS, "h"]
    assert [by_id[i] for i in (31, 9001, 9002, 9003)] == [("und", 0)] * 4
    assert by_id[32] == ("a", 0)


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark):
    train_rows = [
        (1, generate_text(1, 60, "abcdefghijklmnop"), "large"),
        (2, generate_text(2, 30, "xy"), "small"),
    ]
    model = train(table(spark, train_rows), NgramConfig(slot_bits=9, probes=1))
    assert model.false_positive_rates[0] > 0.7
    docs = table(
        spark,
        [
            (
                1,
                generate_text(3, 150, "xy")
                + " "
                + generate_text(4, 400, "αβγδεζηθικλμ"),
            )
        ],
    )
    uncorrected_model = language_id.LanguageFilter(
        model.languages, model.masks, np.zeros(2), model.profile
    )
    assert identify_language(docs, uncorrected_model).first().lang_pred == "large"
    assert identify_language(docs, model).first().lang_pred == "small"


def test_handles_empty_input(spark):
    model = train(table(spark, []))
    assert to_multiset(
        identify_language(table(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "und", 0.0)])
    assert identify_language(table(spark, []), model).count() == 0


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        train(
            table(
                spark, [(i, "a", f"l{i}") for i in range(language_id.MAX_LANGUAGES + 1)]
            )
        )
