import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_executed_plan,
    generate_text,
    table,
)
from wakeline.llm import queries
from wakeline.llm.license_scan import align, scan_licenses
from wakeline.llm.license_templates import TEMPLATES, Template

MIT = TEMPLATES[0].text
# License notices that appear in the sample documents.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-Reserved",
}


def matches(spark, texts, **options):
    result_df = scan_licenses(table(spark, enumerate(texts)), **options)
    return [row.matches for row in result_df.orderBy("doc_id").collect()]


def test_each_template_matches_only_itself(spark):
    texts = [
        f"Ünï 😀 {generate_text(i, i)} “{t.text}” {generate_text(-i, i % 5)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for template, text, doc_matches in zip(TEMPLATES, texts, matches(spark, texts)):
        assert [(m.license, m.kind, m.coverage) for m in doc_matches] == [
            (template.license, template.kind, 1)
        ]
        assert text[doc_matches[0].start : doc_matches[0].end] == template.text.rstrip(
            "."
        )


def test_edits_reduce_coverage_and_split_spans(spark):
    edited_text = (
        MIT.upper()
        .replace("MERGE, PUBLISH,", "")
        .replace("ANY PERSON", "ANY NEW KIND OF PERSON")
    )
    texts = [
        edited_text.replace("\n", "\n * "),
        MIT[:150],
        "Released under the Acme License.",
    ]
    (match,), truncated_matches, unknown_license_matches = matches(spark, texts)
    assert match.license == "MIT" and 0.95 < match.coverage < 1
    first, second = match.spans
    assert texts[0][first.end : second.start] == " NEW KIND OF "
    assert truncated_matches == unknown_license_matches == []


def test_finds_all_occurrences_in_long_text(spark):
    text = f"{'All rights reserved. ' * 30}{generate_text(1, 80_000)} {MIT} {MIT}"
    (doc_matches,) = matches(spark, [text])
    assert [match.license for match in doc_matches] == ["LicenseRef-Reserved"] * 30 + [
        "MIT"
    ] * 2


def test_matches_do_not_cross_document_boundaries(spark):
    docs = table(
        spark,
        enumerate(["Released under the", "MIT License", "All rights", "reserved"]),
        1,
    )
    assert to_multiset(
        scan_licenses(docs.sortWithinPartitions("doc_id")).selectExpr("size(matches)")
    ) == {(0,): 4}


def test_supports_custom_templates(spark):
    custom_templates = [Template("Своя", "notice", "Все права защищены законом")]
    ((match,),) = matches(
        spark, ["© Все права защищены законом."], templates=custom_templates
    )
    assert (match.license, match.start, match.end) == ("Своя", 2, 28)
    with pytest.raises(ValueError):
        scan_licenses(table(spark, []), [Template("short", "notice", "MIT")])


def test_handles_edge_cases_and_empty_input(spark):
    result_df = scan_licenses(table(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(licenses)"
    )
    assert to_multiset(result_df) == to_multiset((row[0], 0) for row in EDGE_CASE_ROWS)
    assert scan_licenses(table(spark, [])).count() == 0


def test_job_finds_all_substring_matches_without_shuffle(spark, sample_dir):
    result_df = queries.licenses(spark, sample_dir("sf0.1"))
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.join(
        queries.read_table(spark, sample_dir("sf0.1")), "doc_id"
    ).collect()
    expected = [
        {name for notice, name in NOTICES.items() if notice in row.text} for row in rows
    ]
    assert all(
        names <= set(row.licenses) <= set(NOTICES.values())
        for names, row in zip(expected, rows)
    )
    # A few near-duplicates have a notice with an edited word, which only alignment can detect.
    assert sum(names != set(row.licenses) for names, row in zip(expected, rows)) < 10


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=8))
def test_wide_band_score_matches_full_alignment(template, text):
    dp = {}
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal = dp.get((i - 1, j - 1), 0) + (2 if a == b else -1)
            dp[i, j] = max(
                0, diagonal, dp.get((i - 1, j), 0) - 1, dp.get((i, j - 1), 0) - 1
            )
    score, matched = align(template, [None] * 8 + text + [None] * 16, band=8)
    assert score == max(dp.values(), default=0) <= 2 * len(matched)
    assert matched == sorted(set(matched))
