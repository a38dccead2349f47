"""Tests that Python memory usage stays bounded while processing pages. All pages are synthetic."""

import pyarrow as pa
import pytest

from tests.support.compare import collect_sorted_tuples
from wakeline.functions import markup
from wakeline.functions.markup import PageBatch, ParseCache
from wakeline.functions.selectors import (
    MAX_CHUNK_BYTES,
    CONCATENATED_TEXT,
    Elements,
    iter_page_chunks,
)
from wakeline.functions.urls import CARD, page_prefix
from wakeline.operators import decoding, entries, extraction, page_audits, pages
from wakeline.session import ARROW_BATCH_BYTES_KEY, configure_arrow_batch_size

NUM_CARDS = 120


@pytest.fixture
def cards(spark):
    """Yield 12 MB of race cards in a single partition, with the Arrow batch size unset."""
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    row_html = (
        f"<tr><td>１</td><td></td><td><div>4001 A1</div></td>{'<td>7</td>' * 5}</tr>"
    )
    attempts_df = spark.range(1, NUM_CARDS + 1, numPartitions=1).selectExpr(
        "id AS page_id",
        f"concat('{page_prefix(CARD)}rno=', id, '&jcd=01&hd=20230101') AS url",
        f"concat('<a href=', id, '></a>{row_html}', repeat('x', 100000)) AS html",
        "timestamp_seconds(id) AS fetched_at",
        "200 AS http_status",
    )
    yield pages.with_route(attempts_df)
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_responses_are_decoded_once_and_in_small_batches(spark, cards, capsys):
    responses_df = cards.selectExpr(
        "*", "page_id AS response_id", "binary(html) AS body"
    )
    decoded_df = decoding.decode_responses(responses_df)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(4 * 2**20)
    entries.read_races(
        pages.with_route(decoding.to_fetch_attempts(decoded_df))
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [decode_legacy") == 1


def test_explicit_arrow_batch_size_is_preserved(spark, cards):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    configure_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_consecutive_large_pages_are_split_across_chunks():
    html = pa.array(["x" * (MAX_CHUNK_BYTES // 2)] * 6 + ["x", None] * 500)
    assert [len(html[chunk]) for chunk in iter_page_chunks(html)] == [2, 2, 2, 1000]


def test_parse_cache_evicts_templates_when_pages_differ(monkeypatch):
    monkeypatch.setattr(markup, "REMEMBERED_BYTES", 10_000)
    cache = ParseCache()
    for i in range(200):
        batch = PageBatch(pa.array([f"<t{i}><p>{i}</t{i}>after"]), cache)
        assert Elements("p").each(CONCATENATED_TEXT).read(
            batch, batch.roots
        ).to_pylist() == [[str(i)]]
        assert len(cache.segments) < 50


def test_card_extraction_uses_bounded_memory(cards, little_memory):
    assert (
        collect_sorted_tuples(extraction.race_card(cards), "waku", "reg_no")
        == [("1", "4001")] * NUM_CARDS
    )


def test_layout_audit_uses_bounded_memory(cards, little_memory):
    issues = collect_sorted_tuples(page_audits.layout_issues(cards), "issue")
    assert issues == [("cut_off",)] * NUM_CARDS + [("few_entrants",)] * NUM_CARDS


def test_link_extraction_uses_bounded_memory(cards, little_memory):
    links = collect_sorted_tuples(pages.page_links(cards), "page_id", "href")
    assert links == [(page_id, str(page_id)) for page_id in range(1, NUM_CARDS + 1)]


def test_building_typed_entries_uses_bounded_memory(spark, cards, little_memory):
    venues_df = spark.sql("SELECT '01' AS jcd, 'a venue' AS venue")
    rows = collect_sorted_tuples(
        entries.typed_race_entries(cards, venues_df), "race_no", "waku"
    )
    assert rows == [
        (race_no, lane) for race_no in range(1, NUM_CARDS + 1) for lane in range(1, 7)
    ]
