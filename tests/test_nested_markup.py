"""Tests for synthetic pages with unclosed (and therefore nested) rows or very large tables."""

import time

import pytest

from tests.support import site
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import attempts, make_fetch_row
from tests.support.site import card_url, result_url, render_row, table
from wakeline.inputs import Inputs
from wakeline.operators import entries, extraction, table_cells

DAY = "20240101"
UNCLOSED_ROW = "<tr><td>a<td>b<td>c<td>d"
FINISHERS = [render_row(lane, lane, "", "1'50\"3") for lane in "123456"]


@pytest.mark.parametrize("n_unclosed", [240, 12_000])
def test_valid_rows_are_parsed_despite_unclosed_rows(spark, tmp_path, n_unclosed):
    nested_rows = UNCLOSED_ROW * n_unclosed
    result_html = (
        table(*FINISHERS, nested_rows)
        + table(nested_rows)
        + table(render_row("単勝", "1", "¥110", "1"), nested_rows)
    )
    card_html = site.render_card("kept") + site.DEEPLY_NESTED_HTML
    pages_df = attempts(
        spark,
        make_fetch_row(result_url("01", DAY, 1), result_html),
        make_fetch_row(card_url("01", DAY, 1), card_html),
    )
    entries_df = entries.race_entries(pages_df, Inputs(spark, str(tmp_path)).venues)
    columns = ("rank", "player_name", "tansho_payout", "error")
    assert collect_sorted_tuples(entries_df, *columns) == [
        (lane, "kept", "110", None) for lane in "123456"
    ]
    assert extraction.race_finish(pages_df).count() == 6


def test_extracts_all_nested_cells_in_a_single_batch(spark):
    pages = (
        make_fetch_row(result_url("01", DAY, rno), table(UNCLOSED_ROW * 40))
        for rno in range(1, 251)
    )
    cells_df = table_cells.page_table_cells(attempts(spark, *pages).coalesce(1))
    stats_df = cells_df.selectExpr(
        "count(*)", "max(cell_no)", "max(length(glued))", "min(glued)"
    )
    assert tuple(stats_df.first()) == (820_000, 160, 160, "abcd")


def test_bet_types_are_forward_filled_in_linear_time(spark):
    def time_payout_extraction(n_rows: int, n_pages: int):
        rows = (
            render_row(*[f"type{i // 100 % 7}"] * (i % 100 == 0), str(i), "¥1", "")
            for i in range(n_rows)
        )
        html = table() + table() + table(*rows)
        pages = (
            make_fetch_row(result_url("01", DAY, rno), html)
            for rno in range(1, n_pages + 1)
        )
        payouts_df = extraction.race_payouts_long(attempts(spark, *pages))
        start_time = time.perf_counter()
        return (
            collect_sorted_tuples(payouts_df.drop("race_id").distinct()),
            time.perf_counter() - start_time,
        )

    _, small_pages_seconds = time_payout_extraction(500, n_pages=160)
    actual, large_pages_seconds = time_payout_extraction(8_000, n_pages=10)
    expected = [
        (f"type{i // 100 % 7}", i // 700 * 100 + i % 100 + 1, str(i), "1")
        for i in range(8_000)
    ]
    assert actual == sorted(expected)
    # With the same total row count on 1/16 of the pages, a quadratic fill would take 16x as long.
    assert large_pages_seconds < 4 * small_pages_seconds
