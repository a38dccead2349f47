"""Tests for race card and result page extraction against hand-computed expected values."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import site
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import (
    attempts,
    make_fetch_row,
    make_response_row,
    make_archive_row,
    write_inputs,
)
from tests.support.site import card_url, render_entrant, result_url, render_row, table
from wakeline.operators import extraction, page_audits
from wakeline.queries import archive, pages
from wakeline.schemas import ENTRY_COLUMNS

DAY = "20240101"
CARD_HTML = "".join(
    [
        render_entrant("３", name="replaced by the next row"),
        render_entrant("３"),
        render_entrant("4", name="a sub-row, by its half-width digit"),
        render_row("５", "", "<div>a row of seven cells</div>", "", "", "", ""),
    ]
)
FINISH_HTML = table(
    render_row("１", "3", "", "1'50\"3"), render_row("Ｆ", "5", "", "1'51\"0")
)
START_HTML = table(site.start("1", "3", ".12"), site.start("2", "5", "F.01"))
PAYOUTS_HTML = table(
    render_row("3連単", "3-1-2", "¥1,230", "4"),
    render_row("3-2-1", "￥4,560", "9"),
    render_row("拡連複", "", "", ""),
    render_row("1=3", "¥150", "1"),
    render_row("2=3", "¥240", "2"),
    render_row("複勝", "3", "¥110", "1"),
)
CONDITIONS_HTML = "".join(
    [
        site.render_weather_reading("direction", "<span>気温</span><span>-1.5℃</span>"),
        site.render_weather_reading("weather", "晴"),
        site.render_weather_reading("wind", "風速<span>3m</span>"),
        '<div class="is-waterTemperature weather1_bodyUnit">17.0℃</div>',
        site.render_weather_reading("wave", "波高<span>5cm</span>"),
        site.render_winning_move("逃げ"),
    ]
)
RACE_PAGES = [
    make_fetch_row(card_url("01", DAY, 7), CARD_HTML),
    make_fetch_row(
        result_url("01", DAY, 7),
        FINISH_HTML + START_HTML + PAYOUTS_HTML + CONDITIONS_HTML,
    ),
]


def test_race_has_six_rows_with_blanks_for_missing_fields(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, race_pages=RACE_PAGES, venues=[{"jcd": "01", "venue": "一番"}]
    )
    rows = collect_dicts(
        pages.race_entries(spark, data_dir, tmp_path / "out").orderBy("waku")
    )
    race_fields = dict.fromkeys(ENTRY_COLUMNS, "") | {
        **dict(
            race_id="202401010107", date="2024-01-01", jcd="01", venue="一番", race_no=7
        ),
        **dict(sanrentan_combo="3-1-2", sanrentan_payout="1230"),
        **dict(kakuren_combos="1=3|2=3", kakuren_payouts="150|240"),
        **dict(fukusho_wakus="3", fukusho_payouts="110"),
        **dict(
            temp="1.5", weather="晴", wind_speed="3", wave_height="5", kimari_te="逃げ"
        ),
    }
    winner_fields = {
        **dict(
            reg_no="3839", player_name="試験　一号", branch="東", age="47", grade="B1"
        ),
        **dict(
            motor_no="57",
            boat_no="12",
            rank="1",
            result_time="1'50\"3",
            course="1",
            st=".12",
        ),
    }
    fields_by_lane = {"3": winner_fields, "5": {"course": "2", "st": ".01"}}
    assert rows == [
        race_fields | {"waku": waku} | fields_by_lane.get(waku, {}) for waku in "123456"
    ]
    assert (tmp_path / "out/entries/year=2024/month=1").is_dir()


def test_typed_entries_preserve_false_start_flag_and_negative_temperature(
    spark, tmp_path
):
    typed_df = pages.race_entries_typed(
        spark, write_inputs(tmp_path, race_pages=RACE_PAGES)
    )
    columns = ("waku", "st", "st_flag", "temp", "kakuren_payouts", "result_seconds")
    assert collect_sorted_tuples(typed_df.where("waku in (3, 5, 6)"), *columns) == [
        (3, Decimal("0.12"), None, Decimal("-1.5"), [150, 240], Decimal("110.3")),
        (5, Decimal("0.01"), "F", Decimal("-1.5"), [150, 240], None),
        (6, None, None, Decimal("-1.5"), [150, 240], None),
    ]


def test_dead_heat_keeps_both_payouts(spark):
    payouts_df = extraction.race_payouts_long(attempts(spark, *RACE_PAGES)).where(
        "bet_type = '3連単'"
    )
    assert collect_sorted_tuples(payouts_df, "seq", "combo") == [
        (1, "3-1-2"),
        (2, "3-2-1"),
    ]


def test_responses_produce_the_same_entries_in_every_encoding(spark, tmp_path):
    encodings = ("utf-8", "utf-8-sig", "euc-jp", "shift_jis")
    # The last body is intentionally undecodable.
    bodies = [
        *(site.render_card("競争").encode(encoding) for encoding in encodings),
        b"\xff\x81",
    ]
    responses = [
        make_response_row(card_url("99", DAY, rno), body)
        for rno, body in enumerate(bodies, 1)
    ]
    entries_df = pages.response_entries(
        spark, write_inputs(tmp_path, raw_responses=responses * 2)
    )
    assert collect_sorted_tuples(
        entries_df, "race_no", "waku", "venue", "reg_no", "player_name"
    ) == [
        (rno, waku, "99", f"400{waku}", "競争")
        for rno in (1, 2, 3, 4)
        for waku in "123456"
    ]


def test_row_failure_does_not_affect_other_rows_sections_or_pages(spark, failing_text):
    # Simulated failures: an injected fault, an undecodable character and a truncated download.
    result_pages = [
        FINISH_HTML
        + START_HTML
        + PAYOUTS_HTML.replace("2=3", site.FAULT)
        + CONDITIONS_HTML,
        table(render_row("1", "3", "", "&#xD800;"), render_row("2", "4", "", ""))
        + START_HTML,
        FINISH_HTML + START_HTML + PAYOUTS_HTML[: PAYOUTS_HTML.index("1=3")],
    ]
    fetches = [
        make_fetch_row(result_url("01", DAY, rno), html)
        for rno, html in enumerate(result_pages, 1)
    ]
    single_batch_df = attempts(spark, *fetches, *RACE_PAGES).coalesce(1)
    outcomes = {
        (int(row["race_id"][-2:]), row["section"]): row
        for row in collect_dicts(page_audits.section_outcomes(single_batch_df))
    }
    summary = {
        key: (row["status"], row["record_count"]) for key, row in outcomes.items()
    }
    sections = ("finish", "start", "payouts", "conditions")
    assert [
        [summary[rno, section] for section in sections] for rno in (1, 2, 3, 7)
    ] == [
        [("ok", 1), ("ok", 2), ("failed", 4), ("ok", 1)],
        [("failed", 2), ("ok", 2), ("missing", 0), ("missing", 0)],
        [("ok", 1), ("ok", 2), ("failed", 2), ("missing", 0)],
        [("ok", 1), ("ok", 2), ("ok", 5), ("ok", 1)],
    ]
    assert summary[7, "entrants"] == ("ok", 2)
    assert outcomes[1, "payouts"]["error"] == "RuntimeError: injected"
    assert outcomes[3, "payouts"]["error"] == "the page ends inside the section"
    assert json.loads(outcomes[3, "payouts"]["records"])[1]["combo"] == "3-2-1"


def test_jobs_report_parse_failures_without_overwriting_valid_rows(
    spark, tmp_path, failing_text
):
    finish_html = table(
        render_row("1", "3", "", "1'50\"3"), render_row("2", "4", "", site.FAULT)
    )
    data_dir = write_inputs(
        tmp_path,
        race_pages=[make_fetch_row(result_url("01", DAY, 1), finish_html)],
        entry_archive=[make_archive_row(f"{DAY}0101", "4", rank="2")],
    )
    entries_df = pages.race_entries(spark, data_dir, tmp_path / "entries")
    assert collect_sorted_tuples(entries_df.where("rank != ''"), "waku") == [("3",)]
    merged_df = archive.archive_upsert(spark, data_dir, tmp_path / "merged")
    assert collect_sorted_tuples(merged_df, "action", "waku", "rank") == [
        ("kept", "4", "2")
    ]
    for output in ("entries", "merged"):
        quarantine_df = spark.read.parquet(f"{tmp_path}/{output}/quarantine")
        assert collect_sorted_tuples(quarantine_df) == [
            (f"{DAY}0101", "RuntimeError: injected")
        ]
    with pytest.raises(PySparkException, match=f"{DAY}0101: RuntimeError"):
        pages.race_finish(spark, data_dir).collect()
