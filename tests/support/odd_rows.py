"""Synthetic edge-case rows for the input tables. Many are intentionally malformed."""

from tests.support import site
from tests.support.rows import (
    CSV_HEADER,
    make_checkpoint_json,
    make_csv_line,
    make_fetch_row,
    make_partial_file_rows,
    make_response_row,
    run,
    save,
    make_archive_row,
)
from tests.support.site import (
    card_url,
    render_entrant,
    index_url,
    render_links,
    list_url,
    result_url,
    render_row,
    table,
)

JCD, DAY = "77", "20260315"
# Later than any fetch in the sample data, so pages using this offset are the latest version.
LATE_OFFSET_SECONDS = 400 * 86_400
EDGE_CASE_TEXTS = [
    *("a,b", 'say "hi"', '"', '""', "two\nlines", "two\r\nlines", "return\r", "\n"),
    *(
        " padded ",
        "\t",
        "back\\slash\\",
        '\\",',
        "#note",
        "﻿mark",
        "null",
        "🚤" * 3_000,
    ),
]

_MALFORMED_URLS = [
    *("", "?", "index?hd=20260315", index_url(DAY) + "\n", index_url(DAY).upper()),
    *(
        index_url(day)
        for day in ("20230229", "00000101", "２０２６０３１５", "202603150")
    ),
    *(card_url(JCD, DAY, rno) for rno in ("0", "01", "1000000000", "")),
    list_url(JCD, DAY) + "&page=0",
    f"{site.BASE_URL}racelist?jcd={JCD}&hd={DAY}&rno=1",
]
_EDGE_CASE_CARD = "".join(
    [
        "<!-- <tr><td>１</td></tr> --><SCRIPT>if (a<b) x = '<td>'</SCRIPT ><script src='x'/>",
        render_entrant("１", name="first"),
        render_entrant(
            "１", "no. 12345 / a9", "1 < 2 &amp; <b title='<td>'>3</b>", "a/b/c ７歳"
        ),
        render_entrant("2"),
        render_entrant(
            "３", starts="F99999999999<br>L<br>0.155", motor="５７x<br>1000<br>.5"
        ),
        render_entrant("４").replace("</td>", "</td></b></p>").upper(),
        render_entrant("５").replace("<div>", "<div/>"),
        render_entrant("１２"),
        render_entrant("６").removesuffix("</td></tr>"),
    ]
)
_EDGE_CASE_RESULT = "".join(
    [
        table(
            render_row("１", "3", "", "1'50\"3"),
            render_row("1", "4", "", ""),
            render_row("Ｆ", "5", "", "x"),
        ),
        table(
            site.start("１", "3", "F.01"),
            site.start("", "4", ".2"),
            site.start("3", "5", "L"),
        ),
        table(
            render_row("1-2", "¥100", "1"),
            render_row("拡連複", "", "", ""),
            render_row("1=3", "¥　 1,500", "1"),
            render_row("", "1=3", "特払い", "1"),
            render_row("単勝", "3", "¥", "1"),
            render_row("新式", "3", "￥110", "1", "extra"),
        ),
        site.render_weather_reading("direction", "気温<span>-1.5℃</span>"),
        site.render_weather_reading("wind", "."),
        site.render_weather_reading("wave", "波高５cm"),
        '<div class="is-weather weather1_bodyUnit">晴</div>',
        site.render_winning_move("逃げ") + site.render_winning_move(" 差し "),
    ]
)
_PAGINATED_URLS = [
    list_url(JCD, DAY),
    *(f"{list_url(JCD, DAY)}&page={page_no}" for page_no in range(2, 8)),
]
_RETRIES = [
    make_fetch_row(card_url(JCD, DAY, 4), None, 3_590, 429),
    make_fetch_row(
        card_url(JCD, DAY, 4), None, 3_604.999999, None, attempt=2, failure="connection"
    ),
    make_fetch_row(card_url(JCD, DAY, 4), "busy", 3_634.999999, 503, attempt=3),
    make_fetch_row(card_url(JCD, DAY, 4), None, 90_000, 500, attempt=4),
    make_fetch_row(card_url(JCD, DAY, 4), None, 90_000, 200, attempt=5),
]

RACE_PAGES = [
    *(make_fetch_row(url, render_links(url, "/")) for url in _MALFORMED_URLS),
    make_fetch_row(
        index_url(DAY),
        render_links(
            f"/x?hd={DAY}&jcd=01",
            f"/x?jcd=55&hd=20260399&to=resultlist?jcd={JCD}&hd={DAY}",
            "/x?jcd=02&hd=20231231&copy=1".replace("&copy", "&amp;copy"),
            "/x?jcd=03&hd=20260399",
            _PAGINATED_URLS[0],
        ),
        LATE_OFFSET_SECONDS,
    ),
    *(
        make_fetch_row(
            url, render_links(_PAGINATED_URLS[0], *_PAGINATED_URLS[n : n + 1])
        )
        for n, url in enumerate(_PAGINATED_URLS, 1)
    ),
    make_fetch_row(
        _PAGINATED_URLS[-1],
        render_links(
            *(
                result_url(JCD, DAY, n)
                for n in (0, 1, 2, "03", 4, 123, 999_999_999, 10**20)
            )
        ),
        seconds=1,
    ),
    make_fetch_row("https://ring.example/a", render_links("https://ring.example/b")),
    make_fetch_row(
        "https://ring.example/b",
        "<A HREF=https://ring.example/a><a href><a name=x><a href=''>",
    ),
    make_fetch_row(card_url(JCD, DAY, 1), _EDGE_CASE_CARD, collector_id=None),
    make_fetch_row(result_url(JCD, DAY, 1), site.render_result(), seconds=3_599),
    make_fetch_row(
        result_url(JCD, DAY, 1), site.render_result("654321"), seconds=3_600
    ),
    make_fetch_row(result_url(JCD, DAY, 1), _EDGE_CASE_RESULT, seconds=3_600),
    make_fetch_row(result_url(JCD, DAY, 1), "gone", seconds=9_000, status=404),
    make_fetch_row(result_url(JCD, DAY, 2), ""),
    make_fetch_row(
        result_url(JCD, DAY, 3),
        table(render_row(table(render_row("1", "2", "3", "4")), "x")) + "</HTML>",
    ),
    *(
        make_fetch_row(card_url(JCD, DAY, 123), site.render_card(f"x{text}x"))
        for text in EDGE_CASE_TEXTS[:6]
    ),
    make_fetch_row(card_url(JCD, DAY, 999_999_999), site.render_card('", \\')),
    make_fetch_row(card_url("01", "20240229", 1), site.render_card()),
    *_RETRIES,
    *_RETRIES,
]

RAW_RESPONSES = [
    *(
        make_response_row(card_url(JCD, DAY, rno), site.render_card().encode(encoding))
        for rno, encoding in enumerate(("utf-8", "utf-8-sig", "euc-jp", "shift_jis"), 1)
    ),
    *(
        make_response_row("x", body)
        for body in (None, b"", b"\xff\xfe\x81", b"\xed\xa0\x80", b"\xc0\xaf")
    ),
    make_response_row("x", "﻿﻿twice".encode()),
]

_NUMERIC_STRINGS = [
    "47.0",
    "47.00",
    "0",
    "007",
    "-1",
    "+1",
    " 1",
    "1\n",
    "１",
    "1e1",
    ".",
    "1.",
    "9" * 11,
]
_NUMERIC_COLUMNS = (
    "reg_no",
    "age",
    "rank",
    "course",
    "motor_no",
    "temp",
    "wind_speed",
    "tansho_payout",
)
_START_TIMINGS = ["0.1", "0.155", "0.", "00.1", ".995", "99.995", "F.01", "0.1\n"]
_PAYOUT_LISTS = [
    ("1=2||2=3", "1|x|3|4"),
    ("|", "|"),
    ("1=2|1=2", "100|200"),
    ("1=2", "1" * 19),
]

ENTRY_ARCHIVE = [
    *(
        make_archive_row(race_id, "1")
        for race_id in (None, "", "202302290101", "20230201010", "202302010101\n")
    ),
    *(
        make_archive_row("202302017701", waku)
        for waku in (None, "", "0", "7", "1.0", "１")
    ),
    *(
        make_archive_row(
            f"2023020277{i:02}",
            "1",
            player_name=text,
            kimari_te=text,
            reg_no="1",
            jcd="7",
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        make_archive_row(
            f"2023020377{i * 9_999:02}", "2", **dict.fromkeys(_NUMERIC_COLUMNS, value)
        )
        for i, value in enumerate(_NUMERIC_STRINGS)
    ),
    *(
        make_archive_row(
            f"2023020477{i:03}", "3", st=timing, course="3", reg_no="2", rank="1"
        )
        for i, timing in enumerate(_START_TIMINGS)
    ),
    *(
        make_archive_row(
            f"2023020577{i:02}", "4", kakuren_combos=combos, kakuren_payouts=amounts
        )
        for i, (combos, amounts) in enumerate(_PAYOUT_LISTS, 1)
    ),
    *(
        make_archive_row(
            "2023123177999999999",
            waku,
            reg_no=reg_no,
            rank=rank,
            course="1",
            grade="a1",
        )
        for waku, reg_no, rank in zip("123456", "112345", "113366")
    ),
    make_archive_row(
        "202401017701", "1", reg_no="1", rank="1", course="1", result_time="9'99\"9"
    ),
    make_archive_row("202406287701", "1", seconds=5, reg_no="1", rank="2", course="1"),
    make_archive_row(
        "202406287701", "1", seconds=5, reg_no="1", rank="3", file_month="2023-03"
    ),
    make_archive_row(
        "202406287701", "1", seconds=4, reg_no="1", rank="4", file_month="2022-12"
    ),
    *(make_archive_row("202505057701", waku) for waku in "123456"),
]

_LISTED_RACES = [[JCD, DAY, str(rno)] for rno in (2, 1, 123, 2, 3, *range(200, 260))]
_INVALID_ITEMS = [
    None,
    5,
    [],
    {},
    [JCD, DAY],
    [JCD, DAY, 1],
    [JCD, DAY, None],
    [JCD, DAY, "1\n"],
]
_WRONG_SHAPE_ITEMS = [
    f'["{JCD}","{DAY}","1"]',
    [f"{JCD},{DAY}", "1"],
    [[JCD], [DAY], ["1"]],
]
_CHECKPOINT_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "{}",
        " {}\n",
        "{} {}",
        "{},{}",
        "{}x",
        "{'a': 1}",
    ),
    *(
        '{"done_items": 5, "all_races": {"a": 1}}',
        '{"all_races": "[]", "saved_at": null}',
    ),
    make_checkpoint_json(_LISTED_RACES)[:-1],
    make_checkpoint_json(_INVALID_ITEMS, _WRONG_SHAPE_ITEMS),
]

CHECKPOINT_SAVES = [
    *(
        save(collector_id, "2022-12", body)
        for collector_id, body in enumerate(_CHECKPOINT_BODIES, 900)
    ),
    save(900, "2026-03", make_checkpoint_json(_LISTED_RACES, _LISTED_RACES)),
    save(
        900,
        "2026-03",
        make_checkpoint_json([[JCD, DAY, "002"], [JCD, DAY, "9"]], _LISTED_RACES),
        seconds=1,
    ),
    save(900, "2026-03", "{", seconds=2),
    save(
        901,
        "2026-03",
        make_checkpoint_json([], [["01", "20240229", "1"], [JCD, "20269999", "0"]]),
    ),
]

_DONE_RACE = f"{DAY}{JCD}02"
PARTIAL_LINES = [
    *make_partial_file_rows(
        "2026-03",
        f"﻿{CSV_HEADER}\r",
        make_csv_line(_DONE_RACE, "1", player_name="superseded"),
        make_csv_line(
            _DONE_RACE, "1", player_name='"a,""b"""', jcd="7", st="0.1", race_no="2"
        )
        + "\r",
        make_csv_line(
            f'"{_DONE_RACE}"', '"2"', branch='""', grade='""""', race_no="2.0"
        ),
        make_csv_line(_DONE_RACE, "3", player_name=" x\\", kimari_te="x\r\r"),
        *(
            make_csv_line(_DONE_RACE, "4", branch=text)
            for text in ('"open', 'a"b', '"a"b', "a,b")
        ),
        make_csv_line(f"{DAY}{JCD}09", "6"),
        make_csv_line(f"{DAY}{JCD}01", "1", player_name="not done"),
        *(
            CSV_HEADER,
            "",
            None,
            make_csv_line("x", "1"),
            make_csv_line(_DONE_RACE, "7"),
        ),
    ),
    *make_partial_file_rows(
        "2026-03", CSV_HEADER + ",extra", make_csv_line(_DONE_RACE, "5")
    ),
    *make_partial_file_rows("2026-03", CSV_HEADER, make_csv_line(_DONE_RACE, "6"))[1:],
    *make_partial_file_rows("2026-03", None),
]

COLLECTOR_RUNS = [
    run("2023-02", 0, 3_600, 0, repo_url=""),
    run("2023-02", 3_590, 3_593, 2, error_text="half"),
    run("2023-02", 3_600, 3_600, None),
    run("2023-02", 9_000, -3, 0),
    run("2023-02", 0, None, None),
    run("2030-01", 0, 310 * 60 + 1e-6, 0, error_text="🚤\n" * 400),
]

TABLES = {
    "race_pages": RACE_PAGES,
    "raw_responses": RAW_RESPONSES * 2,
    "entry_archive": ENTRY_ARCHIVE * 2,
    "checkpoint_saves": CHECKPOINT_SAVES * 2,
    "partial_lines": PARTIAL_LINES * 2,
    "collector_runs": COLLECTOR_RUNS,
}
