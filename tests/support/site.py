"""URL and HTML builders for the race site. All names and figures are synthetic test data."""

from wakeline.functions.urls import RACE_PATH, DEFAULT_SITE

BASE_URL = DEFAULT_SITE + RACE_PATH


def index_url(hd: str) -> str:
    return f"{BASE_URL}index?hd={hd}"


def list_url(jcd: str, hd: str) -> str:
    return f"{BASE_URL}resultlist?jcd={jcd}&hd={hd}"


def card_url(jcd: str, hd: str, rno: int | str) -> str:
    return f"{BASE_URL}racelist?rno={rno}&jcd={jcd}&hd={hd}"


def result_url(jcd: str, hd: str, rno: int | str) -> str:
    return f"{BASE_URL}raceresult?rno={rno}&jcd={jcd}&hd={hd}"


def render_links(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


def render_row(*cells: str) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def table(*rows: str) -> str:
    return f'<table class="is-w495">{"".join(rows)}</table>'


def render_entrant(
    lane: str,
    licence: str = "3839 / <span>b1</span>",
    name: str = "<a>試験　一号</a>",
    origin: str = "東/西 <br>47歳/62.1kg",
    starts: str = "F1<br>L0<br>0.15",
    motor: str = "57<br>33.33<br>50.00",
) -> str:
    racer_html = f"<div>{licence}</div><div>{name}</div><div>{origin}</div>"
    return render_row(
        lane,
        "<img>",
        racer_html,
        starts,
        "5.5<br>30.1",
        "6<br>-",
        motor,
        "12<br>30.00<br>45.00",
    )


def start(course: str, lane: str, timing: str) -> str:
    return render_row(
        f'<div class="table1_boatImage1"><span class="table1_boatImage1Number is-type1">{course}'
        f'</span><img src="/img/img_boat2_{lane}.png">'
        f'<span class="table1_boatImage1TimeInner">{timing}</span></div>'
    )


def render_weather_reading(kind: str, text: str) -> str:
    return f'<div class="weather1_bodyUnit is-{kind}">{text}</div>'


def render_winning_move(text: str) -> str:
    return f'<div class="table1"><table><tr><th>決まり手</th></tr>{render_row(text)}</table></div>'


def render_card(name: str = "試験") -> str:
    rows = (
        render_entrant(lane, f"400{int(lane)} / A1", name) for lane in "１２３４５６"
    )
    return f"<html><table>{''.join(rows)}</table></html>"


def render_result(finish_order: str = "123456") -> str:
    finish_rows = (
        render_row(str(rank), lane, "", "1'50\"3")
        for rank, lane in enumerate(finish_order, 1)
    )
    start_rows = (start(lane, lane, ".10") for lane in "123456")
    payout_row = render_row("単勝", finish_order[0], "¥1,230", "1")
    return f"<html>{table(*finish_rows)}{table(*start_rows)}{table(payout_row)}</html>"


# Thousands of unclosed rows, each nested inside the previous one.
DEEPLY_NESTED_HTML = "<tr><td><div>x" * 9_000
# Text that triggers a parse failure when the `failing_text` fixture is active.
FAULT = "FAULT"
