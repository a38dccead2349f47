"""The sections of a race card and a result page: where each stands and the rules for its text.

A page is read in its own row, so sections need no shuffle and can be combined freely in one pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from wakeline.functions.selectors import (
    GLUED,
    LENGTH,
    PIECES,
    SPACED,
    Elements,
    Reading,
    fields,
    isolated,
    pick,
    with_class,
)
from wakeline.functions.text import (
    ascii_digits,
    first_match,
    or_blank,
    or_null,
    strip_space,
)
from wakeline.functions.urls import CARD, RESULT
from wakeline.schemas import BET_TYPES, LANES, LIST_BET_TYPES
from wakeline.session import use_small_batches

# The site's class names. A result page has tables of the first class in the order finish, start,
# payouts, remarks.
RESULT_TABLE_CLASS = "is-w495"
START_BOX_CLASS = "table1_boatImage1"
COURSE_CLASS = "table1_boatImage1Number"
TIMING_CLASS = "table1_boatImage1TimeInner"
TABLE_BLOCK_CLASS = "table1"
WEATHER_BLOCK_CLASS = "weather1_bodyUnit"
WEATHER_CLASSES = {
    "temp": "is-direction",
    "weather": "is-weather",
    "wind_speed": "is-wind",
    "water_temp": "is-waterTemperature",
    "wave_height": "is-wave",
}
FINISH_TABLE, START_TABLE, PAYOUT_TABLE = range(3)

# How the site writes its values, as patterns and plain text.
CARD_LANES = "１２３４５６"
REG_NO = r"\d{4}"
GRADE = r"[A-Ba-b]\d"
BRANCH_AND_AGE = r"(\S+)/\S+\s+(\d+)歳"
EQUIPMENT_NO = r"^\d+"
BOAT_PICTURE = r"img_boat2_(\d)"
START_TIMING = r"\.\d+"
CURRENCY_MARKS = "[¥,￥]"
MEASUREMENT = r"[\d.]+"
WINNING_MOVE_HEADER = "決まり手"

TR, TD, TH, DIV, IMG = map(Elements, ("tr", "td", "th", "div", "img"))
RESULT_TABLES = with_class("table", RESULT_TABLE_CLASS)
WEATHER_BLOCKS = {
    name: Elements("div", "class", rf"^\s*{WEATHER_BLOCK_CLASS}\s+{token}\s*$")
    for name, token in WEATHER_CLASSES.items()
}
# Racer details stand in divs, which an entrant's sub-rows lack.
ENTRANT_ROWS = TR.where(DIV.count(), least=1)

# Where an entrant's decimal form figures stand: (cell, text node), both counted from 0.
FORM_FIGURES = {
    "mean_st": (3, 2),
    "national_rate": (4, 0),
    "national_top2": (4, 1),
    "local_rate": (5, 0),
    "local_top2": (5, 1),
    "motor_top2": (6, 1),
    "motor_top3": (6, 2),
    "boat_top2": (7, 1),
    "boat_top3": (7, 2),
}


@dataclass(frozen=True)
class Section:
    """`markup` picks text from pages of one kind, and `rules` turn that text into records."""

    name: str
    kind: str
    markup: Reading
    rules: Callable[[Column], Column] = lambda picked: picked

    @cached_property
    def records(self) -> Column:
        """Kept because building an expression takes many calls into the JVM."""
        return self.rules(col(f"{self.kind}.{self.name}.value")).alias(self.name)


def read_sections(pages: DataFrame, *sections: Section) -> DataFrame:
    """Replace `html` with a column per section, and `errors` with a field per section.

    A section is empty on pages of another `kind`, and lacks the rows whose reading failed.
    """

    def pick_from(kind: str) -> Column:
        readings = {s.name: isolated(s.markup) for s in sections if s.kind == kind}
        return pick(when(col("kind") == kind, col("html")), fields(**readings)).alias(
            kind
        )

    use_small_batches(pages.sparkSession)
    kept = [column for column in pages.columns if column != "html"]
    picked = map(pick_from, kinds_of(*sections))
    errors = struct(*(col(f"{s.kind}.{s.name}.error").alias(s.name) for s in sections))
    records = (section.records for section in sections)
    return pages.select(*kept, *picked).select(*kept, *records, errors.alias("errors"))


def kinds_of(*sections: Section) -> list[str]:
    return sorted({section.kind for section in sections})


def each_lane() -> Column:
    """Six rows for every input row, with the lanes as `waku`."""
    return explode(lit(list(LANES))).alias("waku")


@cache
def for_lane(records: str) -> Column:
    """The section's record for the lane `waku`, or null. Of two such, the later one counts."""
    return try_element_at(
        F.filter(records, lambda row: row["waku"] == col("waku")), lit(-1)
    )


def _entrant_markup(**readings: Reading) -> Reading:
    """An entrant's row has eight cells, one character for the lane, and racer details."""
    rows = TR.where(TD.count(), least=8).where(TD.first(LENGTH), 1, 1)
    rows = rows.where(TD.nth(2, DIV.count()), least=1)
    return rows.each(fields(lane=TD.first(GLUED), **readings))


def _per_entrant(
    rows: Column, describe: Callable[[Column], list[Column]] = lambda row: []
) -> Column:
    """The lane is a full-width digit."""

    def record(row: Column) -> Column:
        return struct(ascii_digits(row["lane"]).alias("waku"), *describe(row))

    return transform(F.filter(rows, lambda row: row["lane"].isin(*CARD_LANES)), record)


FILLED_LANES = Section("lanes", CARD, _entrant_markup(), _per_entrant)


def _racer_and_equipment(row: Column) -> list[Column]:
    return [
        first_match(row["licence"], REG_NO).alias("reg_no"),
        row["name"].alias("player_name"),
        first_match(row["origin"], BRANCH_AND_AGE, 1).alias("branch"),
        first_match(row["origin"], BRANCH_AND_AGE, 2).alias("age"),
        upper(first_match(row["licence"], GRADE)).alias("grade"),
        first_match(row["motor"], EQUIPMENT_NO).alias("motor_no"),
        first_match(row["boat"], EQUIPMENT_NO).alias("boat_no"),
    ]


ENTRANTS = Section(
    "entrants",
    CARD,
    _entrant_markup(
        licence=TD.nth(2, DIV.nth(0, SPACED)),
        name=TD.nth(2, DIV.nth(1, GLUED)),
        origin=TD.nth(2, DIV.nth(2, SPACED)),
        # Spaced, or the rates that follow would run into the number.
        motor=TD.nth(6, SPACED),
        boat=TD.nth(7, SPACED),
    ),
    lambda rows: _per_entrant(rows, _racer_and_equipment),
)


def _form_figures(row: Column) -> list[Column]:
    """A figure that is absent or of another form is null."""

    def number(cell: int, piece: int, pattern: str, data_type: str) -> Column:
        text = get(row[f"cell_{cell}"], piece)
        return or_null(first_match(text, rf"^{pattern}\z", 1)).try_cast(data_type)

    return [
        number(3, 0, "F([0-9]+)", "int").alias("f_count"),
        number(3, 1, "L([0-9]+)", "int").alias("l_count"),
        *(
            number(*place, r"([0-9]+(?:\.[0-9]{1,2})?)", "decimal(5,2)").alias(name)
            for name, place in FORM_FIGURES.items()
        ),
    ]


FORM = Section(
    "form",
    CARD,
    _entrant_markup(
        **{f"cell_{cell}": TD.nth(cell, PIECES) for cell, _ in FORM_FIGURES.values()}
    ),
    lambda rows: _per_entrant(rows, _form_figures),
)


def _finishers(rows: Column) -> Column:
    """Boats that did not finish are left out."""
    records = transform(
        rows, lambda row: row.withField("rank", ascii_digits(row["rank"]))
    )
    return F.filter(
        records, lambda row: row["rank"].isin(*LANES) & row["waku"].isin(*LANES)
    )


_FINISH_ROWS = (
    TR.where(TD.count(), least=4)
    .where(TD.first(LENGTH), 1, 1)
    .where(TD.nth(1, LENGTH), 1, 1)
)
_FINISHER = fields(
    waku=TD.nth(1, GLUED), rank=TD.first(GLUED), result_time=TD.nth(3, GLUED)
)
FINISH = Section(
    "finish",
    RESULT,
    RESULT_TABLES.nth(FINISH_TABLE, _FINISH_ROWS.each(_FINISHER)),
    _finishers,
)


def _starters(boxes: Column) -> Column:
    """The lane is told only by the boat's picture."""
    records = transform(
        boxes,
        lambda box: struct(
            first_match(box["picture"], BOAT_PICTURE, 1).alias("waku"),
            box["course"].alias("course"),
            first_match(box["timing"], START_TIMING).alias("st"),
            first_match(box["timing"], "^[FL]").alias("st_flag"),
        ),
    )
    return F.filter(
        records, lambda row: (row["course"] != "") & row["waku"].isin(*LANES)
    )


_START_BOX = Elements("div", "class", START_BOX_CLASS).first(
    fields(
        course=Elements("span", "class", COURSE_CLASS).first(GLUED),
        picture=IMG.first(IMG.value_of("src")),
        timing=with_class("span", TIMING_CLASS).first(GLUED),
    )
)
START = Section(
    "start", RESULT, RESULT_TABLES.nth(START_TABLE, TR.each(_START_BOX)), _starters
)


def _payouts(rows: Column) -> Column:
    """A four-cell row may name the bet type, which later rows inherit even if it pays nothing."""

    def number_if_naming(cells: Column, index: Column) -> Column:
        return when((size(cells) == 4) & (cells[0] != ""), index + 1)

    def of_one_type(first: Column, following: Column) -> Column:
        def record(cells: Column) -> Column:
            amount = regexp_replace(element_at(cells, -2), CURRENCY_MARKS, "")
            return struct(
                element_at(rows, first)[0].alias("bet_type"),
                element_at(cells, -3).alias("combo"),
                strip_space(amount).alias("amount"),
            )

        count = coalesce(following, size(rows) + 1) - first
        return transform(F.slice(rows, first, count), record)

    naming = array_compact(transform(rows, number_if_naming))
    records = flatten(zip_with(naming, F.slice(naming, 2, size(rows)), of_one_type))
    return F.filter(records, lambda row: (row["combo"] != "") & (row["amount"] != ""))


_PAYOUT_ROWS = TR.where(TD.count(), 3, 4).each(TD.each(GLUED))
PAYOUTS = Section(
    "payouts", RESULT, RESULT_TABLES.nth(PAYOUT_TABLE, _PAYOUT_ROWS), _payouts
)


@cache
def payout_columns() -> tuple[Column, ...]:
    """The 14 payout columns from the records of `PAYOUTS`."""

    def entries_of(label: str) -> Column:
        return F.filter(PAYOUTS.name, lambda row: row["bet_type"] == label)

    columns = []
    for bet_type, (label, *names) in BET_TYPES.items():
        entries = entries_of(label)
        for field, name in zip(("combo", "amount"), names):
            values = entries[field]
            text = (
                array_join(values, "|")
                if bet_type in LIST_BET_TYPES
                else get(values, 0)
            )
            columns.append(or_blank(text).alias(name))
    return tuple(columns)


def _conditions(picked: Column) -> Column:
    """One record: the five readings, the winning move, and the sign that `temp` leaves out."""
    readings = (
        (
            picked[name]
            if name == "weather"
            else first_match(picked[name], MEASUREMENT)
        ).alias(name)
        for name in WEATHER_BLOCKS
    )
    moves = F.filter(
        picked["blocks"], lambda block: block["header"].contains(WINNING_MOVE_HEADER)
    )
    return struct(
        *readings,
        or_blank(try_element_at(moves, lit(-1))["cell"]).alias("kimari_te"),
        (first_match(picked["temp"], r"^[^\d.]*-\.*\d") != "").alias("below_zero"),
    )


_HEADED_BLOCKS = (
    with_class("div", TABLE_BLOCK_CLASS)
    .where(TD.count(), least=1)
    .where(TH.first(LENGTH), least=len(WINNING_MOVE_HEADER))
)
CONDITIONS = Section(
    "conditions",
    RESULT,
    fields(
        **{name: block.first(GLUED) for name, block in WEATHER_BLOCKS.items()},
        blocks=_HEADED_BLOCKS.each(
            fields(header=TH.first(GLUED), cell=TD.first(GLUED))
        ),
    ),
    _conditions,
)

# What the entry table is made of.
ENTRY_SECTIONS = (ENTRANTS, FINISH, START, PAYOUTS, CONDITIONS)
