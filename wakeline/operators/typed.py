"""Convert entries to typed flat and nested schemas. Values that cannot be cast become null."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    min_by,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from wakeline.functions import keys
from wakeline.functions.text import empty_to_null, to_decimal, to_integer
from wakeline.schemas import BET_TYPES, ENTRY_COLUMNS, LIST_BET_TYPES

# Data type of each numeric column, or the element type for list columns.
NUMERIC_TYPES = {
    **dict.fromkeys(
        ["waku", "reg_no", "age", "motor_no", "boat_no", "rank", "course"], "int"
    ),
    **dict.fromkeys(["tansho_waku", "fukusho_wakus"], "int"),
    **dict.fromkeys([payout for _, _, payout in BET_TYPES.values()], "bigint"),
    **dict.fromkeys(
        ["temp", "wind_speed", "water_temp", "wave_height"], "decimal(4,1)"
    ),
    "st": "decimal(4,2)",
}
LIST_COLUMNS = [
    column for bet_type in LIST_BET_TYPES for column in BET_TYPES[bet_type][1:]
]

DOCUMENT_COLUMNS = [
    "weather",
    "wind_speed",
    "wave_height",
    "kimari_te",
    "sanrentan_payout",
]
ENTRANT_FIELDS = [
    "waku",
    "reg_no",
    "grade",
    "motor_no",
    "boat_no",
    "course",
    "st",
    "rank",
]


def _parse_numeric(data_type: str | None, text: Column) -> Column:
    if data_type is None:
        return empty_to_null(text)
    return (to_decimal if data_type.startswith("decimal") else to_integer)(
        text, data_type
    )


def _race_keys() -> dict[str, Column]:
    return {
        "date": keys.parse_date("race_id"),
        "jcd": keys.venue_of("race_id"),
        "race_no": keys.number_of("race_id"),
    }


def _result_seconds() -> Column:
    minutes, seconds, tenths = (
        substring("result_time", start, length).cast("int")
        for start, length in ((1, 1), (3, 2), (6, 1))
    )
    total = (minutes * 600 + seconds * 10 + tenths).cast("decimal(5,0)") / 10
    has_valid_format = col("result_time").rlike(r"""^[0-9]'[0-9]{2}"[0-9]\z""")
    return when(has_valid_format, total.cast("decimal(4,1)"))


@cache
def _conversion_expressions() -> tuple[Column, ...]:
    exprs = {}
    for name in ENTRY_COLUMNS[1:]:
        convert = partial(_parse_numeric, NUMERIC_TYPES.get(name))
        if name in LIST_COLUMNS:
            exprs[name] = transform(split(empty_to_null(name), r"\|"), convert)
        else:
            exprs[name] = convert(col(name))
    exprs |= _race_keys() | {"result_seconds": _result_seconds()}
    return tuple(expr.alias(name) for name, expr in exprs.items())


def typed_entries(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast cleaned entry rows, deriving the date, venue code and race number from the race ID."""
    return entries.select("race_id", *_conversion_expressions(), *passthrough_cols)


def race_documents(typed_df: DataFrame) -> DataFrame:
    """Build one nested record per race, taking race-level values from its lowest lane."""
    races = typed_df.groupBy("race_id").agg(
        min_by(struct(*DOCUMENT_COLUMNS), "waku").alias("race"),
        sort_array(collect_list(struct(*ENTRANT_FIELDS))).alias("entrants"),
    )
    finishers = F.filter("entrants", lambda entrant: entrant["rank"].isNotNull())
    by_rank = sort_array(
        transform(
            finishers,
            lambda e: struct(e["rank"].alias("rank"), e["waku"].alias("waku")),
        )
    )
    return races.select(
        "race_id",
        *(expr.alias(name) for name, expr in _race_keys().items()),
        "race.*",
        empty_to_null(array_join(by_rank["waku"].cast("array<string>"), "-")).alias(
            "finish_order"
        ),
        "entrants",
    )
