"""Validate, deduplicate and repair the stored entry rows.

Monthly files were reloaded with schema inference and rewritten, which turned `01` into `1`, `47`
into `47.0`, `.10` into `0.1` and '' into null. They also contain duplicates and later corrections.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    substr,
    substring_index,
    when,
)

from wakeline.functions import keys
from wakeline.functions.text import or_blank
from wakeline.operators.ordering import (
    first_per_key,
    latest_per_key,
    latest_where_repeated,
)
from wakeline.schemas import ENTRY_COLUMNS, LANES, PAYOUT_COLUMNS

ENTRY_KEY = ("race_id", "waku")
ROW_VERSION = ("saved_at", "row_id")

WHOLE_NUMBER_COLUMNS = [
    *("reg_no", "age", "motor_no", "boat_no", "rank", "course"),
    *("tansho_waku", "wind_speed", "wave_height"),
    *(column for column in PAYOUT_COLUMNS if column.endswith("_payout")),
]


def _has_valid_race_id() -> Column:
    return col("race_id").rlike(rf"^{keys.VALID_DATE_PATTERN}[0-9]{{4,11}}\z")


def _has_valid_lane() -> Column:
    return col("waku").isin(*LANES)


def invalid_key_reason() -> Column:
    """Return the reason a row's key (race ID and lane) is invalid, or null if it is valid."""
    lane_reason = when(_has_valid_lane(), None).otherwise("bad_waku")
    return when(_has_valid_race_id(), lane_reason).otherwise("bad_race_id")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.where(_has_valid_lane() & _has_valid_race_id())


def find_invalid_rows(archive: DataFrame) -> DataFrame:
    """Return the distinct rows to quarantine, with a `reason` column."""
    invalid_df = archive.withColumn("reason", invalid_key_reason()).where(
        col("reason").isNotNull()
    )
    return invalid_df.distinct()


@cache
def _repair_expressions() -> dict[str, Column]:
    """Build repair expressions for the non-key columns.

    The key is already valid, and rewriting it would make Spark lose track of the partitioning.
    """
    exprs = {
        name: col(name) for name in ENTRY_COLUMNS if name not in (*ENTRY_KEY, "race_no")
    }
    for name in WHOLE_NUMBER_COLUMNS:
        is_float = exprs[name].endswith(".0") & exprs[name].rlike(r"^[0-9]+\.0\z")
        exprs[name] = when(is_float, substring_index(name, ".", 1)).otherwise(
            exprs[name]
        )
    jcd, st = exprs["jcd"], exprs["st"]
    exprs["jcd"] = when(jcd.isin(*"0123456789"), lpad(jcd, 2, "0")).otherwise(jcd)
    timing = rpad(substr(st, lit(2)), greatest(length(st) - 1, lit(3)), "0")
    exprs["st"] = when(
        st.startswith("0.") & st.rlike(r"^0\.[0-9]+\z"), timing
    ).otherwise(st)
    return {name: or_blank(expr) for name, expr in exprs.items()}


def repair_values(df: DataFrame) -> DataFrame:
    """Restore values altered by schema inference in valid rows. This operation is idempotent."""
    return df.withColumns(_repair_expressions())


def get_latest_rows(
    archive: DataFrame, key: Sequence[str] = ENTRY_KEY, shuffle_all: bool = True
) -> DataFrame:
    """Return the latest valid row for each race and lane, with its values repaired.

    Add `file_month` to `key` to deduplicate each monthly file separately. With `shuffle_all=False`
    the result is the same, but only duplicate keys are shuffled, at the cost of two extra scans.
    """
    deduplicate = latest_per_key if shuffle_all else latest_where_repeated
    return repair_values(deduplicate(filter_valid_rows(archive), key, *ROW_VERSION))


def get_first_lane_rows(archive: DataFrame) -> DataFrame:
    """Return the latest row for each race's lowest lane, for reading race-level values."""
    order_by = ["waku", *map(desc, ROW_VERSION)]
    return repair_values(
        first_per_key(filter_valid_rows(archive), ["race_id"], *order_by)
    )
