"""Conversions for scraped text. Invalid input yields '' or null instead of failing the job.

Patterns end in `\\z`, because `$` would also accept a trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    translate,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def or_blank(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the first regex match, or ''. Digit and whitespace classes are Unicode-aware."""
    return or_blank(regexp_extract(text, f"(?U){pattern}", group))


def strip_space(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's `trim` leaves U+00A0 and U+3000."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def to_ascii_digits(text: Column) -> Column:
    return translate(text, "０１２３４５６７８９", "0123456789")


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Cast ASCII digits to an integer. Signs, spaces, non-numeric text and overflow yield null."""
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))


def to_decimal(text: Column, data_type: str) -> Column:
    """Cast ASCII digits with at most one dot to a decimal, rounding half up; otherwise null."""
    return when(
        text.rlike(r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast(data_type)
    )


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
