"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_REF_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    return text().cast("binary").alias("text")


def doc_ref() -> Column:
    """Return a key that identifies a document across scans, even with a null or duplicate ID."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("ref")


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions; `row.*` restores them."""
    return struct("*").alias("row")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of optimizer inlining."""
    return transform(array(value), lambda x: func(x))[0]
