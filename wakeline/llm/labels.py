"""Manually annotated quality labels and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, crc32

from wakeline.llm import columns


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return doc_id and good (true if `quality` is nonzero) for each labelled document.

    Rows with a null ID or quality are ignored, and documents with conflicting labels are dropped.
    """
    is_good = col("quality").cast("boolean")
    return (
        labels.where(col("doc_id").isNotNull())
        .groupBy(columns.doc_id())
        .agg(bool_and(is_good).alias("good"), bool_or(is_good).alias("once_good"))
        .where("good = once_good")
        .drop("once_good")
    )


def held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return a predicate for the holdout fold, based on the ID string's CRC-32; false for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
