"""Skew-tolerant window operations: first row, running totals and previous row per key.

A plain window sorts all rows of a key in one task. These operators either reduce each key
before the shuffle, or split it into range buckets and pass only one or two rows per bucket
through the per-key window. Buckets must be non-decreasing in the sort order, and neither
keys nor buckets may be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from wakeline.operators.sieve import sieve, get_bloom_filter_misses

MergeRule = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum rows per bucket when bucketing a column of distinct integers.
BUCKET_ROWS = 10_000


def bucket_of(column: Column | str) -> Column:
    column = col(column) if isinstance(column, str) else column
    return floor(column / BUCKET_ROWS)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered in `rank_column`.

    Spark also applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def latest_per_key(rows: DataFrame, keys: Sequence[str], *version: str) -> DataFrame:
    return first_per_key(rows, keys, *map(desc, version))


def latest_where_repeated(
    rows: DataFrame, keys: Sequence[str], *version: str
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimized for wide, stored rows with few duplicate keys.

    Scans `rows` three times so that rows with a unique key can skip the shuffle.
    """
    rows = rows.withColumn("_key", xxhash64(*keys))
    duplicate_keys = rows.groupBy("_key").count().where("count > 1")
    latest = latest_per_key(sieve(rows, duplicate_keys, "_key"), keys, *version)
    return (
        get_bloom_filter_misses(rows, duplicate_keys, "_key")
        .unionByName(latest)
        .drop("_key")
    )


def make_keep_latest_rule(
    keys: Sequence[str], *version: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a `BatchLog` rule that keeps the latest version of each key."""
    return lambda rows: latest_per_key(rows, keys, *version)


def make_replace_rule(*keys: str) -> MergeRule:
    """Build a `Table.merge` rule that replaces all existing rows of a key with its new rows."""
    return lambda existing, updates: existing.join(
        updates, list(keys), "left_anti"
    ).unionByName(updates)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each of `measures`."""
    rows = rows.withColumn("_bucket", bucket)
    offset_window = Window.partitionBy(*keys).orderBy("_bucket")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys, "_bucket")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            "_bucket",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in measures
            ),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumns(
            {
                name: F.sum(measure).over(bucket_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets, [*keys, "_bucket"], "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"_before_{name}") for name in measures}
        )
        .drop("_bucket", *(f"_before_{name}" for name in measures))
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row; null on its first row."""
    values = struct(*columns)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order)
    lagged_rows = rows.withColumns(
        {
            "previous": lag(values).over(bucket_window),
            "_is_last": lead(lit(False), default=True).over(bucket_window),
        }
    )
    is_boundary = col("previous").isNull() | col("_is_last")
    cross_bucket_lag = lag(values).over(Window.partitionBy(*keys).orderBy(*order))
    boundary_rows = lagged_rows.where(is_boundary).withColumn(
        "previous", coalesce("previous", cross_bucket_lag)
    )
    return lagged_rows.where(~is_boundary).unionByName(boundary_rows).drop("_is_last")
