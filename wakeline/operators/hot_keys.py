"""Salted aggregations and joins for skewed keys.

Rows are salted by a column that varies within the key, with as many salts as there are shuffle
partitions. Only the salts that occur are expanded, so rare keys add no overhead, and a task
receives at most one summary row per key and salt. Keys must not be null, though they may be structs
with null fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

# An aggregate that can be applied to its own partial results (min, max or sum), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    )


def with_totals(
    rows: DataFrame, key: str, spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add to each row the `aggregates` computed over all rows with the same key."""
    rows = _with_salt(rows, spread_by)
    partial_aggregates = rows.groupBy(key, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    key_window = Window.partitionBy(key)
    final_aggregates = partial_aggregates.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return rows.join(final_aggregates, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` on a salted key. `lookup` must have one row per key."""
    rows = _with_salt(rows, spread_by)
    salted_lookup = rows.select(key, "_salt").distinct().join(lookup, key)
    return rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")
