"""Upsert refetched races into the stored entry table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions import keys
from wakeline.operators.ordering import make_replace_rule
from wakeline.operators.sieve import sieve, get_bloom_filter_misses
from wakeline.schemas import ENTRY_DDL
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import Table

# Up to this many race ids fit Spark's usual broadcast threshold, so a join needs no Bloom filter.
FEW_RACES = 100_000


def entry_table(spark: SparkSession, path: str) -> Table:
    """Return the entry table, partitioned by the race id's year and month so races never move."""
    return Table(spark, path, f"{ENTRY_DDL}, year int, month int", ["year", "month"])


def upsert_races(table: Table, entries: DataFrame) -> DataFrame:
    """Upsert whole races, rewriting only the affected month partitions. Idempotent.

    `entries` is read several times. Returns each race with its `action`, 'replaced' or 'inserted'.
    """
    updates = entries.withColumns(keys.year_month_partitions())
    partitions = table.partitions_of(updates)
    table.recover()
    existing_ids = table.read(partitions).select("race_id").distinct()
    actions = (
        updates.select("race_id")
        .distinct()
        .join(existing_ids.withColumn("action", lit("replaced")), "race_id", "left")
    )
    actions = materialize(actions.fillna("inserted"), "upsert-actions")
    replaced = actions.where("action = 'replaced'")
    # Force a sort-merge join: race ids compress so well that Spark would broadcast far too many.
    updates = updates.hint("shuffle_merge")
    table.merge(
        updates,
        partitions,
        make_replace_rule("race_id"),
        lambda rows: _split_merge_candidates(rows, replaced),
    )
    return actions


def with_actions(rows: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each row's `action` from `upsert_races`, or 'kept' if its race was not upserted."""
    if actions.count() <= FEW_RACES:
        rows = rows.join(actions, "race_id", "left")
    else:
        candidates, unmatched = _split_merge_candidates(rows, actions)
        rows = candidates.join(actions, "race_id", "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return rows.fillna({"action": "kept"})


def _split_merge_candidates(
    rows: DataFrame, races: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter on race id."""
    return sieve(rows, races, "race_id"), get_bloom_filter_misses(
        rows, races, "race_id"
    )
