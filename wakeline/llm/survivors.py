"""Keep one row per duplicate group without shuffling the text of unaffected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from wakeline.llm import bloom, columns
from wakeline.operators.ordering import first_per_key
from wakeline.sources.scratch import materialize


def deduplicate_by_group(
    docs: DataFrame,
    groups: DataFrame,
    exempt: Column | bool = False,
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate `docs`, keeping only the canonical row of each group.

    `groups` has each row's `ref` and `serial`, plus those of its group's canonical row in `winner`.
    Rows that share a `ref` must be in the same group, unless they are `exempt`, in which case all
    are kept. Ties within a `ref` are broken by a hash of the row, so the result is deterministic.

    Only duplicates and Bloom filter false positives are shuffled, and only once. Rows that share a
    `ref` are reduced before the shuffle, so a heavily duplicated row does not cause skew.
    """
    duplicates = groups.where("serial != winner.serial")
    duplicates = duplicates.selectExpr(
        "ref", "ref = winner.ref AS repeats_winner"
    ).distinct()
    duplicates = materialize(duplicates, "losers")
    # Match the materialized key's nullable fields so the join can reuse the window's partitioning.
    ref = columns.doc_ref().cast(columns.DOC_REF_TYPE).alias("ref")
    rows = docs.select(columns.pack_row(), ref, lit(exempt).alias("exempt"))
    is_candidate = ~col("exempt") & bloom.membership(
        duplicates.select("ref"), max_filter_bytes
    )("ref")
    candidates = rows.where(is_candidate).withColumn(
        "tie_break", xxhash64(col("row").cast("string"))
    )
    candidates = first_per_key(candidates, ["ref"], "tie_break")
    deduplicated = candidates.join(
        duplicates.where("NOT repeats_winner"), "ref", "left_anti"
    )
    return rows.where(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
