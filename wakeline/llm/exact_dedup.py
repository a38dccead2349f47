"""Exact deduplication using two-pass Bloom filtering.

The first pass finds candidate duplicate hashes. In the second, rows with any other hash are known
to be unique and skip the shuffle; only the candidates are shuffled and compared by their full
SHA-256 digest. Texts are duplicates if they are identical after lowercasing A-Z.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
)

from wakeline.llm import bloom, columns
from wakeline.llm.batches import Columns, map_chunks
from wakeline.llm.survivors import deduplicate_by_group
from wakeline.operators.hot_keys import with_totals
from wakeline.sources.scratch import materialize

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def _compute_digests(chunk: pa.RecordBatch) -> Columns:
    return chunk["ref"], [
        hashlib.sha256(t.lower()).digest() for t in chunk["text"].to_pylist()
    ]


def _group_duplicates(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    texts = docs.select(columns.doc_ref(), columns.text_bytes())
    hashed = map_chunks(
        texts,
        _compute_digests,
        f"ref {columns.DOC_REF_TYPE}, digest binary",
        limit=2**22,
    )
    # `serial` distinguishes identical rows; materialize it so the values stay stable across reads.
    hashed = materialize(
        hashed.withColumn("serial", monotonically_increasing_id()), "digests"
    )
    might_be_duplicate = bloom.build_duplicate_filter(
        hashed.select("digest"), max_filter_bytes
    )("digest")

    precedence = struct("ref", "serial")
    one = lit(1).cast("long")
    unique_rows = hashed.where(~might_be_duplicate).withColumns(
        {"winner": precedence, "group_size": one}
    )
    candidate_rows = with_totals(
        hashed.where(might_be_duplicate),
        "digest",
        spread_by="serial",
        winner=(F.max, precedence),
        group_size=(F.sum, one),
    )
    return unique_rows.unionByName(candidate_rows)


def find_exact_copies(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Each duplicate group keeps the row with the largest ID, with null IDs ranked last. Null text is
    treated as empty. Identical rows are counted separately, and exactly one row per group is kept
    even if IDs tie. Long texts are hashed in full, and empty input returns an empty result.
    `max_filter_bytes` caps the broadcast filter size and does not affect the result.
    """
    return _group_duplicates(docs, max_filter_bytes).select(
        "ref.doc_id",
        col("winner.ref.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("winner.serial")).alias("kept"),
        translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_copies` marks as kept, with all input columns."""
    duplicates = _group_duplicates(docs, max_filter_bytes).where("group_size > 1")
    return deduplicate_by_group(docs, duplicates, max_filter_bytes=max_filter_bytes)
