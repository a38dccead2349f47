"""Exact token statistics for any context limit, computed from one histogram of token counts.

Texts are tokenized once and only their lengths are aggregated. A corpus of T tokens has at most
about sqrt(2 T) distinct lengths, so all downstream queries run on a small table.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from wakeline.llm import columns
from wakeline.llm.batches import Columns, iter_chunks, decoded, map_batches
from wakeline.operators.ordering import bucket_of, running_totals
from wakeline.sources.scratch import materialize

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode whitespace characters, equivalent to \s in SPLIT_PATTERN.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Matches the part of a long whitespace run that SPLIT_PATTERN treats as one piece. Such runs
# overflow the tokenizer's regex stack, so they are split out here and bypass SPLIT_PATTERN.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{10000,}})(?![^{_WHITESPACE_CHARS}])"
)


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each input row, using a `.tiktoken` vocabulary file.

    The file is read on the driver. Null or empty texts have zero tokens, long texts are not
    truncated, and special tokens are encoded as ordinary text. Null and duplicate ids are
    preserved.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encodings = [
            tiktoken.Encoding(
                "", pat_str=pattern, mergeable_ranks=ranks_bc.value, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"\s+")
        ]

        def count_text_tokens(text: str) -> int:
            parts = (
                _LONG_WHITESPACE_PATTERN.split(text) if len(text) > 100_000 else [text]
            )
            return sum(
                len(encodings[i % 2].encode_ordinary(part))
                for i, part in enumerate(parts)
            )

        for chunk in iter_chunks(batches, 2**22):
            yield chunk["doc_id"], [
                count_text_tokens(text) for text in decoded(chunk["text"])
            ]

    texts = docs.select(columns.doc_id(), columns.text_bytes())
    return map_batches(texts, count_batch_tokens, "doc_id long, n_tokens long")


def length_profile(token_counts: DataFrame) -> DataFrame:
    """Build a histogram with suffix sums, with one row per distinct `n_tokens`.

    `n_docs` counts documents of exactly that length; `docs_at_least` and `tokens_at_least` cover
    documents of that length or longer. `truncated_tokens` is the token total after truncating all
    documents to that length, and `quantile` is the fraction of documents that fit. Each row also
    includes `total_docs` and `total_tokens`. Duplicate rows are counted separately, and empty
    input returns an empty profile.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    histogram = materialize(
        token_counts.groupBy(length).agg(count("*").alias("n_docs")), "lengths"
    )
    total_docs, total_tokens = (
        lit(total).cast("long")
        for total in histogram.agg(F.sum(n_docs), F.sum(n_docs * length)).first()
    )
    suffix_sums = running_totals(
        histogram,
        keys=[],
        bucket=bucket_of(-length),
        order=[length.desc()],
        docs_at_least=n_docs,
        tokens_at_least=n_docs * length,
    )
    docs_at_least = col("docs_at_least")
    tokens_at_least = col("tokens_at_least")
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens - tokens_at_least + length * docs_at_least,
            "quantile": (total_docs - docs_at_least + n_docs) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents, retained tokens and dropped tokens for each context limit."""
    limit = col("context_limit")

    def total_above_limit(suffix_sum_col: str):
        return zeroifnull(F.max(when(col("n_tokens") > limit, col(suffix_sum_col))))

    tokens_lost = total_above_limit("tokens_at_least") - limit * total_above_limit(
        "docs_at_least"
    )
    return (
        profile.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            total_above_limit("docs_at_least").alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def quantiles(profile: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest length that covers each given fraction (0 to 1) of the documents."""
    return (
        profile.withColumn("share", explode(lit(list(fractions)).cast("array<double>")))
        .where("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
