"""Prefilter wide rows by key with a Bloom filter at scan time, before expensive processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum number of 64-bit words to broadcast. The false positive rate is 0.5% at four million keys.
MAX_WORDS = 2**20
_BITS_PER_KEY = 5


def _word_index_and_mask(key: str) -> tuple[Column, Column]:
    shifts = range(32, 32 + 6 * _BITS_PER_KEY, 6)
    bit_exprs = (
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))" for shift in shifts
    )
    return pmod(xxhash64(key), lit(MAX_WORDS)), expr(" | ".join(bit_exprs))


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    word_idx, mask = _word_index_and_mask(key)
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(bloom_df), (word_idx == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )


def sieve(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` may be in `keys_df`. A later exact join must remove false positives.

    The Bloom filter is stored as a broadcast table. Unlike a plain semi join, this never shuffles
    `rows`, regardless of the number of keys.
    """
    return rows.join(*_build_bloom_filter(keys_df, key), "left_semi")


def get_bloom_filter_misses(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `sieve` filters out. None of their keys is in `keys_df`."""
    return rows.join(*_build_bloom_filter(keys_df, key), "left_anti")
