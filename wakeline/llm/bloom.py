"""Bloom filters built in parallel with Spark, used to prefilter rows before a shuffle.

All bits for a key are stored in one 64-bit word. A key's *address* encodes the word index followed
by the bit positions. Broadcast filters are capped at `max_bytes`: exceeding their capacity raises
the false positive rate, which only adds work for the exact check that always follows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wakeline.llm.batches import (
    Columns,
    mark_run_starts,
    map_batches,
    pack_binary,
    unpack_binary,
)
from wakeline.sources.scratch import materialize

MAX_FILTER_BYTES = 2**26
# 16 bits per key with 5 probes gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
_PROBES = 5
_PROBE_BITS = 6 * _PROBES
# Maximum size of the filter shard held by one task: 8 MiB.
_SHARD_WORDS = 2**20

Test = Callable[[Column | str], Column]


def _hash_address(key: Column | str, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words << _PROBE_BITS))


def _probe_masks(addresses: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (addresses >> 6 * probe & 63) for probe in range(_PROBES)]
    )


def _might_contain(words: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    masks = _probe_masks(addresses)
    return words[addresses >> _PROBE_BITS] & masks == masks


def membership(keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Test:
    """Build a Bloom filter predicate for membership in the single-column DataFrame `keys`.

    False positives are possible. `keys` is scanned twice, and tested values must match its type.
    """
    n_words = min(keys.count() // KEYS_PER_WORD + 1, max(max_bytes // 8, 1))
    mask_sql = " | ".join(
        f"shiftleft(1L, int((address >> {6 * p}) & 63))" for p in range(_PROBES)
    )
    nonzero_words = (
        keys.select(_hash_address(keys[0], n_words).alias("address"))
        .groupBy(shiftright("address", _PROBE_BITS).cast("int").alias("word"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("boolean")
    def might_contain(addresses: pa.Array) -> pa.Array:
        return pa.array(_might_contain(broadcast_words.value, addresses.to_numpy()))

    return lambda key: might_contain(_hash_address(key, n_words))


def build_duplicate_filter(keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Test:
    """Build a predicate that matches every duplicate value in `keys`, with some false positives.

    The filter of *seen* values grows with the input, so it is sharded and never merged. Each batch
    emits one row of packed addresses per shard. Addresses whose bits are already set go into a
    second, much smaller filter, which backs the returned predicate.
    """
    n_words = min(keys.count() // KEYS_PER_WORD + 1, 2 ** (63 - _PROBE_BITS) - 1)
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    shard_words = min(n_words // parallelism + 1, _SHARD_WORDS)
    shard_span = shard_words << _PROBE_BITS

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distinct, counts = np.unique(
                batch["address"].to_numpy(), return_counts=True
            )
            addresses = np.repeat(distinct, np.minimum(counts, 2))
            shards = addresses // shard_span
            shard_starts = np.flatnonzero(mark_run_starts(shards))
            yield shards[shard_starts], pack_binary(
                addresses.view(np.uint8), 8 * np.append(shard_starts, len(shards))
            )

    def find_duplicate_addresses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shard_words, np.int64)
        for batch in batches:
            addresses = np.sort(unpack_binary(batch["addresses"])[0].view(np.int64))
            local_addresses = addresses % shard_span
            already_seen = _might_contain(seen, local_addresses) | ~mark_run_starts(
                addresses
            )
            np.bitwise_or.at(
                seen, local_addresses >> _PROBE_BITS, _probe_masks(local_addresses)
            )
            yield pa.record_batch({"address": np.unique(addresses[already_seen])})

    addresses = keys.select(_hash_address(keys[0], n_words).alias("address"))
    shards = map_batches(
        addresses, split_by_shard, "shard long, addresses binary"
    ).groupBy("shard")
    duplicates = shards.applyInArrow(find_duplicate_addresses, "address long")
    might_be_duplicate = membership(materialize(duplicates, "repeated-keys"), max_bytes)
    return lambda key: might_be_duplicate(_hash_address(key, n_words))


def split_and_join_facts(
    rows: DataFrame, facts: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return definite non-matches without a shuffle, and the other rows left-joined to `facts`."""
    might_match = membership(facts.select(key))(key)
    return rows.where(~might_match), rows.where(might_match).join(facts, key, "left")
