"""Word shingling, MinHash signatures and Jaccard similarity checks."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm import columns
from wakeline.llm.batches import (
    Columns,
    mark_run_starts,
    map_chunks,
    lengths_to_offsets,
    owners,
    pack_matrix,
    concat_ranges,
    unpack_binary,
)
from wakeline.llm.hashing import lower_ascii, mix64, hash_spans, find_word_bounds

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings, where `percent` is the Jaccard similarity threshold for shingle sets.

    The band size and signature filter are derived from the threshold. Each has a false negative
    rate of at most `max_miss` at exactly that similarity, and far less for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 128
    max_miss: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.n_hashes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, signatures a hash, and percent is 1 to 100"
            )
        if self.band_miss(1) > self.max_miss:
            raise ValueError("so low a similarity needs more hashes")

    def band_miss(self, rows_per_band: int) -> float:
        return (1 - (self.percent / 100) ** rows_per_band) ** (
            self.n_hashes // rows_per_band
        )

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies `max_miss`, which minimizes false positives."""
        return max(
            r for r in range(1, self.n_hashes + 1) if self.band_miss(r) <= self.max_miss
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature entries for a candidate pair."""
        n, p = self.n_hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.max_miss for probability in cdf)

    def reached(self, n_shared, size, other_size):
        """Check whether two sets with `n_shared` common elements meet the Jaccard threshold."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

    A text with fewer than `shingle_words` words has one shingle; a text without words has none.
    """
    data, offsets = unpack_binary(texts)
    starts, ends = find_word_bounds(data, offsets)
    word_hashes = hash_spans(lower_ascii(data), starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    words_left = word_offsets[1:][owners(word_offsets)] - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for step in range(1, shingle_words):
        extended_hashes = mix64(shingles[:-step]) + word_hashes[step:]
        np.copyto(shingles[:-step], extended_hashes, where=words_left[:-step] > step)
    sets = []
    for start, end in pairwise(word_offsets.tolist()):
        sorted_hashes = np.sort(
            shingles[start : min(max(end - shingle_words, start) + 1, end)]
        )
        sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
    return sets


def compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the shingle count, set digest, signature and LSH buckets for each `ref` and `text`.

    The hash functions come from the strongly universal multiply-add-shift family. Buckets use the
    full MinHash values, while the signature keeps one byte of each; this truncation can only
    increase agreement between signatures. An empty shingle set has a null digest.
    """
    n_hashes = config.n_hashes
    band_rows = config.band_rows
    n_bands = n_hashes // band_rows
    multipliers, addends, salts = mix64(
        np.arange(3 * n_hashes, dtype=np.uint64)
    ).reshape(3, -1)

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(chunk["text"], config.shingle_words)
        minima = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
        for row_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                keys = shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                hashes = np.multiply.outer(multipliers, keys)
                hashes += addends[:, None]
                np.minimum(row_minima, hashes.min(axis=1), out=row_minima)
        minima >>= 32
        bands = mix64(minima + salts)[:, : n_bands * band_rows].reshape(-1, band_rows)
        return (
            chunk["ref"],
            [len(shingles) for shingles in sets],
            [
                hashlib.sha256(members).digest()[:16] if len(members) else None
                for members in sets
            ],
            pack_matrix(minima.astype(np.uint8)),
            pa.FixedSizeListArray.from_arrays(
                bands.sum(axis=1).view(np.int64), n_bands
            ),
        )

    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    return map_chunks(texts, sketch_chunk, f"ref {columns.DOC_REF_TYPE}, {schema}")


class _IntersectionCounter:
    """Compute exact intersection sizes between sets that may be nearly identical.

    Each set is stored as a delta: its symmetric difference from the elements found in most sets.
    This preserves pairwise distances and leaves only a few elements to check per near duplicate.
    """

    def __init__(self, sets: list[np.ndarray]):
        unique_shingles, frequencies = np.unique(
            np.concatenate(sets), return_counts=True
        )
        majority_set = unique_shingles[2 * frequencies > len(sets)]
        deltas = [
            np.setxor1d(shingles, majority_set, assume_unique=True) for shingles in sets
        ]
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._counts = np.array([len(delta) for delta in deltas])
        self._offsets = lengths_to_offsets(self._counts)
        self._deviations = np.searchsorted(unique_shingles, np.concatenate(deltas))
        self._marks = np.zeros(len(unique_shingles), bool)

    def common(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(*self._offsets[row : row + 2])
        counts = self._counts[candidates]
        self._marks[self._deviations[row_slice]] = True
        is_shared = self._marks[
            self._deviations[concat_ranges(self._offsets[candidates], counts)]
        ]
        self._marks[self._deviations[row_slice]] = False
        n_shared = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(counts)])
        distances = self._counts[row] + counts - 2 * n_shared
        return (self.sizes[row] + self.sizes[candidates] - distances) // 2


def find_spanning_edges(
    texts: pa.Array,
    signatures: np.ndarray,
    roots: np.ndarray,
    split: int,
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs that form a spanning forest, treating equal `roots` as already connected.

    Texts before index `split` are compared with the rest; if it is 0, all pairs are compared.
    Candidates are filtered by signature agreement, then verified on their full shingle sets.
    """
    roots = roots.copy()
    min_matches = config.min_agreement
    counter = None
    for i in range(split or len(texts)):
        start = max(i + 1, split)
        rows = start + np.flatnonzero(roots[start:] != roots[i])
        rows = rows[
            np.count_nonzero(signatures[rows] == signatures[i], axis=1) >= min_matches
        ]
        if not len(rows):
            continue
        counter = counter or _IntersectionCounter(
            build_shingle_sets(texts, config.shingle_words)
        )
        sizes = counter.sizes
        rows = rows[config.reached(counter.common(i, rows), sizes[i], sizes[rows])]
        matched_roots, first_indices = np.unique(roots[rows], return_index=True)
        roots[np.isin(roots, matched_roots)] = roots[i]
        yield from ((i, j) for j in rows[first_indices].tolist())


def count_shingle_frequencies(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `shingle` per chunk with its document count (`holders`) and an example `node`."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(chunk["text"], config.shingle_words)
        rows = owners(lengths_to_offsets([len(hashes) for hashes in sets]))
        hashes, indices, n = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        return hashes.view(np.int64), n, chunk["node"].take(rows[indices])

    return map_chunks(
        texts, count_chunk, "shingle long, holders long, node long", limit=2**22
    )
