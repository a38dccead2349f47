"""Vectorized 64-bit hashing of words and byte windows over a chunk of texts."""

import numpy as np

from wakeline.llm.batches import lengths_to_offsets, concat_ranges, find_true_runs

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z in UTF-8 data, leaving all other bytes unchanged."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    return find_true_runs(
        (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09), offsets
    )


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span [start, end). Spans must be non-empty."""
    lane_counts = (ends - starts + 7) // 8
    lane_starts = np.repeat(starts, lane_counts) + 8 * concat_ranges(
        np.zeros_like(starts), lane_counts
    )
    remaining = (np.repeat(ends, lane_counts) - lane_starts).astype(np.uint64)
    lane_values = read_uint64_windows(data)[lane_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        mix64(lane_values ^ mix64(remaining)), lengths_to_offsets(lane_counts)[:-1]
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of `width` bytes."""
    covered = min(width, 8)
    hashes = read_uint64_windows(data)[: max(len(data) - covered + 1, 0)] << np.uint64(
        64 - 8 * covered
    )
    hashes = mix64(hashes)
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * _MIX_MULTIPLIER_1
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each full sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
