"""A run-length Burrows-Wheeler transform (BWT) index over a task-local batch of short strings."""

from dataclasses import dataclass

import numpy as np

from wakeline.llm.batches import mark_run_starts
from wakeline.llm.hashing import read_uint64_windows

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling. The last symbol must be unique."""
    n = len(symbols)
    if max(n, int(symbols.max()) + 1) > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
    positions = np.arange(n, dtype=np.uint64)
    position_bits = (n - 1).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            shifted_ranks = ranks[min(step * prefix_length, n) :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << position_bits | positions)
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        is_new_rank = mark_run_starts(keys >> position_bits)
        if is_new_rank.all():
            return order
        ranks[order] = np.cumsum(is_new_rank, dtype=np.uint64) - 1
        prefix_length *= ranks_per_key


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, with suffix array samples at the start and end of each run.

    Each string is followed by a unique terminator that sorts before all bytes, so matches never
    cross string boundaries. `text` has a placeholder byte at each position in `terminators`.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    text: np.ndarray
    terminators: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        string_ids = np.arange(len(offsets) - 1)
        text = np.insert(data, offsets[1:], 0)
        terminators = offsets[1:] + string_ids
        symbols = text.astype(np.uint32) + np.uint32(len(string_ids))
        symbols[terminators] = string_ids
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        starts = np.flatnonzero(mark_run_starts(bwt))
        ends = np.append(starts[1:], len(bwt))
        runs = bwt[starts], ends - starts
        return cls(*runs, suffixes[starts], suffixes[ends - 1], text, terminators)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position.

        A suffix's longest match is with a neighbour in sorted order. Neighbours within a BWT run
        are preceded by the same byte, so their match is the tail of one that starts earlier. The
        longest common prefix (LCP) is therefore computed only for the samples on either side of
        a run boundary, and a running maximum of match ends fills in the other positions.
        """
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp = self._common_lengths(prev_suffixes, next_suffixes)
        positions = np.arange(len(self.text))
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.delete(
            np.maximum.accumulate(match_ends) - positions, self.terminators
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        words = read_uint64_windows(self.text).copy()
        string_end = np.repeat(self.terminators, np.diff(self.terminators, prepend=-1))
        max_lcp = np.minimum(string_end[left] - left, string_end[right] - right)
        lcp = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        offset = 0
        while len(active_pairs):
            diff_bits = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lcp[active_pairs] += trailing_zeros >> 3
            offset += 8
            active_pairs = active_pairs[diff_bits == 0]
            active_pairs = active_pairs[max_lcp[active_pairs] > offset]
        return np.minimum(lcp, max_lcp)
