"""Detect license texts and notices: find candidates by winnowing, then verify them by alignment.

Texts are tokenized into lowercase words without punctuation. Winnowing (Schleimer et al., 2003)
keeps the minimum hash in each window of character n-grams, so a text and a template with
`NGRAM_SIZE + WINNOWING_WINDOW - 1` consecutive letters in common share a fingerprint. An inverted
index maps fingerprints to templates and word positions. Hits that agree on the template's start
position are verified by banded word-level alignment around that diagonal. The templates are
shipped with each task, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from wakeline.llm import columns
from wakeline.llm.batches import (
    Columns,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    unpack_binary,
)
from wakeline.llm.hashing import lower_ascii, sliding_extreme, hash_spans, hash_windows
from wakeline.llm.license_templates import TEMPLATES, Template

NGRAM_SIZE = 12
WINNOWING_WINDOW = 6
# The index is about ten times the size of its templates, and every task holds a copy.
MAX_TEMPLATE_BYTES = 2**23
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_INVALID = np.iinfo(np.int64).min

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MATCHES_TYPE = """array<struct<license: string, kind: string, coverage: double, start: int, end: int,
    spans: array<struct<start: int, end: int>>>>"""


class _TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = unpack_binary(texts)
        self.data = lower_ascii(data)
        is_letter = np.append(_IS_WORD_BYTE[data], [False, False])
        # UTF-8 lead bytes: C2 for Latin-1 symbols, E2 for typographic punctuation and symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            is_letter[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        self.is_letter = is_letter[:-2]
        self.starts, self.ends = find_true_runs(self.is_letter, self.offsets)
        self.firsts = np.searchsorted(self.starts, self.offsets)

    def hashes(self, start: int, end: int) -> list[int]:
        if start >= end:
            return []
        base_offset = self.starts[start]
        starts = self.starts[start:end] - base_offset
        ends = self.ends[start:end] - base_offset
        return hash_spans(
            self.data[base_offset : base_offset + ends[-1]], starts, ends
        ).tolist()

    def by_text(self) -> list[list[int]]:
        return list(map(self.hashes, self.firsts[:-1], self.firsts[1:]))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def fingerprints(
        self, prefilter: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed hashes and the index of the word each one starts in.

        If given, `prefilter` is a boolean lookup table that selects hashes by their low bits.
        """
        letter_offsets = lengths_to_offsets(self.ends - self.starts)
        hashes = hash_windows(self.data[self.is_letter], NGRAM_SIZE).view(np.int64)
        # N-grams spanning two texts get the minimum hash, which invalidates every window containing
        # them so that adjacent texts do not affect each other's fingerprints.
        crossing = (
            letter_offsets[self.firsts][:, None] - np.arange(1, NGRAM_SIZE)
        ).ravel()
        hashes[crossing[(crossing >= 0) & (crossing < len(hashes))]] = _INVALID
        minima = sliding_extreme(
            np.minimum,
            np.pad(hashes, WINNOWING_WINDOW - 1, constant_values=_INVALID),
            WINNOWING_WINDOW,
        )
        is_window_min = hashes == sliding_extreme(np.maximum, minima, WINNOWING_WINDOW)
        selected = np.flatnonzero(is_window_min & (hashes > _INVALID))
        if prefilter is not None:
            selected = selected[prefilter[hashes[selected] & len(prefilter) - 1]]
        return hashes[selected], np.searchsorted(letter_offsets, selected, "right") - 1


class _Match(NamedTuple):
    score: int
    template: int
    words: list[int]


def align(
    template: Sequence[int], text: Sequence[int | None], band: int
) -> tuple[int, list[int]]:
    """Return the best local alignment score and the positions of the matching words in `text`.

    Uses banded Smith-Waterman: template word i is only compared with text words i to i + 2 * band.
    """
    width = 2 * band + 1
    scores, best = [[0] * (width + 1)], (0, 0, 0)
    for i, word in enumerate(template):
        prev_row, row = scores[-1], [0] * (width + 1)
        for k in range(width):
            diagonal_score = prev_row[k] + (
                _MATCH if text[i + k] == word else _MISMATCH
            )
            row[k] = max(0, diagonal_score, prev_row[k + 1] + _GAP, row[k - 1] + _GAP)
            if row[k] > best[0]:
                best = (row[k], i + 1, k)
        scores.append(row)
    score, i, k = best
    matched = []
    while scores[i][k] > 0:
        is_equal = text[i - 1 + k] == template[i - 1]
        if scores[i][k] == scores[i - 1][k] + (_MATCH if is_equal else _MISMATCH):
            i -= 1
            matched += [i + k] * is_equal
        elif scores[i][k] == scores[i - 1][k + 1] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return score, matched[::-1]


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching against a template.

    `min_fingerprints` is the fraction of the template's fingerprints required for a candidate, and
    `min_coverage` is the fraction of its words required for a match. Words may be offset by up to
    `band` positions, capped at half the template length.
    """

    min_fingerprints: float = 0.15
    min_coverage: float = 0.75
    band: int = 16


class _FingerprintIndex:
    """A sorted inverted index from fingerprints to templates and word positions."""

    def __init__(self, templates: Sequence[Template], tolerance: MatchTolerance):
        tokens = _TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        if len(tokens.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
        self.templates = templates
        self.tolerance = tolerance
        self.words = tokens.by_text()
        self.required = _TokenizedTexts(
            pa.array([t.required for t in templates], pa.string())
        ).by_text()
        hashes, positions = tokens.fingerprints()
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = tokens.text_of(positions)[order]
        self.places = positions[order] - tokens.firsts[self.owners]
        counts = np.bincount(self.owners, minlength=len(templates))
        if not counts.all():
            raise ValueError(
                f"a template needs at least {NGRAM_SIZE + WINNOWING_WINDOW - 1} letters"
            )
        self.needed_hits = np.maximum(counts * tolerance.min_fingerprints, 1)
        self.sieve = np.zeros(2 ** (len(hashes).bit_length() + 3), bool)
        self.sieve[hashes & len(self.sieve) - 1] = True

    def candidates(
        self, tokens: _TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield text/template pairs with enough hits, and the template start each hit implies."""
        hashes, positions = tokens.fingerprints(self.sieve)
        posting_starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - posting_starts
        postings = concat_ranges(posting_starts, counts)
        positions = np.repeat(positions, counts)
        pair_keys = (
            tokens.text_of(positions) * len(self.templates) + self.owners[postings]
        )
        diagonals = positions - self.places[postings]
        diagonals = diagonals[np.lexsort((diagonals, pair_keys))]
        pair_keys, hit_counts = np.unique(pair_keys, return_counts=True)
        text_ids, template_ids = np.divmod(pair_keys, max(len(self.templates), 1))
        bounds = lengths_to_offsets(hit_counts)
        for i in np.flatnonzero(hit_counts >= self.needed_hits[template_ids]):
            yield text_ids[i], template_ids[i], diagonals[bounds[i] : bounds[i + 1]]

    def matches(
        self, tokens: _TokenizedTexts, text_id: int, template_id: int, hits: np.ndarray
    ) -> Iterator[_Match]:
        """Align the template along each diagonal with enough support, by descending hit count."""
        template = self.words[template_id]
        band = min(self.tolerance.band, len(template) // 2)
        diagonals, hit_counts = np.unique(hits, return_counts=True)
        support = hits.searchsorted(diagonals + band, "right") - hits.searchsorted(
            diagonals - band
        )
        supported = np.flatnonzero(support >= self.needed_hits[template_id])
        visited = set()
        for diagonal in diagonals[
            supported[np.argsort(-hit_counts[supported], stable=True)]
        ].tolist():
            if diagonal in visited:
                continue
            visited.update(range(diagonal - band // 2, diagonal + band // 2 + 1))
            low, high = diagonal - band, diagonal + band + len(template)
            start = max(low, tokens.firsts[text_id])
            end = min(high, tokens.firsts[text_id + 1])
            window = (
                [None] * (start - low)
                + tokens.hashes(start, end)
                + [None] * (high - end)
            )
            score, matched = align(template, window, band)
            has_required_words = {window[i] for i in matched}.issuperset(
                self.required[template_id]
            )
            if (
                matched
                and has_required_words
                and len(matched) >= self.tolerance.min_coverage * len(template)
            ):
                yield _Match(score, template_id, [low + i for i in matched])

    def report(
        self, tokens: _TokenizedTexts, text_id: int, matches: list[_Match]
    ) -> Iterator[dict]:
        """Yield the best match for each passage in text order, with character offsets."""
        data = tokens.data[tokens.offsets[text_id] : tokens.offsets[text_id + 1]]
        char_offsets = lengths_to_offsets(data >> 6 != 0b10)
        covered_words, best_matches = set(), []
        for match in sorted(
            matches, key=lambda m: (-m.score, len(self.words[m.template]))
        ):
            if 2 * len(covered_words.intersection(match.words)) < len(match.words):
                covered_words.update(match.words)
                best_matches.append(match)
        for match in sorted(best_matches, key=lambda m: m.words):
            runs = np.split(match.words, np.flatnonzero(np.diff(match.words) > 1) + 1)
            bounds = np.array(
                [(tokens.starts[run[0]], tokens.ends[run[-1]]) for run in runs]
            )
            spans = char_offsets[bounds - tokens.offsets[text_id]].tolist()
            yield {
                "license": self.templates[match.template].license,
                "kind": self.templates[match.template].kind,
                "coverage": len(match.words) / len(self.words[match.template]),
                "start": spans[0][0],
                "end": spans[-1][1],
                "spans": [{"start": start, "end": end} for start, end in spans],
            }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return doc_id, the sorted `licenses` and all `matches` in text order for each input row.

    Each match contains the template's license and kind, the fraction of template words matched,
    and the `spans` of those words as [start, end) character offsets. If several templates match the
    same passage, the highest-scoring one is reported; ties go to the shorter template, then the
    earlier one. Null or empty texts have no matches, and long texts are scanned in full. Null and
    duplicate IDs are passed through, and empty input returns an empty result.
    """
    index = _FingerprintIndex(templates, tolerance)

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = _TokenizedTexts(chunk["text"])
        matches_by_text: list[list[_Match]] = [[] for _ in range(len(chunk))]
        for text_id, template_id, hits in index.candidates(tokens):
            matches_by_text[text_id] += index.matches(
                tokens, text_id, template_id, hits
            )
        reports = [
            list(index.report(tokens, i, matches)) if matches else []
            for i, matches in enumerate(matches_by_text)
        ]
        return chunk["doc_id"], reports

    texts = docs.select(columns.doc_id(), columns.text_bytes())
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    scanned = map_chunks(texts, scan_chunk, f"doc_id long, matches {_MATCHES_TYPE}")
    return scanned.select("doc_id", licenses, "matches")
