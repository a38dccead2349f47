"""Remove every span that occurs more than once in the corpus, using run-length indexes.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the minimum hash over
its substrings of `anchor_bytes` bytes. Equal windows have equal anchors, so the corpus can be
sharded by anchor without missing a match. Adjacent windows usually share an anchor and are grouped
into one *segment* of text. Every window belongs to exactly one segment.

1. Segments with a unique anchor cannot match anything, so their text is never shuffled.
2. The rest are shuffled by anchor. Oversized anchor groups are split using longer anchors.
3. Each shard builds a run-length index, whose matching statistics identify its repeated windows.
4. Repeated windows are merged into spans, which are removed from their documents.

Hashes are only used for partitioning. Matches are determined by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, length, struct

from wakeline.llm import bloom, columns
from wakeline.llm.batches import (
    CHUNK_BYTES,
    Columns,
    mark_run_starts,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    owners,
    pack_binary,
    concat_ranges,
    iter_row_slices,
    find_true_runs,
    unpack_binary,
)
from wakeline.llm.hashing import sliding_extreme, hash_windows
from wakeline.llm.run_length_index import RunLengthIndex
from wakeline.sources.scratch import materialize

# Anchor groups are indexed together up to this size, so that index construction fits in cache.
SHARD_BYTES = 60_000
MAX_ANCHOR_BYTES = 2**18

_DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"
_WINDOWS_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, start int, end int"
_SEGMENTS_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, start int, anchor long, text binary, copies long"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Columns:
    """Return each segment's row index, start, window count, anchor and anchor-recurrence flag."""
    max_windows = window_bytes - anchor_bytes + 1
    hashes = hash_windows(data, anchor_bytes).view(np.int64)
    anchors = sliding_extreme(np.minimum, hashes, max_windows)
    start_limits = offsets[1:] - window_bytes + 1
    has_window = start_limits > offsets[:-1]
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[offsets[:-1][has_window]] = is_boundary[start_limits[has_window]] = True
    boundaries = np.flatnonzero(is_boundary)
    # In periodic text, an anchor's run can be arbitrarily long and a segment can match itself.
    n_splits = -(-np.diff(boundaries) // max_windows)
    starts = np.repeat(boundaries[:-1], n_splits) + max_windows * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    window_counts = np.diff(starts, append=len(anchors))
    is_recurrence = hashes[max_windows - 1 :] == anchors
    is_recurrence[starts] = False
    has_recurrence = np.logical_or.reduceat(is_recurrence, starts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    segments = (
        rows,
        starts - offsets[rows],
        window_counts,
        anchors[starts],
        has_recurrence,
    )
    is_within_doc = starts < start_limits[rows]
    return [column[is_within_doc] for column in segments]


def _take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return batch["doc_id"].take(rows), batch["text_hash"].take(rows)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([buffer[start:end] for start, end in bounds], pa.binary())


def _group_windows_by_document(
    windows: DataFrame, output_col: str, *extra_fields: str
) -> DataFrame:
    return (
        windows.groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "end", *extra_fields)).alias(output_col))
        .select(struct("doc_id", "text_hash").alias("ref"), output_col)
    )


def _find_candidate_windows(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's window ranges whose anchor occurs more than once in the corpus."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            segment_chunks = []
            for row_slice in iter_row_slices(
                unpack_binary(batch["text"])[1], CHUNK_BYTES
            ):
                rows, *rest = _split_by_anchor(
                    *unpack_binary(batch["text"][row_slice]), window_bytes, anchor_bytes
                )
                segment_chunks.append((rows + row_slice.start, *rest))
            rows, starts, window_counts, anchors, has_recurrence = map(
                np.concatenate, zip(*segment_chunks)
            )
            _, first_indices, anchor_counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            batch_counts = np.zeros(len(anchors), np.int32)
            batch_counts[first_indices] = anchor_counts + has_recurrence[first_indices]
            yield *_take_document_keys(
                batch, rows
            ), starts, starts + window_counts, anchors, batch_counts

    # Pre-aggregate per batch: an anchor's first segment holds the count and the rest get 0. Those
    # are known repeats, so even a hot anchor sends only one row per batch to the window function.
    schema = f"{_WINDOWS_SCHEMA}, anchor long, in_batch int"
    segments = materialize(
        map_batches(texts.select("ref.*", "text"), compute_anchors, schema), "anchors"
    )
    repeated = (
        segments.where("in_batch > 0")
        .withColumn("in_batch", F.sum("in_batch").over(Window.partitionBy("anchor")))
        .where("in_batch > 1")
        .union(segments.where("in_batch = 0"))
    )
    return materialize(
        _group_windows_by_document(repeated, "candidates", "anchor"),
        "candidate-windows",
    )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window_bytes: int
) -> DataFrame:
    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = unpack_binary(batch["text"])
            parent_rows = batch["candidates"].value_parent_indices().to_numpy()
            starts, ends, anchors = (
                c.to_numpy() for c in batch["candidates"].flatten().flatten()
            )
            lengths = ends - starts + window_bytes - 1
            for segment_slice in iter_row_slices(
                lengths_to_offsets(lengths), 8 * CHUNK_BYTES
            ):
                rows = parent_rows[segment_slice]
                substrings = _extract_substrings(
                    data, offsets[rows] + starts[segment_slice], lengths[segment_slice]
                )
                yield *_take_document_keys(batch, rows), starts[segment_slice], anchors[
                    segment_slice
                ], substrings, np.ones_like(rows)

    may_have_candidates = bloom.membership(candidates.select("ref"))("ref")
    joined = texts.where(may_have_candidates).join(candidates, "ref")
    return map_batches(
        joined.select("ref.*", "text", "candidates"),
        extract_from_batches,
        _SEGMENTS_SCHEMA,
    )


def _resplit_segments(
    segments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_chunk(chunk: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary(chunk["text"])
        rows, starts, window_counts, anchors, _ = _split_by_anchor(
            data, offsets, window_bytes, anchor_bytes
        )
        substrings = _extract_substrings(
            data, offsets[rows] + starts, window_counts + window_bytes - 1
        )
        starts = starts + chunk["start"].to_numpy()[rows]
        return (
            *_take_document_keys(chunk, rows),
            starts,
            anchors,
            substrings,
            chunk["copies"].take(rows),
        )

    return map_chunks(segments, split_chunk, _SEGMENTS_SCHEMA)


def _limit_anchor_groups(
    segments: DataFrame, window_bytes: int, anchor_bytes: int, max_group_bytes: int
) -> DataFrame:
    """Deduplicate and count segments, splitting anchor groups larger than `max_group_bytes`.

    Each iteration halves the gap between the anchor and window lengths. A window-length anchor
    has only one distinct segment, so the loop terminates. A segment's location is only meaningful
    if it has no duplicates.
    """
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start")
    ]
    finalized = []
    while True:
        segments = segments.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
        segments = materialize(segments.withColumn("n_bytes", length("text")), "pieces")
        group_sizes = segments.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
        oversized = materialize(
            group_sizes.where(col("n_bytes") > max_group_bytes).select("anchor"),
            "crowded",
        )
        if anchor_bytes == window_bytes or oversized.isEmpty():
            return reduce(DataFrame.union, finalized, segments)
        # A Bloom filter false positive is harmless: the entire group is just re-split unnecessarily.
        is_oversized = bloom.membership(oversized)("anchor")
        finalized.append(segments.where(~is_oversized))
        anchor_bytes = (anchor_bytes + window_bytes + 1) // 2
        segments = _resplit_segments(
            segments.where(is_oversized), window_bytes, anchor_bytes
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into shards, without splitting any anchor group."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        anchor_offsets = np.append(
            np.flatnonzero(mark_run_starts(batch["anchor"].to_numpy())), len(batch)
        )
        sizes = batch["n_bytes"].to_numpy() * np.minimum(batch["copies"].to_numpy(), 2)
        groups = iter_row_slices(lengths_to_offsets(sizes)[anchor_offsets], SHARD_BYTES)
        shards = [
            batch[anchor_offsets[group.start] : anchor_offsets[group.stop]]
            for group in groups
        ]
        pending = shards[-1:]
        yield from shards[:-1]
    yield from pending


def _find_unmatched_windows(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ranges of windows that have no other occurrence in the index.

    These are returned instead of the matches because each has exactly one location, whereas a
    match may have millions. Indexing a segment twice is enough for any number of duplicates.
    """

    def search_shard(shard: pa.RecordBatch) -> Columns:
        entry_rows = np.repeat(
            np.arange(len(shard)), np.minimum(shard["copies"].to_numpy(), 2)
        )
        data, offsets = unpack_binary(shard["text"].take(entry_rows))
        is_unmatched = (
            RunLengthIndex.build(data, offsets).matching_statistics() < window_bytes
        )
        window_counts = np.diff(offsets) - window_bytes + 1
        window_offsets = lengths_to_offsets(window_counts)
        starts, ends = find_true_runs(
            is_unmatched[concat_ranges(offsets[:-1], window_counts)], window_offsets
        )
        entry_indices = np.searchsorted(window_offsets, starts, "right") - 1
        shift = (
            shard["start"].to_numpy()[entry_rows[entry_indices]]
            - window_offsets[entry_indices]
        )
        return (
            *_take_document_keys(shard, entry_rows[entry_indices]),
            starts + shift,
            ends + shift,
        )

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        partitioned,
        lambda batches: map(search_shard, _iter_shards(batches)),
        _WINDOWS_SCHEMA,
    )


def _merge_matched_spans(
    candidates: DataFrame, unmatched: DataFrame, window_bytes: int
) -> DataFrame:
    """Merge matching windows into maximal byte spans for each document that has a match."""

    def get_global_bounds(ranges: pa.ListArray) -> list[np.ndarray]:
        """Return starts and ends with the row index in the high 32 bits to separate documents."""
        row_base = ranges.value_parent_indices().to_numpy().astype(np.int64) << 32
        return [
            row_base + ranges.flatten().field(name).to_numpy()
            for name in ("start", "end")
        ]

    def merge_spans(batch: pa.RecordBatch) -> Columns:
        # Unmatched ranges are contained in the candidates, so each bound toggles the match state.
        all_bounds = np.concatenate(
            [
                *get_global_bounds(batch["candidates"]),
                *get_global_bounds(batch["unmatched"]),
            ]
        )
        positions, counts = np.unique(all_bounds, return_counts=True)
        transitions = positions[counts % 2 == 1]
        starts = transitions[0::2]
        ends = transitions[1::2] + window_bytes - 1
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        rows, n_spans = np.unique(starts >> 32, return_counts=True)
        fields = [starts.astype(np.int32), ends.astype(np.int32)]
        spans = pa.StructArray.from_arrays(fields, ["start", "end"])
        return batch["ref"].take(rows), pa.LargeListArray.from_arrays(
            lengths_to_offsets(n_spans), spans
        )

    joined = candidates.join(
        _group_windows_by_document(unmatched, "unmatched"), "ref", "left"
    )
    schema = f"ref {columns.DOC_REF_TYPE}, spans {_SPANS_TYPE}"
    return materialize(
        map_batches(joined, lambda batches: map(merge_spans, batches), schema), "spans"
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = unpack_binary(chunk["text"])
    spans = chunk["spans"]
    rows = owners(lengths_to_offsets(spans.value_lengths().to_numpy()))
    starts, ends = (
        field.to_numpy() + offsets[rows] for field in spans.flatten().flatten()
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
    return (
        chunk["doc_id"],
        np.diff(offsets),
        spans,
        pack_binary(data[keep_mask], offsets - lengths_to_offsets(n_removed)),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 48,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` and the remaining `kept_bytes` for each input row.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes` substring that also occurs
    elsewhere, including in the same document or at an overlapping position. All occurrences are
    removed, and matches never cross document boundaries. Spans are [start, end) byte ranges and
    may split a character, so `kept_bytes` is binary. `anchor_bytes` and `max_anchor_bytes` only
    tune performance and do not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with null or duplicate
    ids are separate documents, so duplicate rows match each other. Empty input returns an empty
    result.
    """
    if min(min_bytes, anchor_bytes) < 1:
        raise ValueError("windows and anchors need at least one byte")
    anchor_bytes = min(anchor_bytes, min_bytes)
    texts = docs.select(columns.doc_ref(), columns.text_bytes())
    candidates = _find_candidate_windows(texts, min_bytes, anchor_bytes)
    segments = _extract_segments(texts, candidates, min_bytes)
    segments = _limit_anchor_groups(segments, min_bytes, anchor_bytes, max_anchor_bytes)
    spans = _merge_matched_spans(
        candidates, _find_unmatched_windows(segments, min_bytes), min_bytes
    )

    unchanged, possible_matches = bloom.split_and_join_facts(texts, spans, "ref")
    empty_spans = array().cast(_SPANS_TYPE)
    possible_matches = possible_matches.select(
        "ref.doc_id", "text", coalesce("spans", empty_spans).alias("spans")
    )
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept_bytes binary"
    return map_chunks(
        possible_matches, _remove_spans, schema, limit=8 * CHUNK_BYTES
    ).union(
        unchanged.select("ref.doc_id", length("text").cast("long"), empty_spans, "text")
    )
