"""Sample SentencePiece segmentations using forward filtering and backward sampling.

The possible segmentations of a text form a lattice. The forward pass sums the path weights up to
each position. The backward pass picks each piece in proportion to its contribution to that sum,
which samples a full path with its exact probability (Kudo, 2018). Random numbers are hashes of the
row key and position, so results are deterministic across runs, partitionings and retries.

Some byte pairs never occur within a piece, so the lattice splits into independent *segments*,
mostly words. The forward pass runs once per distinct segment in a chunk, and each occurrence is
sampled independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when, xxhash64

from wakeline.llm import columns
from wakeline.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    iter_row_slices,
    unpack_binary,
)
from wakeline.llm.hashing import GAMMA, mix64
from wakeline.llm.piece_vocabulary import Vocabulary

# Maximum bytes of text per lattice. A lattice needs over 100 times as much memory as its text.
_LATTICE_BYTES = 4 * CHUNK_BYTES


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice in which every segment starts at node 0.

    A node's incoming edges are stored contiguously, starting at `first_edges[node]`.
    """

    final_nodes: np.ndarray
    first_edges: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    # Cumulative probability over each node's incoming edges.
    cumulative: np.ndarray


def _find_piece_occurrences(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start, inclusive end and id of every piece in the segments, grouped by length."""
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:] - 1] = False
    ends = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    length = 1
    while len(ends):
        states = vocabulary.trie.step(states, data[ends])
        pieces = vocabulary.trie.pieces[states]
        matches = np.flatnonzero(pieces >= 0)
        yield ends[matches] - length + 1, ends[matches], pieces[matches]
        active = np.flatnonzero((states > 0) & has_next[ends])
        ends = ends[active] + 1
        states = states[active]
        length = length + 1


def _filter_forward(
    vocabulary: Vocabulary,
    log_weights: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
) -> _Lattice:
    # Number nodes by their depth in the segment so that each step works on a contiguous slice.
    depths = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    depths = depths.astype(np.min_scalar_type(depths.max()))
    node_after = np.empty(len(data), np.int64)
    node_after[np.argsort(depths, kind="stable")] = np.arange(1, len(data) + 1)
    node_before = np.roll(node_after, 1)
    node_before[offsets[:-1]] = 0

    in_degrees = np.zeros(len(data) + 1, np.int16)
    edges_by_length = []
    for starts, ends, piece_ids in _find_piece_occurrences(vocabulary, data, offsets):
        targets = node_after[ends]
        edges_by_length.append(
            (targets, in_degrees[targets], node_before[starts], piece_ids)
        )
        in_degrees[targets] += 1
    first_edges = lengths_to_offsets(in_degrees)
    sources = np.empty(first_edges[-1], np.int64)
    pieces = np.empty(first_edges[-1], np.int32)
    for targets, ranks, source_nodes, piece_ids in edges_by_length:
        edges = first_edges[targets] + ranks
        sources[edges], pieces[edges] = source_nodes, piece_ids

    forward_scores = np.zeros(len(data) + 1)
    edge_scores = log_weights[pieces]
    for low, high in pairwise((lengths_to_offsets(np.bincount(depths)) + 1).tolist()):
        edges = slice(first_edges[low], first_edges[high])
        edge_scores[edges] += forward_scores[sources[edges]]
        starts = first_edges[low:high] - edges.start
        forward_scores[low:high] = np.logaddexp.reduceat(edge_scores[edges], starts)

    cumulative = np.exp(edge_scores - np.repeat(forward_scores, in_degrees))
    nodes = np.arange(len(in_degrees))
    for rank in range(1, in_degrees.max()):
        nodes = nodes[in_degrees[nodes] > rank + 1]
        edges = first_edges[nodes] + rank
        cumulative[edges] += cumulative[edges - 1]
    cumulative[first_edges[2:] - 1] = np.inf
    return _Lattice(
        node_after[offsets[1:] - 1], first_edges, sources, pieces, cumulative
    )


def _sample_backward(
    lattice: _Lattice,
    lengths: np.ndarray,
    nodes: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample all occurrences backward from `ends` at once, yielding piece ids and end offsets."""
    while len(nodes):
        draws = (mix64(seeds + ends.view(np.uint64) * GAMMA) >> 11).view(
            np.int64
        ) * 2.0**-53
        edges = lattice.first_edges[nodes]
        pending = np.flatnonzero(draws >= lattice.cumulative[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= lattice.cumulative[edges[pending]]]
        pieces = lattice.pieces[edges]
        yield pieces, ends
        nodes = lattice.sources[edges]
        ends = ends - lengths[pieces]
        active = np.flatnonzero(nodes != 0)
        nodes = nodes[active]
        ends = ends[active]
        seeds = seeds[active]


def sample_pieces(
    vocabulary: Vocabulary, sharpness: float, texts: pa.Array, row_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the piece ids and row offsets."""
    data, offsets = unpack_binary(texts)
    if not len(data):
        return np.zeros(0, np.int32), offsets
    if vocabulary.adds_space:
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    seeds = mix64(row_seeds.view(np.uint64)) - offsets[:-1].view(np.uint64) * GAMMA
    seeds = np.repeat(seeds, np.diff(np.searchsorted(bounds, offsets)))

    weights = vocabulary.log_weights(sharpness)
    lengths = np.diff(vocabulary.offsets)
    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    for part in iter_row_slices(bounds, _LATTICE_BYTES):
        segments = pack_binary(
            data, bounds[part.start : part.stop + 1]
        ).dictionary_encode()
        lattice = _filter_forward(
            vocabulary, weights, *unpack_binary(segments.dictionary)
        )
        nodes = lattice.final_nodes[segments.indices.to_numpy()]
        for pieces, pos in _sample_backward(
            lattice, lengths, nodes, bounds[1:][part], seeds[part]
        ):
            piece_by_end[pos] = pieces
    ends = np.flatnonzero(piece_by_end >= 0)
    return piece_by_end[ends], np.searchsorted(ends, offsets, "right")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sharpness: float = 0.5,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning doc_id, piece_ids, n_pieces and a `lossless` round-trip flag.

    A segmentation is sampled in proportion to its probability raised to `sharpness`: 0 samples
    uniformly, and large values approach the most likely segmentation. Sampling depends only on the
    text, `key_cols` and `seed`, so rows with the same values get the same pieces. Change the seed
    to resample for another epoch. Null keys are treated as ordinary values.

    Texts are not normalized or truncated. A null text produces null `piece_ids`, and an empty text
    produces an empty array. Empty input produces an empty result.
    """
    if not 0 <= sharpness <= 100:
        raise ValueError("sharpness must be from 0 to 100")

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        ids, offsets = sample_pieces(
            vocabulary, sharpness, texts, chunk["seed"].to_numpy()
        )
        decoded = pack_binary(*vocabulary.spell(ids, offsets)).to_pylist()
        lossless = [
            text == (original or b"")
            for text, original in zip(decoded, texts.to_pylist())
        ]
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )
        return chunk["doc_id"], id_lists, np.diff(offsets), lossless

    texts = docs.select(
        columns.doc_id(),
        col("text").cast("string").cast("binary").alias("text"),
        xxhash64(lit(seed).cast("long"), *key_cols).alias("seed"),
    )
    schema = "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean"
    return map_chunks(texts, encode_chunk, schema, limit=2 * CHUNK_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids`, returning doc_id and text for each input row.

    Null `piece_ids` produce a null text. Control pieces, null ids and out-of-vocabulary ids are
    skipped. Invalid UTF-8 bytes, which encoding valid text never produces, become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts = batch["piece_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in iter_row_slices(lengths_to_offsets(counts), CHUNK_BYTES):
                id_lists = batch["piece_ids"][rows]
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                valid = (ids >= 0) & (ids < len(vocabulary.is_byte))
                texts = vocabulary.spell(
                    ids[valid],
                    lengths_to_offsets(valid)[lengths_to_offsets(counts[rows])],
                )
                yield batch["doc_id"][rows], pack_binary(*texts), id_lists.is_valid()

    pieces = encoded.select(columns.doc_id(), col("piece_ids").cast("array<int>"))
    decoded = map_batches(
        pieces, decode_batches, "doc_id long, text binary, present boolean"
    )
    text = when(col("present"), make_valid_utf8(col("text").cast("string")))
    return decoded.select("doc_id", text.alias("text"))
