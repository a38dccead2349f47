from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table
from wakeline.llm import queries
from wakeline.llm.piece_sampling import decode, encode, sample_pieces
from wakeline.llm.piece_vocabulary import Vocabulary
from wakeline.sources.tables import create_literal_df


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )


def sample_segmentations(vocabulary, texts, seeds, sharpness=0.5):
    ids, offsets = sample_pieces(
        vocabulary, sharpness, pa.array(texts), np.array(seeds, np.int64)
    )
    return [tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)]


def enumerate_segmentations(tokenizer, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := tokenizer.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(tokenizer, text[end:])
            )


@pytest.mark.parametrize("sharpness", [0, 0.1, 0.5])
def test_sampled_segmentations_match_exact_distribution(vocabulary, library, sharpness):
    n = 100_000
    paths = list(enumerate_segmentations(library, "▁the▁the"))
    weights = np.exp(
        [sharpness * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    expected = n * weights / weights.sum()
    observed = Counter(
        sample_segmentations(vocabulary, ["the the"] * n, range(n), sharpness)
    )
    assert set(observed) <= set(paths)
    assert all(
        abs(observed[path] - mean) < 5 * mean**0.5 + 3
        for path, mean in zip(paths, expected)
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\tthe<s>é😀"), min_size=1, max_size=5))
def test_encoding_is_sentencepiece_compatible_and_batch_independent(
    vocabulary, library, texts
):
    batched = sample_segmentations(vocabulary, texts, range(len(texts)))
    assert [library.decode(list(ids)) for ids in batched] == texts
    assert batched == [
        sample_segmentations(vocabulary, [text], [i])[0] for i, text in enumerate(texts)
    ]


def test_edge_cases_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, "a" * 70_000), (2, "  two spaces  ")]
    encoded_df = encode(table(spark, rows), vocabulary)
    assert to_multiset(decode(encoded_df, vocabulary)) == to_multiset(
        row[:2] for row in rows
    )
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or [])
        for row in encoded_df.collect()
    )
    assert decode(encode(table(spark, []), vocabulary), vocabulary).count() == 0


def test_sampling_depends_only_on_doc_id_and_seed(spark, vocabulary):
    def collect_encodings(n_partitions, seed):
        docs = table(
            spark,
            [(i, generate_text(0, 80)) for i in (None, *range(20), 0)],
            n_partitions,
        )
        return {
            (row.doc_id, *row.piece_ids)
            for row in encode(docs, vocabulary, seed=seed).collect()
        }

    baseline = collect_encodings(1, seed=0)
    assert baseline == collect_encodings(
        5, seed=0
    ) and not baseline & collect_encodings(1, seed=1)
    assert len({row[1:] for row in baseline}) == len(baseline) == 21


def test_decode_handles_special_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    rows = [
        (1, [1, *hello_ids, None, -5, 10**6, 2]),
        (2, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode(
        create_literal_df(spark, rows, "doc_id long, piece_ids array<int>"), vocabulary
    )
    assert to_multiset(decoded_df) == to_multiset(
        [(1, "hello"), (2, "\N{REPLACEMENT CHARACTER}")]
    )


def test_job_encodes_every_document(spark, sample_dir, library):
    docs = queries.read_table(spark, sample_dir("sf0.001"))
    encoded_rows = queries.sampled_pieces(spark, sample_dir("sf0.001")).collect()
    assert to_multiset(
        (row.doc_id, library.decode(row.piece_ids)) for row in encoded_rows
    ) == to_multiset(docs, "doc_id", "text")
