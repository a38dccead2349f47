import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table
from wakeline.llm import queries
from wakeline.llm.batches import unpack_binary
from wakeline.llm.repeated_spans import remove_repeated_spans
from wakeline.llm.run_length_index import RunLengthIndex

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes), min_size=1
)


def brute_force_span_removal(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + window_size] for t in texts for i in range(len(t) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        yield row[0], len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def run_span_removal(spark, rows, **options):
    results = remove_repeated_spans(table(spark, rows), **options).collect()
    return to_multiset(
        (i, n, tuple(map(tuple, spans)), bytes(deduped))
        for i, n, spans, deduped in results
    )


@settings(deadline=None)
@given(STRINGS)
def test_matching_statistics_equal_longest_match_with_another_suffix(strings):
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    expected = [
        max(
            (len(commonprefix([a, b])) for j, b in enumerate(suffixes) if i != j),
            default=0,
        )
        for i, a in enumerate(suffixes)
    ]
    index = RunLengthIndex.build(*unpack_binary(pa.array(strings)))
    assert index.matching_statistics().tolist() == expected


def test_duplicates_add_only_terminator_runs_to_bwt():
    index = RunLengthIndex.build(*unpack_binary(pa.array([b"banana"])))
    bwt = np.repeat(index.heads, index.lengths).tolist()
    assert bwt == [0 if byte == ord("$") else byte + 1 for byte in b"annb$aa"]
    single_index, duplicated_index = (
        RunLengthIndex.build(*unpack_binary(pa.array([generate_text(1, 50)] * n)))
        for n in (1, 40)
    )
    extra_terminators = 39
    assert len(duplicated_index.heads) == len(single_index.heads) + extra_terminators


def test_handles_span_length_threshold_and_edge_cases(spark):
    passage = generate_text(1, 100)
    other = generate_text(2, 100)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other[:199]}>"),
        (4, f"[{other[:199]}]"),
        (5, f"{generate_text(3, 60)} and again {generate_text(3, 60)}"),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, "start " + "xw" * 2000 + " end"),
        # Each half is below the minimum span length; they would match only if concatenated.
        *[
            (9, generate_text(4, 100)[:300]),
            (10, generate_text(4, 100)[:150]),
            (11, generate_text(4, 100)[150:300]),
        ],
        # Adjacent matches merge into one span, and a span may end inside a multibyte character.
        (12, passage[:200] + generate_text(3, 60)),
        *[(13, generate_text(5, 50) + "é"), (14, generate_text(5, 50) + "è")],
        *EDGE_CASE_ROWS,
    ]
    assert run_span_removal(spark, rows) == to_multiset(
        brute_force_span_removal(rows, 200)
    )


def test_splits_skewed_anchors_without_losing_matches(spark):
    rows = [
        (
            i,
            generate_text(i, 3, "ab")
            + " shared boilerplate "
            + generate_text(-i, 3, "ab"),
        )
        for i in range(400)
    ]
    actual = run_span_removal(
        spark, rows, min_bytes=28, anchor_bytes=4, max_anchor_bytes=300
    )
    assert actual == to_multiset(brute_force_span_removal(rows, 28))


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
        for i, n, spans, deduped in brute_force_span_removal(rows, 200)
    ]
    assert to_multiset(
        queries.repeated_passages(spark, sample_dir("sf0.001"))
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert not run_span_removal(spark, [])
