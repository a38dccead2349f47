import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    mutate_text,
    generate_text,
    table,
)
from wakeline.llm import columns, minhash, queries
from wakeline.llm.components import connected_components
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.near_dedup import find_near_duplicates
from wakeline.sources.tables import create_literal_df

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {b" ".join(words[start : start + shingle_size]) for start in starts}


def find_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def brute_force_dedup(rows, shingle_size, threshold_pct):
    ids = [row[0] for row in rows]
    shingles = [get_shingles(row[1], shingle_size) for row in rows]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingles[i], shingles[j])
    )
    for i, component in find_components(range(len(rows)), edges).items():
        representative = min(component, key=lambda j: (ids[j] is None, ids[j] or 0, j))
        yield ids[i], len(shingles[i]), ids[representative], representative == i


def make_borderline_texts():
    """Generate groups of texts with Jaccard similarities above and below the threshold."""
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 4))
    variants = [
        mutate_text(generate_text(2, 150), 100 + i, 1 + i % 6) for i in range(120)
    ]
    boilerplate = [
        f"{generate_text(3, 120)} {generate_text(300 + i, 6 + i // 2)}"
        for i in range(80)
    ]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 19 falls below it.
    truncated = [
        " ".join(generate_text(seed, 22).split()[:n])
        for seed, n in ((4, 22), (4, 19), (5, 21), (5, 18))
    ]
    return [
        *chain,
        *variants,
        *boilerplate,
        *truncated,
        "A b",
        "a\tB ",
        "b a",
        "a b c",
        "É",
        "é",
        "one one",
    ]


def test_components_match_brute_force_with_small_blocks(spark):
    texts = make_borderline_texts()
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 85), block_weight=6_000
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == to_multiset(
        brute_force_dedup(rows, 3, 85)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.near_copies(spark, sample_dir("sf0.01"))
    assert to_multiset(result_df, *RESULT_COLUMNS) == to_multiset(
        brute_force_dedup(rows, 3, 85)
    )


def test_connected_components_handles_long_path_and_hub(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 1000)),
        (300, 301),
        (301, 300),
    ]
    components = find_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    edges_df = create_literal_df(spark, [*edges, (None, 5)], "a long, b long")
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAB é\n\t\x00", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_counts_and_overlap(texts, shingle_size):
    hashed_sets = minhash.build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    for hashes, text in zip(hashed_sets, texts):
        assert len(hashes) == len(get_shingles(text, shingle_size))
        assert len(np.intersect1d(hashes, hashed_sets[0])) == len(
            get_shingles(text, shingle_size) & get_shingles(texts[0], shingle_size)
        )


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    config = SimilarityConfig(n_hashes=1024)
    texts = [generate_text(7, 900), mutate_text(generate_text(7, 900), 0, 60)]
    docs = table(spark, enumerate(texts)).select(
        columns.doc_ref(), columns.text_bytes()
    )
    sig_a, sig_b = (
        list(row.signature) for row in minhash.compute_sketches(docs, config).collect()
    )
    shingles_a, shingles_b = (get_shingles(text, 5) for text in texts)
    assert np.equal(sig_a, sig_b).mean() == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.06
    )


def test_lsh_parameters_are_derived_from_threshold():
    assert (
        SimilarityConfig(percent=85).band_rows,
        SimilarityConfig(percent=80).band_rows,
    ) == (5, 4)
    assert SimilarityConfig(percent=100).min_agreement == 128
    with pytest.raises(ValueError):
        SimilarityConfig(percent=5)
