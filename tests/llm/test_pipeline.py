from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, mutate_text, generate_text, table
from wakeline.llm import queries
from wakeline.sources.tables import create_literal_df

CLEAN_ROWS = [(i, generate_text(i, 200), "en", "web") for i in range(100)]
# Synthetic low-quality rows, case-insensitive exact duplicates and near-duplicates.
LOW_QUALITY_ROWS = [
    (i, generate_text(i, 200).replace(" ", "### "), "en", "web")
    for i in range(100, 120)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1].capitalize()),
    (201, CLEAN_ROWS[1][1]),
    (202, mutate_text(CLEAN_ROWS[2][1], 0, 1)),
]


def write_corpus(spark, path, rows):
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100)) for i in range(110)]
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    sf_dir = write_corpus(
        spark, tmp_path, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS
    )
    docs = queries.read_table(spark, sf_dir)
    input_dtypes = docs.dtypes
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        texts = {(row.doc_id, row.text) for row in docs.collect()}
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    too_short_ids = [9001, 9002, 9003, None, -(2**63), 2**63 - 1]
    assert raw - filtered == Counter([*range(100, 120), *too_short_ids])
    assert filtered - exact_deduped == Counter([0, 1, 9007, None])
    assert exact_deduped - near_deduped == Counter([202])
    assert set(mixed) == set(near_deduped) and mixed == encoded
    assert mixed.total() == pytest.approx(1.5 * near_deduped.total(), abs=3)
    tokenizer = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )
    assert {
        (row.doc_id, tokenizer.decode(row.piece_ids)) for row in docs.collect()
    } == texts


@pytest.mark.parametrize(
    ("name", "n_rows"), [("exact_dedup", 10), ("near_dedup", 12), ("encode_pieces", 14)]
)
def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, EDGE_CASE_ROWS), str(tmp_path)).count() == n_rows


def test_pipeline_handles_empty_input(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert encoded_df.count() == 0 and "piece_ids" in encoded_df.columns
