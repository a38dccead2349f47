"""Jobs that run each corpus operator on a data directory's `documents` with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from wakeline.llm import (
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    piece_sampling,
    quality_classifier,
    quality_rules,
    repeated_spans,
    token_counts,
)
from wakeline.llm.labels import held_out
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.piece_vocabulary import Vocabulary

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
RECIPE = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    docs = read_table(spark, data_dir)
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, without using the `held_out` labels."""
    views = quality_classifier.extract_views(
        read_table(spark, data_dir), metadata=("source", "lang", "n_chars")
    )
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = quality_classifier.co_train(views, labels)
    return quality_classifier.score(views, model).withColumn("held_out", held_out())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_dedup.find_near_duplicates(read_table(spark, data_dir), config)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses declared in each document and their positions."""
    return license_scan.scan_licenses(read_table(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality verdict, using cutoffs certified per language."""
    labels = read_table(spark, data_dir, "labels")
    return quality_rules.apply_rules(read_table(spark, data_dir), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes and return removal counts and each cleaned text's hash."""
    cleaned = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir), min_bytes=200
    )
    return cleaned.select(
        *("doc_id", "n_bytes"),
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the largest id in each group as the one to keep."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals."""
    ranks_file = tokenizer_file(BYTE_PAIR_RANKS, tokenizer_dir)
    counts = token_counts.count_tokens(read_table(spark, data_dir), ranks_file)
    return token_counts.length_profile(counts)


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and verify it by round-trip decoding."""
    vocabulary = Vocabulary.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return piece_sampling.encode(read_table(spark, data_dir), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read_table(spark, data_dir), RECIPE)
