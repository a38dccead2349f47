"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including extra columns. Empty input produces empty
output, and long texts are never truncated. See the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import exact_dedup, mixing, near_dedup, piece_sampling, quality_rules
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.piece_vocabulary import Vocabulary
from wakeline.llm.queries import PIECE_MODEL, RECIPE, read_table, tokenizer_file
from wakeline.sources.scratch import WorkingTable, removing_working_tables


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated on the `sf_dir` labels. Drops null and empty texts."""
    return quality_rules.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster, and all rows with no words."""
    return near_dedup.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null) by weight. Rows keep their IDs and appear at most twice."""
    return mixing.mix(docs, RECIPE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as piece IDs (null for null text) and verify the decoding round trip."""
    return piece_sampling.encode(docs, Vocabulary.load(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    working_table = WorkingTable("corpus")
    for _, stage in STAGES:
        with removing_working_tables(keep=working_table):
            docs = working_table.save(stage(spark, docs, sf_dir))
    return docs
