"""Checkpoints in the collectors' JSON format, stored in a table keyed by collector and month.

Writing one file per document would make the file count grow with the number of collectors, and
committing those small files would take far longer than writing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, xxhash64

from wakeline.operators.checkpoints import CHECKPOINT_KEY
from wakeline.operators.ordering import make_replace_rule
from wakeline.schemas import INPUT_TABLES
from wakeline.sources.tables import Table


def checkpoint_table(spark: SparkSession, path: str) -> Table:
    """Return a table with the `checkpoint_saves` schema and one row per collector and month."""
    return Table(spark, path, INPUT_TABLES["checkpoint_saves"], ["file_month"])


def to_checkpoint_saves(documents_df: DataFrame) -> DataFrame:
    metadata_columns = {
        "save_id": xxhash64(*CHECKPOINT_KEY, "body"),
        "written_at": current_timestamp(),
    }
    return documents_df.withColumns(metadata_columns)


def write_checkpoints(table: Table, documents_df: DataFrame) -> None:
    """Upsert each checkpoint `body` by collector and month, leaving other checkpoints unchanged.

    Spark commits files only after all are written, so readers never see a partial checkpoint.
    """
    table.merge(
        to_checkpoint_saves(documents_df),
        table.partitions_of(documents_df),
        make_replace_rule(*CHECKPOINT_KEY),
    )
