"""Export a consistent checkpoint and partial file for each stopped collector to resume from.

    partial/collector_id=7/file_month=2024-03/       one CSV file with the rows of completed races
    checkpoints/collector_id=7/file_month=2024-03/   one file with the JSON checkpoint

A collector writes the two separately, so after a crash its checkpoint can list races whose rows
were lost. Those races are reset to pending. Each pair of files is bounded in size by one
collector's output for one month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
)

from wakeline.operators import checkpoints, partial_files
from wakeline.operators.checkpoints import CHECKPOINT_KEY
from wakeline.operators.ordering import latest_per_key
from wakeline.schemas import ENTRY_COLUMNS, ENTRY_DDL, LANES
from wakeline.sources.checkpoint_files import to_checkpoint_saves
from wakeline.sources.csv_files import HEADER, READ_OPTIONS, WRITE_OPTIONS
from wakeline.sources.files import Folder
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import create_literal_df

COLLECTOR_RACE_KEY = [*CHECKPOINT_KEY, "race_id"]


class Handover:
    """Reads and writes handover files. Each collector-month partition is replaced independently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._partial = f"{root}/partial"
        self._checkpoints = f"{root}/checkpoints"

    def write(self, latest_checkpoints: DataFrame, partial_lines: DataFrame) -> None:
        """Write the partial files first, then the reconciled checkpoints.

        `latest_checkpoints` must hold readable rows from `checkpoints.get_latest_checkpoints`.
        """
        done_races = latest_checkpoints.select(
            *CHECKPOINT_KEY, explode("done").alias("race_id")
        )
        lines = partial_files.filter_valid_lines(
            partial_files.validate_lines(partial_lines, "collector_id")
        )
        lines = latest_per_key(
            lines, [*COLLECTOR_RACE_KEY, "waku"], "file_id", "line_no"
        )
        lines = materialize(
            lines.join(done_races, COLLECTOR_RACE_KEY, "left_semi"), "done-lines"
        )
        complete_races = (
            lines.groupBy(COLLECTOR_RACE_KEY).count().where(col("count") == len(LANES))
        )
        retained_lines = lines.join(complete_races, COLLECTOR_RACE_KEY, "left_semi")
        self._write_rows(
            latest_checkpoints.select(CHECKPOINT_KEY),
            partial_files.restore_entry_rows(retained_lines, "collector_id"),
        )

        complete_ids = complete_races.groupBy(CHECKPOINT_KEY).agg(
            collect_list("race_id").alias("with_rows")
        )
        verified_done = array_intersect("done", coalesce("with_rows", array()))
        reconciled = latest_checkpoints.join(
            complete_ids, CHECKPOINT_KEY, "left"
        ).withColumn("done", verified_done)
        writer = (
            checkpoints.serialize_checkpoints(reconciled)
            .repartition(*CHECKPOINT_KEY)
            .write.partitionBy(CHECKPOINT_KEY)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
            self._checkpoints
        )

    def saves(self) -> DataFrame:
        """Read the stored checkpoints with the schema of `checkpoints.get_latest_checkpoints`."""
        schema = "body string, collector_id bigint, file_month string"
        if Folder(self.spark, self._checkpoints).find("collector_id=*"):
            documents = self.spark.read.schema(schema).text(self._checkpoints)
        else:
            documents = create_literal_df(self.spark, [], schema)
        return checkpoints.get_latest_checkpoints(to_checkpoint_saves(documents))

    def rows(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"{ENTRY_DDL}, collector_id bigint, file_month string"
        )
        return reader.options(**READ_OPTIONS).csv(self._partial).fillna("")

    def _write_rows(self, checkpoint_keys: DataFrame, rows: DataFrame) -> None:
        """Write the CSVs with the header as a data row, so collectors with no rows get a file too."""
        header_cols = (
            lit(text).alias(name) for name, text in zip(ENTRY_COLUMNS, HEADER)
        )
        headers = checkpoint_keys.select(
            *CHECKPOINT_KEY, *header_cols, lit(0).alias("section")
        )
        value_cols = (col(name).cast("string") for name in ENTRY_COLUMNS)
        lines = headers.union(
            rows.select(*CHECKPOINT_KEY, *value_cols, lit(1))
        ).repartition(*CHECKPOINT_KEY)
        lines = lines.sortWithinPartitions(
            *CHECKPOINT_KEY, "section", "race_id", "waku"
        ).drop("section")
        lines.write.options(**WRITE_OPTIONS).partitionBy(CHECKPOINT_KEY).mode(
            "overwrite"
        ).csv(self._partial)
