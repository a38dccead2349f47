"""Live tables built from collector checkpoints and monthly archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeline.operators import checkpoints, repair
from wakeline.operators.ordering import make_keep_latest_rule
from wakeline.schemas import ENTRY_DDL, INPUT_TABLES
from wakeline.streaming.live_table import LiveTable


class MonthProgress(LiveTable):
    """Collection progress per month. A collector's newer checkpoint fully replaces its older one."""

    source = "checkpoint_saves"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.saves = self._log(
            "current_saves",
            "file_month string, collector_id bigint, readable boolean, written_at timestamp, "
            "save_id bigint, done array<string>, listed array<string>",
            make_keep_latest_rule(
                checkpoints.CHECKPOINT_KEY, *checkpoints.CHECKPOINT_VERSION
            ),
        )
        self.progress = self._log(
            "progress",
            "file_month string, collectors bigint, total bigint, done bigint, remaining bigint, "
            "stray_done bigint, complete boolean, batch_id bigint",
            make_keep_latest_rule(["file_month"], "batch_id"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.saves.add(checkpoints.get_latest_checkpoints(batch_df), batch_id)
        months = [
            month for (month,) in batch_df.select("file_month").distinct().collect()
        ]
        latest_checkpoints_df = self.saves.read(col("file_month").isin(months))
        progress_df = checkpoints.summarize_progress(
            latest_checkpoints_df, latest_checkpoints_df
        )
        self.progress.add(progress_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.progress.read().drop("batch_id")


class CleanArchive(LiveTable):
    """The latest repaired row per race and lane. Late-arriving files never revert a correction."""

    source = "entry_archive"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.entries = self._log(
            "entries",
            f"row_id bigint, saved_at timestamp, file_month string, {ENTRY_DDL}",
            make_keep_latest_rule(repair.ENTRY_KEY, *repair.ROW_VERSION),
        )
        quarantine_ddl = f"{INPUT_TABLES[self.source]}, reason string"
        self.quarantine = self._log(
            "quarantine", quarantine_ddl, lambda df: df.distinct()
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(repair.find_invalid_rows(batch_df), batch_id)
        self.entries.add(
            repair.repair_values(repair.filter_valid_rows(batch_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.entries.read()
