"""Read the collectors' on-disk folders and the month files written by this library.

    <collector>/2024_03_<any name>.csv                  month file
    file_month=2024_03/<any name>.csv                   month file, or part of one
    <collector>/checkpoints/2024_03_checkpoint.json     checkpoint
    <collector>/checkpoints/2024_03_partial.csv         rows from an interrupted run

Values are read without cleaning or schema inference. IDs are derived from paths relative to the
root folder, so they are stable across locations and repeated deliveries.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
)

from wakeline.functions.text import strip_byte_order_mark
from wakeline.operators.ordering import running_totals
from wakeline.schemas import ENTRY_COLUMNS
from wakeline.sources.files import Folder

_MONTH_PATTERN = "[0-9][0-9][0-9][0-9]_[0-9][0-9]"
_MONTH_PATH_PATTERN = rf"(?:^|/)(?:file_month=(?={_MONTH_PATTERN}/)|(?={_MONTH_PATTERN}_))({_MONTH_PATTERN}).[^/]*\z"


class CollectorFiles:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)
        self._depth = Folder(spark, root).depth()

    def month_files(self) -> DataFrame:
        """List the `file`, `file_month` and `saved_at` of all month files, including empty ones."""
        return self._of_month_files(
            self._reader("*.csv").format("binaryFile").load(self.root)
        )

    def month_records(self) -> DataFrame:
        """Read month-file records as strings, including headers; `position` increases per file.

        If a record does not have exactly 37 fields, its raw text is also returned in `malformed`.
        """
        schema = ", ".join(
            f"{column} string" for column in [*ENTRY_COLUMNS, "malformed"]
        )
        records = self._reader("*.csv").schema(schema)
        records = records.csv(
            self.root, multiLine=True, escape='"', columnNameOfCorruptRecord="malformed"
        )
        position = monotonically_increasing_id().alias("position")
        records = self._of_month_files(records, position, "malformed", *ENTRY_COLUMNS)
        return records.withColumn("race_id", strip_byte_order_mark(col("race_id")))

    def saves(self) -> DataFrame:
        reader = self._reader(f"{_MONTH_PATTERN}_checkpoint.json").schema("body string")
        return reader.text(self.root, wholetext=True).select(
            xxhash64(self._file(), "body").alias("save_id"),
            *self._owner(),
            col("_metadata.file_modification_time").alias("written_at"),
            "body",
        )

    def partial_blocks(self) -> DataFrame:
        """Read partial-file lines in parallel blocks; store them before `add_line_numbers`."""
        reader = self._reader(f"{_MONTH_PATTERN}_partial.csv").schema(
            "line_text string"
        )
        return reader.text(self.root, lineSep="\n").select(
            xxhash64(self._file()).alias("file_id"),
            *self._owner(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            "line_text",
        )

    def _reader(self, glob_pattern: str) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )

    def _file(self) -> Column:
        root_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._depth}}}/"
        return regexp_replace("_metadata.file_path", root_pattern, "")

    def _owner(self) -> tuple[Column, Column]:
        folder = regexp_replace(self._file(), r"[^/]*\z", "")
        month = translate(
            regexp_extract(self._file(), _MONTH_PATH_PATTERN, 1), "_", "-"
        )
        return xxhash64(folder).alias("collector_id"), month.alias("file_month")

    def _of_month_files(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        saved_at = col("_metadata.file_modification_time").alias("saved_at")
        df = df.select(self._file().alias("file"), self._owner()[1], saved_at, *columns)
        return df.where(
            (col("file_month") != "") & ~col("file").endswith("_partial.csv")
        )


def add_line_numbers(blocks_df: DataFrame) -> DataFrame:
    lines_df = running_totals(
        blocks_df, ["file_id"], col("block"), ["position"], line_no=lit(1)
    )
    return lines_df.drop("block", "position").withColumn(
        "line_no", col("line_no").cast("int")
    )
