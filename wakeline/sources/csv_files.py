"""Read and write month and year files in the collector's CSV format.

The format is UTF-8 with a byte-order mark and a header, empty fields for missing values, minimal
quoting and no whitespace trimming. Large periods are split across multiple files.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, translate

from wakeline.functions.text import BYTE_ORDER_MARK
from wakeline.schemas import ENTRY_COLUMNS, ENTRY_DDL
from wakeline.sources.files import Folder
from wakeline.sources.tables import create_literal_df

HEADER = [BYTE_ORDER_MARK + ENTRY_COLUMNS[0], *ENTRY_COLUMNS[1:]]
HEADER_BYTES = len(f"{','.join(HEADER)}\n".encode())
# Multiline CSV files are not splittable on read, so cap their size instead.
RECORDS_PER_FILE = 500_000

_COMMON_OPTIONS = {"escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
READ_OPTIONS = _COMMON_OPTIONS | {"header": True, "multiLine": True}
WRITE_OPTIONS = _COMMON_OPTIONS | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "dynamic",
}


def count_races_and_rows(entries_df: DataFrame, period_column: str) -> DataFrame:
    return entries_df.groupBy(period_column).agg(
        count_distinct("race_id").alias("race_count"), count("*").alias("row_count")
    )


class CsvFiles:
    """Entry CSV files partitioned by period, such as `file_month=2024_03` or `file_year=2024`."""

    def __init__(self, spark: SparkSession, path: str, period_column: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.period = period_column

    def write(self, entries_df: DataFrame) -> None:
        """Overwrite the periods present in `entries_df`, sorting each file by race and lane."""
        # Rebalance to avoid small files while still splitting large periods.
        df = entries_df.select(*ENTRY_COLUMNS, self._relabel("-", "_"))
        df = df.hint("rebalance", self.period)
        sorted_df = df.sortWithinPartitions(self.period, "race_id", "waku")
        self._save(sorted_df.toDF(*HEADER, self.period), header=True)

    def write_empty(self, periods: Iterable[str]) -> None:
        """Overwrite the given periods with header-only files."""
        rows = [(*HEADER, period) for period in periods]
        if rows:
            schema = ", ".join(
                f"{name} string" for name in [*ENTRY_COLUMNS, self.period]
            )
            headers_df = create_literal_df(self.spark, rows, schema)
            self._save(
                headers_df.withColumn(self.period, self._relabel("-", "_")),
                header=False,
            )

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the period and entry columns, filling null strings with ''."""
        return (
            self._load(ENTRY_DDL, periods)
            .select(self.period, *ENTRY_COLUMNS)
            .fillna("")
        )

    def read_records(self) -> DataFrame:
        """Read each record's keys and its raw text as `csv_record`.

        Spark preserves the raw text of records that do not match the schema, so the schema is
        deliberately truncated after the keys to populate the corrupt record column.
        """
        key_columns = ENTRY_COLUMNS[: ENTRY_COLUMNS.index("waku") + 1]
        schema = ", ".join(f"{name} string" for name in [*key_columns, "csv_record"])
        records_df = self._load(schema, None, columnNameOfCorruptRecord="csv_record")
        return records_df.select("race_id", "waku", self.period, "csv_record")

    def counts(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Scan the files to compute `race_count` and `row_count` for each non-empty period."""
        return count_races_and_rows(self._load(ENTRY_DDL, periods), self.period)

    def periods_with_rows(self) -> set[str]:
        """Return the non-empty periods based on file sizes, without reading any files."""
        partitions = self.folder.find(f"{self.period}=*")
        non_empty = [
            name for name in partitions if self.folder.size(name) > HEADER_BYTES
        ]
        return {name.partition("=")[2].replace("_", "-") for name in non_empty}

    def set_version(self, period: str, version: int) -> None:
        """Record a period's source version in a marker file. Overwriting the period removes it."""
        self.folder.touch(self._version_marker(period, version))

    def has_version(self, period: str, version: int) -> bool:
        return self.folder.exists(self._version_marker(period, version))

    def _version_marker(self, period: str, version: int) -> str:
        return f"{self.period}={period.replace('-', '_')}/_VERSION_{version}"

    def _relabel(self, old_sep: str, new_sep: str) -> Column:
        return translate(self.period, old_sep, new_sep).alias(self.period)

    def _save(self, df: DataFrame, header: bool) -> None:
        options = WRITE_OPTIONS | {
            "header": header,
            "maxRecordsPerFile": RECORDS_PER_FILE,
        }
        writer = df.write.options(**options).partitionBy(self.period)
        writer.mode("overwrite").csv(self.folder.path)

    def _load(
        self, columns_ddl: str, periods: Iterable[str] | None, **options
    ) -> DataFrame:
        schema = f"{columns_ddl}, {self.period} string"
        if not self.folder.exists():
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(**READ_OPTIONS, **options)
        df = reader.csv(self.folder.path).withColumn(
            self.period, self._relabel("_", "-")
        )
        return df if periods is None else df.where(col(self.period).isin(*periods))
