"""Parquet tables with explicit schemas: create, append, overwrite partitions and merge."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.files import Folder, ManagedFolder

# Maximum number of files beyond what a partition's size requires before it is compacted.
MAX_SPARE_FILES = 16
_FULL_FILE_BYTES = 2**22
# Concurrent writers let a task keep one file open per partition, avoiding a sort before the write.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python worker."""
    schema = _to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block; partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


class Table:
    """A Parquet table that reads as empty until it is written.

    Partition columns are calendar units or step numbers, so their cardinality is low enough to
    list all values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = _to_struct_type(schema)
        self.partition_by = list(partition_by)
        self._backups = Folder(spark, f"{self.path}.backups")

    def empty(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.schema)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, such as `year=2024/month=3`."""
        if not self.folder.exists():
            return self.empty()
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
        return (
            df if partitions is None else df.where(self._partition().isin(*partitions))
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        partitions_df = (
            rows.select(*self.partition_by).distinct().select(self._partition())
        )
        return sorted(name for (name,) in partitions_df.collect())

    def create(self, rows: DataFrame) -> None:
        self._writer(rows).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged."""
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def empty_partitions(self, partitions: Iterable[str]) -> None:
        """Truncate the existing partitions that match the given names or glob patterns."""
        for pattern in partitions:
            for name in self.folder.find(pattern):
                empty_df = self.empty().drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def rewrite(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        combine: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda _existing_df, new_df: new_df,
    ) -> None:
        """Overwrite `partitions` with `rows`, truncating any that receive no rows.

        As in `merge`, `combine` can retain some of the existing rows.
        """

        def list_files(partition: str) -> list[str]:
            return self.folder.find(f"{partition}/*.parquet")

        if partitions:
            old_files = {name: list_files(name) for name in partitions}
            self.merge(rows, partitions, combine)
            self.empty_partitions(
                name for name in partitions if list_files(name) == old_files[name]
            )

    def merge(
        self,
        changes_df: DataFrame,
        partitions: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> None:
        """Overwrite `partitions` with `combine(existing_df, changes_df)`.

        Every row in `changes_df` must belong to one of `partitions`.

        Partition overwrites are not atomic, so the existing rows are first backed up next to the
        table. This makes it safe to retry a merge that was interrupted at any point.

        `split` separates the existing rows into those that `combine` needs and those that stay
        unchanged. The latter are written by the tasks that scan them, without a shuffle.
        """
        self.recover()
        existing_partitions = [name for name in partitions if self.folder.exists(name)]
        if existing_partitions:
            backup = ManagedFolder(self.spark, self._backups.path, "merge")
            self.read(existing_partitions).write.parquet(backup.path)
            backup.touch("_PENDING")
            existing_df = self._read_backup(backup.path)
            if split:
                affected_df, unchanged_df = split(existing_df)
                self._replace_keeping(
                    existing_partitions, combine(affected_df, changes_df), unchanged_df
                )
            else:
                self.replace_partitions(combine(existing_df, changes_df))
            backup.remove("_PENDING")
            backup.remove()
        elif partitions:
            self.replace_partitions(combine(self.empty(), changes_df))

    def recover(self) -> None:
        """Restore the rows backed up by any interrupted merge."""
        for marker in self._backups.find("merge-*/_PENDING"):
            backup_name = marker.partition("/")[0]
            if not self._backups.exists(f"{backup_name}/_RESTORED"):
                self.replace_partitions(
                    self._read_backup(f"{self._backups.path}/{backup_name}")
                )
                self._backups.touch(f"{backup_name}/_RESTORED")

    def _replace_keeping(
        self, partitions: Sequence[str], rows: DataFrame, unchanged_df: DataFrame
    ) -> None:
        """Write `rows` and `unchanged_df` to separate files, or compact them if fragmented."""
        if any(map(self._is_scattered, partitions)):
            self.replace_partitions(rows.unionByName(unchanged_df))
            return
        rows = rows.to(self.schema.toNullable()).hint("rebalance", *self.partition_by)
        writer = rows.unionByName(unchanged_df).write.partitionBy(*self.partition_by)
        with _unsorted_writes(self.spark):
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self.path)

    def _is_scattered(self, partition: str) -> bool:
        file_count = len(self.folder.find(f"{partition}/*.parquet"))
        return (
            file_count
            > self.folder.size(partition) // _FULL_FILE_BYTES + MAX_SPARE_FILES
        )

    def _read_backup(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _partition(self) -> Column:
        parts = (concat(lit(f"{c}="), col(c).cast("string")) for c in self.partition_by)
        return concat_ws("/", *parts)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.to(self.schema.toNullable())
        if not self.partition_by:
            return rows.write
        # Rebalance to avoid small files while still splitting large partitions.
        return rows.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.create(rows)
    return table.read()
