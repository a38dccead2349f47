"""An append-only table that stores each micro-batch as a segment and merges segments on read."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.sources.files import Folder, ManagedFolder
from wakeline.sources.tables import create_literal_df

# Number of segments at one compaction level that are merged into one segment at the next.
FAN_IN = 16
_COMPLETION_MARKER = "_COMPLETE"


class _LogSegment(NamedTuple):
    first: int
    last: int
    name: str


class BatchLog:
    """A merge-on-read log of micro-batches with tiered compaction.

    Each segment is a folder, `batches-<first>-<last>-<id>`, that holds the rows for that batch
    range. It becomes visible to readers once its completion marker is written.

    `resolve` merges rows into their current state. It must return the same result whether or not
    it was first applied to subsets of the rows. Files are sorted by the first column, so filters
    on that column can skip row groups.

    Every 16th batch is compacted with the previous 15, every 256th with the previous 255, and so
    on. A row is therefore written once per level, and a reader opens at most 15 segments per level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.resolve = resolve

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping the write if an earlier attempt already committed it.

        Only the latest batch is ever replayed. An older ID raises an error: the stream has lost
        its checkpoint, and different rows could be mistaken for an already committed batch.
        """
        segments = self._current()
        if segments and segments[-1].last > batch_id:
            raise RuntimeError(
                f"{self.folder.path} is ahead of its stream's checkpoint"
            )
        if segments and segments[-1].last == batch_id:
            return
        batch_count = 1
        while (batch_id + 1) % (batch_count * FAN_IN) == 0:
            batch_count *= FAN_IN
        first_batch_id = batch_id + 1 - batch_count
        df = df.to(self.schema)
        if to_compact := [
            segment for segment in segments if segment.first >= first_batch_id
        ]:
            df = self.resolve(self._load(to_compact).union(df)).to(self.schema)
        folder = ManagedFolder(
            self.spark, self.folder.path, f"batches-{first_batch_id}-{batch_id}"
        )
        df.sortWithinPartitions(self.schema.names[0]).write.parquet(folder.path)
        folder.touch(_COMPLETION_MARKER)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the merged rows, optionally applying `key_filter` before the merge."""
        df = self._load(self._current())
        return self.resolve(df if key_filter is None else df.where(key_filter))

    def superseded(self) -> list[str]:
        """List the segment folders superseded by compaction, for a retention job to expire."""
        return [
            segment.name
            for segment in sorted(set(self._complete()) - set(self._current()))
        ]

    def _complete(self) -> list[_LogSegment]:
        names = (
            marker.partition("/")[0]
            for marker in self.folder.find(f"batches-*/{_COMPLETION_MARKER}")
        )
        return [_LogSegment(*map(int, name.split("-")[1:3]), name) for name in names]

    def _current(self) -> list[_LogSegment]:
        active_segments: list[_LogSegment] = []
        for segment in sorted(
            self._complete(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _load(self, segments: Sequence[_LogSegment]) -> DataFrame:
        if not segments:
            return create_literal_df(self.spark, [], self.schema)
        paths = (f"{self.folder.path}/{segment.name}" for segment in segments)
        return self.spark.read.schema(self.schema).parquet(*paths)
