"""Apply a table's batch logic incrementally to files arriving in a landing directory."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.inputs import get_configured_site
from wakeline.schemas import INPUT_TABLES
from wakeline.streaming.batch_log import BatchLog

BATCH_BYTES = 2**36


class LiveTable(ABC):
    """Base class for tables maintained by a streaming query.

    Table data and the streaming checkpoint are stored under `root` and are only valid together.
    """

    # The input table that defines the source file schema, and the columns to exclude when reading.
    source: str
    unread: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.site = get_configured_site(spark)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self, landing_path: str, batch_bytes: int = BATCH_BYTES, **trigger
    ) -> StreamingQuery:
        """Start streaming from a directory or file, resuming from the checkpoint.

        `trigger` accepts options such as `processingTime`. Each micro-batch reads as many whole
        files as fit in `batch_bytes`, and always at least one.
        """
        source_schema = StructType.fromDDL(INPUT_TABLES[self.source])
        schema = StructType(
            [field for field in source_schema if field.name not in self.unread]
        )
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        parent, separator, name = str(landing_path).rstrip("/").rpartition("/")
        stream_df = reader.parquet(
            f"{parent}{separator}{{{name}}}", recursiveFileLookup=True
        )
        writer = stream_df.writeStream.foreachBatch(self.update)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self, landing_path: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process all files that have arrived since the last run, then stop."""
        query = self.start(landing_path, batch_bytes, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _log(
        self, name: str, schema: str, resolve: Callable[[DataFrame], DataFrame]
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", schema, resolve)
