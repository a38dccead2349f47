"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, relative_path: str = ""):
        return self._path_class(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._resolve(relative_path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._resolve()).depth()

    def size(self, relative_path: str) -> int:
        return self._fs.getContentSummary(self._resolve(relative_path)).getLength()

    def touch(self, relative_path: str) -> None:
        self._fs.createNewFile(self._resolve(relative_path))


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. Only managed folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self, relative_path: str = "") -> None:
        self._fs.delete(self._resolve(relative_path), True)
