"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.isDirectory(self._hadoop_path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``column=value`` subdirectories."""
        return [
            name.partition("=")[2]
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def read_text(self) -> str:
        """Read a small text file at this path."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write a small text file at this path."""
        staging_file = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(staging_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        staging_file.move_to(self)

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories the caller created in this run."""
        self._fs.deleteOnExit(self._hadoop_path)
