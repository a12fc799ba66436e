"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from changetrail.errors import MissingInputError


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically.

        Only HDFS-like file systems are guaranteed to reject one of two concurrent writers. On a local disk or
        object store the second may overwrite the first, so the caller must ensure there is a single writer.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def rename(self, name: str) -> None:
        """Rename this file within its parent folder."""
        if not self._fs.rename(self._path, self._path.getParent().suffix(f"/{name}")):
            raise OSError(f"Could not rename {self.uri()} to {name}")


class TemporaryFolder(Location):
    """A new, uniquely named folder in `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/changetrail-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def resolve_existing_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an input path, or raise `MissingInputError` if it does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"No such file or folder: {path}")
    return location.uri()
