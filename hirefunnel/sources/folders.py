"""Small-file operations on any storage that Spark supports, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def delete(self, name: str) -> None:
        self._fs.delete(self._path(name), True)

    def size(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def glob(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last(self, pattern: str) -> str | None:
        """Return the last matching file name in sort order, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def _path(self, name: str):
        return self._new_path(self._root, name)
