"""Stream files directly from tasks, for formats that have no Spark writer.

Each task attempt writes to unique file names and returns them as rows. Spark's output committer then saves the rows
from successful attempts as the directory's manifest. Only files listed in the manifest are considered committed, so a
lost executor leaves orphaned files at worst, and nothing is ever overwritten.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hirefunnel.session import get_shuffle_partitions
from hirefunnel.sources.folders import Folder

_MANIFEST = "manifest"


@dataclass(frozen=True)
class FileSet:
    """A directory accessible to both Spark and pyarrow from every node: HDFS, an object store or a shared mount."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FileSet":
        return cls(Folder(spark, str(path)).qualified())

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> "FileSet":
        """Create a file set at `path`. Raises FileExistsError if the directory already has a manifest."""
        folder = Folder(spark, str(path))
        if folder.exists(_MANIFEST):
            raise FileExistsError(f"{path} already holds a set of files")
        folder.create()
        return cls(folder.qualified())

    def create(self, name: str) -> pa.NativeFile:
        file_system, path = _resolve_uri(f"{self.uri}/{name}")
        return file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        return open_file(f"{self.uri}/{name}")

    def commit(self, manifest_df: DataFrame) -> None:
        manifest_df.write.parquet(f"{self.uri}/{_MANIFEST}")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest (one row per file), repartitioned to distribute file reads across tasks."""
        return spark.read.parquet(f"{self.uri}/{_MANIFEST}").repartition(
            get_shuffle_partitions(spark)
        )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def attempt_file_name(file_idx: int) -> str:
    """Return a file name unique to this task attempt and file index. Names sort by partition, then by file index."""
    task_context = TaskContext.get()
    return f"{task_context.partitionId():07d}-{file_idx:05d}-{task_context.taskAttemptId()}"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for pyarrow. Hadoop leaves local paths unescaped and uses the s3a/s3n schemes for S3."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    )
