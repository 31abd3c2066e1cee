"""Stream Parquet files in size-limited micro-batches, from a landing directory or by replaying a stored table."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirefunnel.sources.datasets import dataset_path, read_dataset
from hirefunnel.sources.folders import Folder

# Limits the Parquet bytes per micro-batch, so that a backlog is never cached or retried all at once.
MAX_BATCH_BYTES_KEY = "spark.hirefunnel.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 1 << 30

# Minimum number of batches per replay, even if the table would fit in one.
MIN_BATCHES = 3

# Below this many rows, the overhead of opening another file outweighs the gain in parallelism.
_MIN_ROWS_PER_FILE = 5_000


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: float = math.inf,
) -> DataFrame:
    """Stream files as they arrive. Each batch takes as many as fit `max_bytes` and the session limit, at least one."""
    limit = math.ceil(min(max_bytes, _get_max_batch_bytes(spark)))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max(limit, 1))
        .parquet(str(path))
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str
) -> DataFrame:
    """Stream an entire dataset in several micro-batches, with no ordering guarantee.

    Batches consist of whole files. A dataset with enough files is streamed in place; otherwise it is first split
    into smaller files in `staging_dir`, which later calls reuse.
    """
    path = dataset_path(data_dir, name)
    df = read_dataset(spark, data_dir, name)
    num_files = len(df.inputFiles())
    num_batches = _estimate_batch_count(spark, path)
    if num_files < num_batches:
        path = staging_dir
        if not Folder(spark, path).exists("_SUCCESS"):
            _small_file_writer(df, rows_per_batch=df.count() / num_batches).parquet(
                path
            )
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    # Allow half a file of headroom so that slightly uneven file sizes do not cause an extra batch.
    batch_fraction = (math.ceil(num_files / num_batches) + 0.5) / max(num_files, 1)
    return stream_folder(
        spark, path, df.schema, Folder(spark, path).size() * batch_fraction
    )


def replay_by_arrival(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay the `topic_messages` dataset to a streaming job in arrival order, in batches of roughly equal size.

    `start_query` must start a query that terminates after processing all available data. It is called after each
    batch is written, and the query resumes from its checkpoint.
    """
    messages = read_dataset(spark, data_dir, "topic_messages")
    num_batches = _estimate_batch_count(spark, dataset_path(data_dir, "topic_messages"))
    arrival = unix_micros("arrived_at")
    quantiles = expr(
        f"array({', '.join(f'{(i + 1) / num_batches}D' for i in range(num_batches))})"
    )
    num_messages, min_arrival, max_arrival, boundaries = messages.agg(
        count("*"),
        F.min(arrival),
        F.max(arrival),
        percentile_approx(arrival, quantiles, max(10_000, 10 * num_batches)),
    ).first()
    if not num_messages:
        return
    for lower, upper in pairwise(sorted({min_arrival - 1, *boundaries, max_arrival})):
        batch_df = messages.filter(
            f"arrived_at > timestamp_micros({lower}) AND arrived_at <= timestamp_micros({upper})"
        )
        _small_file_writer(batch_df, rows_per_batch=num_messages / num_batches).mode(
            "append"
        ).parquet(landing_dir)
        start_query(
            stream_folder(spark, landing_dir, messages.schema)
        ).awaitTermination()


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES)))


def _estimate_batch_count(spark: SparkSession, path: str) -> int:
    return max(
        MIN_BATCHES, math.ceil(Folder(spark, path).size() / _get_max_batch_bytes(spark))
    )


def _small_file_writer(df: DataFrame, rows_per_batch: float) -> DataFrameWriter:
    """Return a writer that limits rows per file so that each batch can be read in parallel across all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(1, min(num_cores, rows_per_batch // _MIN_ROWS_PER_FILE))
    return df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    )
