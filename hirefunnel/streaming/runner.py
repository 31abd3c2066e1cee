"""Helpers for streaming queries that process their micro-batches with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirefunnel.sources.folders import Folder
from hirefunnel.sources.protocols import StreamTarget
from hirefunnel.sources.stored import MicroBatch

_CHECKPOINT_SUBDIR = "progress"

# The Spark local property that holds the running query's ID. The ID has the same lifetime as the query's checkpoint.
_QUERY_ID_KEY = "sql.streaming.queryId"


def start_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], object],
    state_dir: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Call `batch_handler` for each micro-batch, passing the identifier that stored tables use to detect replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_KEY
        ) or str(state_dir)
        batch_handler(batch_df, MicroBatch(query_id, batch_id))

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/{_CHECKPOINT_SUBDIR}")
        .trigger(**trigger)
        .start()
    )


def require_checkpoint(table: StreamTarget, state_dir: str) -> None:
    """Raise if the table has committed batches but the checkpoint is missing, since the stream would double-count."""
    if table.has_batches() and not Folder(SparkSession.active(), str(state_dir)).exists(
        _CHECKPOINT_SUBDIR
    ):
        raise ValueError(
            f"The table is in use but {state_dir} holds no progress; the stream would count twice"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is kept, so it can be recomputed after executor loss."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
