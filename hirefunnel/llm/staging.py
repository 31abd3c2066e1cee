"""Helpers for staging expensive intermediate results and passing input rows through an operator unchanged."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from hirefunnel.session import new_work_dir
from hirefunnel.sources.folders import Folder

_COMMIT_MARKER = "finished.json"


def stage_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared work directory. Unlike a checkpoint, this allows column pruning."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_stage(
    spark: SparkSession, stage_dir: str, source: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the committed output in `stage_dir`, first writing the result of `compute` as Parquet if there is none.

    Each attempt writes to its own subdirectory, which is recorded in a commit marker once complete, so partial output
    is neither read nor deleted. Raises ValueError if the committed output came from a different `source`.
    """
    stage = Folder(spark, stage_dir)
    if not stage.exists(_COMMIT_MARKER):
        df, attempt_id = compute(), uuid.uuid4().hex
        df.write.parquet(f"{stage_dir}/{attempt_id}")
        marker = {
            "source": source,
            "attempt": attempt_id,
            "schema": df.schema.jsonValue(),
        }
        stage.publish_text(_COMMIT_MARKER, json.dumps(marker))
    marker = json.loads(stage.read_text(_COMMIT_MARKER))
    if marker["source"] != source:
        raise ValueError(
            f"{stage_dir} holds rows from {marker['source']}, not from {source}"
        )
    return spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
        f"{stage_dir}/{marker['attempt']}"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")
