"""Helpers for running this package's Python code in Spark tasks, over Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

_SLICE_BYTES = 4 << 20


def to_utf8_bytes(text: Column) -> Column:
    """Encode a column as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about 4 MB. Texts are never split, so a slice may exceed that by one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `func` to lists of UTF-8 texts in an Arrow UDF, with one result per text. Nulls become empty bytes."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice].to_pylist()) for text_slice in slice_by_size(texts)]
        )

    _add_package_to_worker_path(SparkSession.active())
    return arrow_udf(apply_in_slices, result_type)(to_utf8_bytes(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    _add_package_to_worker_path(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' PYTHONPATH in local mode. On a cluster, use --py-files instead."""
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
