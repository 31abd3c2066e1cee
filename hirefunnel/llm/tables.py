"""Helpers for reading corpus tables (NAME.parquet) from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.sources.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
