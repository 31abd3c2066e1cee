"""Join raw rows with potentially skewed keys to a lookup table with one row per key."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from hirefunnel.session import materialize, get_shuffle_partitions

_BYTES_PER_UNIT = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size in bytes of a DataFrame of numeric, datetime and string columns."""
    string_lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, sql_type in df.dtypes
        if sql_type == "string"
    ]
    row_size = " + ".join([f"{16 + 8 * len(df.columns)}L", *string_lengths])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Inner or left join to `lookup`, using a broadcast join if it is small enough and a salted join otherwise.

    Unless an upper bound `max_bytes` is given, `lookup` is measured first, so it should be cheap to read twice.
    Finding hot keys takes an extra pass over `df`, so pass a table scan or a materialized DataFrame. Aggregated
    data has no hot keys and should use a plain join.
    """
    if _fits_broadcast(
        df.sparkSession, measure_size_bytes(lookup) if max_bytes is None else max_bytes
    ):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that spreads each hot key across tasks in proportion to its share of the rows.

    Only keys larger than the average shuffle partition are salted, so there are fewer of them than partitions. A
    row's salt comes from its input partition id, which is stable across task retries and can also separate exact
    duplicates.
    """
    hot_keys = broadcast(materialize(find_hot_keys(df, keys)))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than the average shuffle partition, with their salt bucket count in `_salts`."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    rows_per_partition = key_counts.select(
        F.sum("_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    return key_counts.select(
        *keys, ceil(col("_rows") / rows_per_partition).alias("_salts")
    ).filter("_salts > 1")


def anti_join_history(
    history: DataFrame, df: DataFrame, seq_col: str, *other_keys: str
) -> DataFrame:
    """Return the rows of `df` whose keys are not in `history`, reading only the matching `seq_col` range of history."""
    min_seq, max_seq = df.agg(F.min(seq_col), F.max(seq_col)).first()
    return df.join(
        history.filter(col(seq_col).between(min_seq, max_seq)),
        [seq_col, *other_keys],
        "left_anti",
    )


def _fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Whether this much data is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", threshold).groups()
    return size_in_bytes <= int(number) * _BYTES_PER_UNIT[unit]
