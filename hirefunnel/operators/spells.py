"""Sessionization: grouping each key's events into sessions separated by an inactivity gap.

Events are first pre-aggregated into time buckets as wide as the gap, so a bucket never spans two sessions. The window
that then merges adjacent buckets sees a row count per key that is bounded by the time range, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from hirefunnel.functions.clock import MICROS_PER_SECOND, micros_between, time_bucket
from hirefunnel.operators.grouping import sum_columns


def build_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column
) -> DataFrame:
    """Return one partial session per key and time bucket, with `first_event`, `last_event` and the given aggregates."""
    return (
        df.groupBy(*keys, time_bucket(time_col, gap_seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("first_event"),
            F.max(time_col).alias("last_event"),
            *agg_exprs
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int, *metric_cols: str
) -> DataFrame:
    """Merge a key's partial or existing sessions that overlap or are at most the gap apart, summing `metric_cols`."""
    window = Window.partitionBy(*keys).orderBy("first_event", "last_event")
    max_previous_end = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens",
            micros_between(max_previous_end, "first_event")
            > gap_seconds * MICROS_PER_SECOND,
        )
        .withColumn("spell", count_if("opens").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            *sum_columns(*metric_cols)
        )
        .drop("spell")
    )
