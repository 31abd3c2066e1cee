"""Skew-resistant ordered computations that never send all of a key's rows to one task.

A window partitioned by a key sends all of that key's rows to one task. Here the rows are instead range-partitioned
evenly by (key, order), so a hot key simply spans many ranges. Each range is processed independently. Cross-range state
is then computed from the first and last row of every range and broadcast back: two rows per shuffle partition,
regardless of data size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hirefunnel.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An associative aggregate of `value`: `aggregate` reduces rows, `combine` merges two partial results in order."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that defaults to 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def running_product(value: Column) -> RunningAggregate:
    """Return a running product that defaults to 1 when there are no values."""
    return RunningAggregate(
        value,
        product,
        lambda left, right: coalesce(left * right, left, right, lit(1.0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that is null when there are no values."""
    return RunningAggregate(value, F.max, greatest)


def running_last(value: Column) -> RunningAggregate:
    """Return the running last non-null value. For a struct, which is never null, this is the previous row's value."""
    return RunningAggregate(
        value,
        lambda values: last(values, True),
        lambda left, right: coalesce(right, left),
    )


def with_preceding_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggs: RunningAggregate
) -> DataFrame:
    """Add a column for each aggregate, computed over the strictly preceding rows with the same key.

    `order_by` should be unique within a key: tied rows stay in one range, in nondeterministic order.
    """
    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = _partition_by_range(df, keys, order_by).withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggs.items()
        }
    )
    partial_aggs = materialize(_with_range_boundaries(partial_aggs, keys, order_by))

    preceding_ranges = (
        Window.partitionBy("_key")
        .orderBy("_range")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = [
        agg.aggregate(when(col("_last"), agg.combine(col(name), agg.value)))
        .over(preceding_ranges)
        .alias(f"_carried_{name}")
        for name, agg in aggs.items()
    ]
    prefix_aggs = (
        partial_aggs.filter("_first OR _last")
        .select("_range", "_key", "_first", *prefix_exprs)
        .filter("_first")
        .drop("_first")
    )
    return partial_aggs.join(broadcast(prefix_aggs), ["_range", "_key"], "left").select(
        *df.columns,
        *(
            agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggs.items()
        ),
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return with_preceding_aggregates(
        df, keys, order_by, **{output_col: running_sum(lit(1))}
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into one row, using null-safe equality.

    Returns the keys, a one-based `run_no`, the structs `current` and `previous` with the values of this run and the
    previous one, the summed `weight`, and `valid_from` and `valid_to`: the first `order_by` column at the start of
    this run and of the next.
    """
    partition_window = Window.partitionBy("_range", *keys)
    ordered_window = partition_window.orderBy(*order_by)
    run_starts = (
        _partition_by_range(df, keys, order_by)
        .withColumn("current", struct(*value_cols))
        .withColumns(
            {
                "previous": lag("current").over(ordered_window),
                "_before": F.sum(weight).over(
                    ordered_window.rowsBetween(Window.unboundedPreceding, 0)
                )
                - weight,
                "_all": F.sum(weight).over(partition_window),
            }
        )
        .filter("NOT previous <=> current")
    )
    partial_runs = _with_range_boundaries(run_starts, keys, order_by).select(
        *keys,
        row_number().over(ordered_window).cast("bigint").alias("run_no"),
        "current",
        "previous",
        (coalesce(lead("_before").over(ordered_window), "_all") - col("_before")).alias(
            "weight"
        ),
        col(order_by[0]).alias("valid_from"),
        lead(order_by[0]).over(ordered_window).alias("valid_to"),
        *("_range", "_key", "_first", "_last"),
    )
    return _merge_partial_runs(materialize(partial_runs), keys)


def _merge_partial_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs split by a range boundary, and renumber each key's runs consecutively across ranges."""
    key_window = Window.partitionBy("_key").orderBy("_range", "run_no")
    is_continuation = lag("current").over(key_window).eqNullSafe(col("current"))
    runs_since_last_boundary = (
        when(col("run_no") > 1, col("run_no") - lag("run_no", 1, 0).over(key_window))
        .when(is_continuation, 0)
        .otherwise(1)
    )
    boundary_runs = (
        partial_runs.filter("_first OR _last")
        .withColumns(
            {
                "_step": runs_since_last_boundary,
                "previous": coalesce("previous", lag("current").over(key_window)),
                "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
            }
        )
        .withColumn("_number", F.sum("_step").over(key_window))
    )
    merged_runs = boundary_runs.groupBy(
        *keys, col("_number").alias("run_no"), "current"
    ).agg(
        min_by("previous", "_range").alias("previous"),
        F.sum("weight").alias("weight"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "_range").alias("valid_to"),
    )
    run_offsets = boundary_runs.filter("_first").selectExpr(
        "_range", "_key", "_number - run_no AS _shift"
    )
    interior_runs = (
        partial_runs.filter("NOT (_first OR _last)")
        .join(broadcast(run_offsets), ["_range", "_key"], "left")
        .withColumn("run_no", expr("run_no + coalesce(_shift, 0)"))
    )
    return interior_runs.select(*merged_runs.columns).unionByName(merged_runs)


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows, one range per task, and store the range ID in `_range`."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn("_range", spark_partition_id())
        .repartitionById(num_partitions, "_range")
    )


def _with_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Flag the first and last row of each range, and pack the keys into the null-safe join key `_key`."""
    range_window = Window.partitionBy("_range").orderBy(*keys, *order_by)
    return df.withColumns(
        {
            "_key": struct(*keys) if keys else lit(0),
            "_first": lag("_range").over(range_window).isNull(),
            "_last": lead("_range").over(range_window).isNull(),
        }
    )
