"""Scan bounds that let a stream read only the state affected by a micro-batch instead of entire days.

State tables are partitioned by `dates`, with files sorted by `hour` and a key. Scan bounds list the partitions to read
and provide a pushdown predicate that lets Parquet skip the row groups and pages of other hours and keys.
"""

from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hirefunnel.functions.clock import SECONDS_PER_HOUR, time_bucket, utc_date

# Hours since the Unix epoch and the corresponding UTC date.
DATE_HOUR_SCHEMA = {"hour": "bigint", "dates": "date"}

# A larger predicate would cost more than it saves. Ranges are merged to fit this limit, which only widens the scan.
_MAX_HOUR_RANGES = 16


class HourRange(NamedTuple):
    """An inclusive hour range with its min and max key. Both hours are None for rows with a null `hour`."""

    first_hour: int | None
    last_hour: int | None
    low: Any
    high: Any


class ScanBounds(NamedTuple):
    days: list[str | None]
    stretches: list[HourRange]

    def condition(self, key: str | None = None) -> Column:
        """Build a predicate matching rows whose `hour`, and `key` column if given, fall within any of the ranges."""
        hour, predicates = col("hour"), []
        for first_hour, last_hour, min_key, max_key in self.stretches:
            in_hour_range = (
                hour.isNull()
                if first_hour is None
                else hour.between(first_hour, last_hour)
            )
            predicates.append(
                in_hour_range & col(key).between(min_key, max_key)
                if key
                else in_hour_range
            )
        return reduce(or_, predicates, lit(False))


def with_hour(df: DataFrame, time_col: Column | str) -> DataFrame:
    return df.withColumns(
        {"hour": time_bucket(time_col, SECONDS_PER_HOUR), "dates": utc_date(time_col)}
    )


def with_grain_hour(df: DataFrame) -> DataFrame:
    """Add `hour` (hours since the epoch), derived from the grain columns `dates` and `hours`."""
    return df.withColumn("hour", expr("24L * unix_date(dates) + hours"))


def compute_scan_bounds(df: DataFrame, key: str) -> ScanBounds:
    """Compute scan bounds in one aggregation, collecting one row per `hour`. The `key` column must not be null."""
    day_expr = "string(date_from_unix_date(int(floor(hour / 24)))) AS day"
    hourly_bounds = df.groupBy("hour").agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    hour_rows = hourly_bounds.selectExpr("*", day_expr).collect()
    sorted_rows = sorted(
        (row for row in hour_rows if row.hour is not None), key=lambda row: row.hour
    )
    gaps = sorted(
        (sorted_rows[i - 1].hour - sorted_rows[i].hour, i)
        for i in range(1, len(sorted_rows))
    )
    split_indices = sorted(i for gap, i in gaps[: _MAX_HOUR_RANGES - 1] if gap < -1)
    groups = [
        sorted_rows[start:end]
        for start, end in pairwise([0, *split_indices, len(sorted_rows)])
    ]
    hour_ranges = [
        HourRange(
            group[0].hour,
            group[-1].hour,
            min(row.low for row in group),
            max(row.high for row in group),
        )
        for group in (*groups, [row for row in hour_rows if row.hour is None])
        if group
    ]
    return ScanBounds(list({row.day for row in hour_rows}), hour_ranges)
