"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import running_sum, with_preceding_aggregates


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` of the non-null values for each non-null key, averaging the middle two for an even count.

    Spark's built-in `median` collects all of a key's distinct values in one task. This ranks them across tasks.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = with_preceding_aggregates(
        value_counts, keys, [value_col], smaller=running_sum(col("copies"))
    )
    return (
        lookup_join(ranked, group_sizes, keys)
        .filter("2 * smaller <= size AND size <= 2 * (smaller + copies)")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
