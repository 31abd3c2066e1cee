"""Single-shuffle lookback operations that split each key's rows into independently processed buckets.

Unlike the range partitioning in `ordered`, bucketing needs no sampling pass. It splits a hot key only to the extent
that its rows are spread over time, or over whichever dimension defines the buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, unix_micros

from hirefunnel.functions.clock import MICROS_PER_SECOND
from hirefunnel.session import materialize

_LOOKBACKS_PER_BUCKET = 15


def with_overlapping_buckets(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add `micros` (`ts` in epoch microseconds) and `slot`, a time bucket that includes each row's lookback period.

    Rows at the end of a bucket are duplicated into the next. Filter on `slot = own_slot` afterwards to drop the copies.
    """
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    bucket_micros = _LOOKBACKS_PER_BUCKET * max(lookback_micros, MICROS_PER_SECOND)
    return (
        df.withColumn("micros", unix_micros("ts"))
        .selectExpr("*", f"micros - pmod(micros, {bucket_micros}) AS own_slot")
        .selectExpr(
            "*",
            f"explode(sequence(own_slot, micros + {lookback_micros}, {bucket_micros})) AS slot",
        )
    )


def rolling_sum(
    value: Column, partition_cols: Sequence[str], window_seconds: int
) -> Column:
    """Sum `value` per key and bucket over the trailing interval (ts - `window_seconds`, ts].

    Subtracting two running sums takes linear time, whereas a sliding window frame would take quadratic time.
    """
    window = Window.partitionBy(*partition_cols).orderBy("micros")
    expired_sum = F.sum(value).over(
        window.rangeBetween(
            Window.unboundedPreceding, -window_seconds * MICROS_PER_SECOND
        )
    )
    return F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    ) - coalesce(expired_sum, lit(0))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    wanted: Column,
) -> DataFrame:
    """Return the rows matching `wanted`, adding `previous`: the key's last non-null `value` over all preceding rows.

    `wanted` may reference `previous`. Buckets must increase with `order_by`, and buckets and keys must be non-null.
    After the shuffle, only matching rows are kept, plus each bucket's last row to propagate values across buckets.
    """
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*order_by)
    bucketed = materialize(
        df.withColumn("_slot", bucket)
        .withColumns(
            {
                "previous": last(value, True).over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_last": lead("_slot").over(bucket_window).isNull(),
            }
        )
        .filter(col("_last") | coalesce(wanted, lit(True)))
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    propagated_value = (
        last(coalesce(value, "previous"), True).over(preceding_buckets).alias("_handed")
    )
    return (
        bucketed.filter(coalesce(wanted, lit(True)))
        .join(
            bucketed.filter("_last").select(*keys, "_slot", propagated_value),
            [*keys, "_slot"],
        )
        .select(*df.columns, coalesce("previous", "_handed").alias("previous"))
        .filter(wanted)
    )
