"""Estimates from mergeable sketches, whose size does not grow with the number of rows, jobs or placements."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, percentile_approx

from hirefunnel.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    week_start,
)
from hirefunnel.operators.events import filter_dated_events, fill_unknown
from hirefunnel.operators.messages import parse_valid_events

JOB_SKETCH_SCHEMA = {
    "publisher_id": "bigint",
    "dates": "date",
    "events": "bigint",
    "job_sketch": "binary",
}

# 2^14 HyperLogLog buckets take 16 kB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14

_LAG_PERCENTILES = (50, 95, 99)

# The error of a frequent-items sketch with M counters over N items is at most this factor times N / M.
_FREQUENT_ITEMS_ERROR = 3.5


def build_daily_job_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of job IDs per publisher and UTC date."""
    return (
        filter_dated_events(events)
        .groupBy("publisher_id", utc_date("ts").alias("dates"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("job_id", _LOG2_BUCKETS).alias("job_sketch"),
        )
    )


def estimate_active_jobs(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct jobs per publisher by 'day', 'week' and 'all'."""
    return (
        sketches.selectExpr(
            "*",
            "stack(3, 'day', dates, 'week', trunc(dates, 'week'), 'all', NULL) AS (span, period)",
        )
        .groupBy("publisher_id", "span", "period")
        .agg(
            expr("coalesce(period, min(dates)) AS span_start"),
            expr("sum(events) AS events"),
            expr("hll_sketch_estimate(hll_union_agg(job_sketch)) AS jobs"),
        )
        .drop("period")
    )


def estimate_ingest_lag(messages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return approximate percentiles and the exact maximum of event-to-arrival lag per publisher, in seconds."""
    lag = micros_between("ts", "arrived_at") / MICROS_PER_SECOND
    accuracy = math.ceil(1 / rank_error)
    percentile_exprs = [
        f"lags[{index}] AS lag_p{percent}"
        for index, percent in enumerate(_LAG_PERCENTILES)
    ]
    return (
        fill_unknown(parse_valid_events(messages).filter("ts IS NOT NULL"))
        .groupBy("publisher_id")
        .agg(
            count("*").alias("messages"),
            percentile_approx(
                lag, [percent / 100 for percent in _LAG_PERCENTILES], accuracy
            ).alias("lags"),
            F.max(lag).alias("max_lag"),
        )
        .selectExpr("publisher_id", "messages", *percentile_exprs, "max_lag")
    )


def find_heavy_hitter_placements(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return each week's heavy-hitter (job, publisher) pairs with their estimated click counts.

    Every pair with at least `min_share` of the clicks is returned, and none with less than half of that: the sketch is
    sized for an error of at most `min_share / 8`, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_share)
    max_items = math.ceil(2 / min_share)
    return (
        filter_dated_events(events, "click")
        .groupBy(week_start(utc_date("ts")).alias("week_start"))
        .agg(
            count("*").alias("week_clicks"),
            expr(
                f"approx_top_k(concat(job_id, ':', publisher_id), {max_items}, {num_counters}) AS frequent"
            ),
        )
        .selectExpr("week_start", "week_clicks", "inline(frequent)")
        .filter(col("count") >= 0.75 * min_share * col("week_clicks"))
        .selectExpr(
            "week_start",
            "bigint(split_part(item, ':', 1)) AS job_id",
            "bigint(split_part(item, ':', 2)) AS publisher_id",
            "count AS clicks",
            "week_clicks",
        )
    )
