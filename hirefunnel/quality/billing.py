"""Advertiser billing audits for double-fired events, click bursts and overpriced clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from hirefunnel.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE, utc_date
from hirefunnel.operators.events import (
    filter_dated_events,
    fill_unknown,
    filter_job_events,
)
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.quantiles import exact_median
from hirefunnel.operators.slots import with_overlapping_buckets, rolling_sum
from hirefunnel.schemas import FUNNEL_EVENT_TYPES
from hirefunnel.session import materialize


def get_billable_clicks(events: DataFrame) -> DataFrame:
    """Return clicks that have a job and a timestamp, dropping exact duplicates and filling numeric nulls with 0."""
    return fill_unknown(
        filter_job_events(events, "click").filter("ts IS NOT NULL").distinct()
    )


def find_double_fired_events(events: DataFrame, within_seconds: int = 1) -> DataFrame:
    """Return funnel events at most `within_seconds` after another with the same job, publisher, event type and bid."""
    match_cols = ["job_id", "publisher_id", "custom_track", "bid"]
    window = Window.partitionBy(*match_cols, "slot").orderBy("micros", "create_time")
    lag_exprs = {
        "previous_key": lag("create_time").over(window),
        "previous_micros": lag("micros").over(window),
    }
    return (
        with_overlapping_buckets(
            filter_dated_events(events, *FUNNEL_EVENT_TYPES), within_seconds
        )
        .withColumns(lag_exprs)
        .filter(
            f"slot = own_slot AND micros - previous_micros <= {within_seconds * MICROS_PER_SECOND}"
        )
        .selectExpr(
            "create_time",
            "previous_key",
            *match_cols,
            "ts",
            "micros - previous_micros AS gap_micros",
        )
    )


def detect_click_bursts(
    events: DataFrame, window_seconds: int = SECONDS_PER_MINUTE, min_density: int = 10
) -> DataFrame:
    """Summarize clicks with at least `min_density` clicks in their trailing window, per job, publisher and day.

    Clicks are counted in short time buckets, which spreads a hot placement across tasks to limit skew.
    """
    grouped_clicks = get_billable_clicks(events).groupBy("job_id", "publisher_id", "ts")
    timestamp_totals = grouped_clicks.agg(
        count("*").alias("clicks"), F.sum("bid").alias("spend")
    )
    return (
        with_overlapping_buckets(timestamp_totals, window_seconds)
        .withColumn(
            "density",
            rolling_sum(
                col("clicks"), ["job_id", "publisher_id", "slot"], window_seconds
            ),
        )
        .filter("slot = own_slot")
        .groupBy("job_id", "publisher_id", utc_date("ts").alias("dates"))
        .agg(
            F.sum("clicks").alias("clicks"),
            expr(f"sum(IF(density >= {min_density}, clicks, 0)) AS suspect_clicks"),
            expr(f"sum(IF(density >= {min_density}, spend, 0)) AS suspect_spend"),
            F.max("density").alias("peak_density"),
        )
        .filter("suspect_clicks > 0")
    )


def find_overpriced_clicks(
    events: DataFrame, median_multiplier: float = 20
) -> DataFrame:
    """Summarize clicks billed at least `median_multiplier` times the job's median bid, per job, publisher and day.

    Such bids are typically sent in cents rather than whole units. `excess_spend` is their cost above the median.
    """
    paid_clicks = filter_dated_events(events.filter("bid > 0"), "click")
    median_bids = materialize(
        exact_median(paid_clicks, ["job_id"], "bid").withColumnRenamed(
            "median", "usual_bid"
        )
    )
    return (
        lookup_join(
            paid_clicks.filter(col("bid") >= median_multiplier), median_bids, ["job_id"]
        )
        .filter(col("bid") >= median_multiplier * col("usual_bid"))
        .groupBy("job_id", "publisher_id", utc_date("ts").alias("dates"), "usual_bid")
        .agg(count("*").alias("clicks"), F.sum("bid").alias("spend"))
        .selectExpr("*", "spend - clicks * usual_bid AS excess_spend")
    )
