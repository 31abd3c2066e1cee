"""Attribution of applications to preceding clicks.

No key links an application to a specific click, so attribution is time-based. Instead of joining clicks to
applications, both are ordered on a single timeline and matched using running aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from hirefunnel.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from hirefunnel.operators.events import (
    click_spend,
    filter_dated_events,
    is_kind,
    kind_counts,
)
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import (
    RunningAggregate,
    running_sum,
    with_preceding_aggregates,
)
from hirefunnel.operators.slots import with_previous_value
from hirefunnel.session import materialize

# Timeline point types, in tie-breaking order for equal timestamps. An application ends its own lookback window.
_LOOK_BACK_STARTS, _CLICK, _APPLICATION = range(3)


def attribute_last_click(
    events: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each application with the latest click for its job and publisher in the lookback window, if any."""
    touchpoints = filter_dated_events(events, "click", "conversion").select(
        "create_time",
        "job_id",
        "publisher_id",
        "ts",
        "bid",
        is_kind("conversion").alias("is_application"),
    )
    click = expr(
        "IF(is_application, NULL, struct(create_time AS click_key, ts AS click_ts, bid AS click_bid))"
    )
    is_in_lookback = (
        micros_between("previous.click_ts", "ts")
        <= lookback_seconds * MICROS_PER_SECOND
    )
    placement_keys = ["job_id", "publisher_id"]
    order_by = ["ts", "is_application", "create_time"]
    return (
        with_previous_value(
            touchpoints,
            placement_keys,
            time_bucket("ts", SECONDS_PER_HOUR),
            order_by,
            click,
            wanted=col("is_application"),
        )
        .withColumn("click", when(is_in_lookback, col("previous")))
        .select("create_time", *placement_keys, "ts", "click.*")
    )


def attribute_multi_touch(
    events: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compare each publisher's reported applications with its credit under linear multi-touch attribution.

    The first pass reads the job's running click count at both ends of each application's lookback window to get the
    share per click. The second pass adds that share at the window start and subtracts it at the end, so the running
    sum at a click is its total credit. Shares are decimals so that they cancel exactly.
    """
    event_counts = materialize(
        filter_dated_events(events, "click", "conversion")
        .groupBy("job_id", unix_micros("ts").alias("time"), "publisher_id")
        .agg(*kind_counts("click", "conversion"))
    )
    clicks = event_counts.filter("clicks > 0").drop("conversions")
    shares = materialize(
        _with_share_per_click(
            clicks,
            event_counts.filter("conversions > 0").drop("clicks"),
            lookback_seconds,
        )
    )
    share_delta = expr(f"IF(point = {_APPLICATION}, -share, share)")
    credited = (
        _build_timeline(
            clicks,
            shares.filter("share IS NOT NULL"),
            lookback_seconds,
            per_click=running_sum(share_delta),
        )
        .filter(f"point = {_CLICK}")
        .selectExpr(
            "publisher_id",
            "clicks",
            "0 AS conversions",
            "clicks * double(per_click) AS credit",
        )
    )
    reported = shares.selectExpr(
        "publisher_id",
        "0 AS clicks",
        "conversions",
        "IF(share IS NULL, conversions, 0) AS credit",
    )
    return (
        credited.unionByName(reported)
        .groupBy("publisher_id")
        .agg(*sum_columns("clicks", "conversions", "credit"))
        .withColumnsRenamed(
            {"conversions": "reported_conversions", "credit": "credited_conversions"}
        )
    )


def find_non_converting_placements(
    events: DataFrame, min_clicks: int = 10
) -> DataFrame:
    """Return job and publisher pairs with at least `min_clicks` clicks since their last application, if any."""
    touchpoints = filter_dated_events(events, "click", "conversion")
    candidates = materialize(
        touchpoints.groupBy("job_id", "publisher_id")
        .agg(
            expr("max(IF(custom_track = 'conversion', ts, NULL)) AS last_conversion"),
            expr("max(IF(custom_track = 'click', ts, NULL)) AS last_click"),
            *kind_counts("click"),
            click_spend(),
        )
        .filter(
            f"clicks >= {min_clicks} AND (last_conversion IS NULL OR last_click > last_conversion)"
        )
    )
    return (
        lookup_join(
            touchpoints.filter(is_kind("click")), candidates, ["job_id", "publisher_id"]
        )
        .filter("last_conversion IS NULL OR ts > last_conversion")
        .groupBy("job_id", "publisher_id", "last_conversion", "last_click")
        .agg(
            count("*").alias("idle_clicks"),
            F.sum("bid").alias("idle_spend"),
            F.max("spend").alias("total_spend"),
        )
        .filter(f"idle_clicks >= {min_clicks}")
    )


def _with_share_per_click(
    clicks: DataFrame, applications: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Add `share`, the credit per click in each application's lookback window, or null if the window has no clicks."""
    return (
        _build_timeline(
            clicks,
            applications,
            lookback_seconds,
            clicks_before=running_sum(col("clicks")),
        )
        .filter(f"point <> {_CLICK}")
        .groupBy(
            "job_id", col("applied_at").alias("time"), "publisher_id", "conversions"
        )
        .agg(expr("max(clicks_before) - min(clicks_before) AS recent_clicks"))
        .selectExpr(
            *applications.columns,
            "CAST(try_divide(conversions, recent_clicks) AS decimal(28, 18)) AS share",
        )
    )


def _build_timeline(
    clicks: DataFrame,
    applications: DataFrame,
    lookback_seconds: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Union clicks with each application's lookback window bounds and compute running aggregates per job."""
    window_bounds = applications.withColumnRenamed("time", "applied_at").selectExpr(
        "*",
        f"stack(2, applied_at - {lookback_seconds * MICROS_PER_SECOND}, {_LOOK_BACK_STARTS}, applied_at, {_APPLICATION})"
        " AS (time, point)",
    )
    timeline = clicks.withColumn("point", lit(_CLICK)).unionByName(
        window_bounds, allowMissingColumns=True
    )
    return with_preceding_aggregates(
        timeline, ["job_id"], ["time", "point", "publisher_id"], **aggregates
    )
