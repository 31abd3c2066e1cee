"""Streaming alerts over events. Late-arriving events update or retract previously raised alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from hirefunnel.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    time_bucket,
)
from hirefunnel.operators.events import filter_dated_events, is_kind
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.sources.footprint import (
    DATE_HOUR_SCHEMA,
    compute_scan_bounds,
    with_hour,
)
from hirefunnel.sources.stored import MicroBatch, KeyedTable, ReplacingTable
from hirefunnel.streaming.runner import cached, require_checkpoint, start_stream

BUDGET_THRESHOLDS = (50, 500, 5000)
BUDGET_ALERT_SCHEMA = {
    "campaign_id": "bigint",
    "dates": "date",
    "threshold": "int",
    "reached_at": "timestamp",
    "spend": "bigint",
}
_CAMPAIGN_DAY_KEY = ["campaign_id", "dates"]
_CAMPAIGN_HOUR_KEY = [*_CAMPAIGN_DAY_KEY, "hour"]
_ALERT_KEY = [*_CAMPAIGN_DAY_KEY, "threshold"]
_CAMPAIGN_SORT_COLUMNS = ("hour", "campaign_id")
_INSTANT_SPEND_SCHEMA = {
    "campaign_id": "bigint",
    **DATE_HOUR_SCHEMA,
    "ts": "timestamp",
    "spend": "bigint",
}
_HOURLY_SPEND_SCHEMA = {
    "campaign_id": "bigint",
    **DATE_HOUR_SCHEMA,
    "spend": "bigint",
    "peak": "bigint",
}

# Split each campaign-hour into buckets of this length so that no single task has to sort all of its clicks.
_SPEND_BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE

UNATTRIBUTED_CONVERSION_SCHEMA = {
    "create_time": "string",
    "job_id": "bigint",
    "publisher_id": "bigint",
    "ts": "timestamp",
}
_PLACEMENT_HOUR_KEY = ["job_id", "publisher_id", "hour"]
_JOB_SORT_COLUMNS = ("hour", "job_id")
_CLICK_COVERAGE_SCHEMA = {
    "job_id": "bigint",
    "publisher_id": "bigint",
    "slot": "bigint",
    **DATE_HOUR_SCHEMA,
    "covered_from": "timestamp",
    "covered_to": "timestamp",
}


def budget_alert_table(spark: SparkSession, path: str) -> ReplacingTable:
    return ReplacingTable(spark, path, BUDGET_ALERT_SCHEMA, _ALERT_KEY, by="dates")


def watch_budgets(
    events: DataFrame,
    alerts: ReplacingTable,
    state_dir: str,
    interval_seconds: float | None = None,
    thresholds: Sequence[int] = BUDGET_THRESHOLDS,
) -> StreamingQuery:
    """Maintain one alert per campaign, UTC day and threshold, recording when the running spend first reached it.

    Refunds make the running spend non-monotonic, so each hourly aggregate stores its peak as well as its total.
    A day's 24 hourly rows identify the hour in which a threshold is first reached, so a micro-batch reads clicks
    only for the hours it updates and the hours an alert may have moved to.
    """
    require_checkpoint(alerts, state_dir)
    spend_table = KeyedTable(
        alerts.spark,
        f"{state_dir}/spend",
        _INSTANT_SPEND_SCHEMA,
        _merge_instant_spend,
        "dates",
        _CAMPAIGN_SORT_COLUMNS,
    )
    hourly_table = ReplacingTable(
        alerts.spark,
        f"{state_dir}/hours",
        _HOURLY_SPEND_SCHEMA,
        _CAMPAIGN_HOUR_KEY,
        by="dates",
    )

    def read_running_spend(df: DataFrame) -> DataFrame:
        return _with_bucket_running_spend(
            spend_table.read(
                compute_scan_bounds(df, "campaign_id"),
                df.select(*_CAMPAIGN_HOUR_KEY).distinct(),
            )
        )

    def process_batch(clicks: DataFrame, batch: MicroBatch) -> None:
        with cached(_merge_instant_spend(clicks)) as new_spend:
            spend_table.upsert(new_spend, batch)
            hourly_table.put(
                _aggregate_hourly_spend(read_running_spend(new_spend)), batch
            )
            changed_days = new_spend.groupBy(*_CAMPAIGN_DAY_KEY).agg(
                F.min("hour").alias("changed_from")
            )
            days = compute_scan_bounds(new_spend, "campaign_id").days
            with cached(
                _find_alerts_to_recompute(
                    hourly_table.read(days).join(changed_days, _CAMPAIGN_DAY_KEY),
                    thresholds,
                )
            ) as to_recompute:
                crossing_hours = to_recompute.filter("hour IS NOT NULL")
                retracted = alerts.read(
                    days, keys=to_recompute.filter("hour IS NULL").select(*_ALERT_KEY)
                )
                alerts.put(
                    _find_first_crossings(
                        read_running_spend(crossing_hours), crossing_hours
                    ),
                    batch,
                    withdrawn=retracted,
                )

    clicks = filter_dated_events(events, "click").selectExpr(
        "campaign_id", "ts", "bid AS spend"
    )
    return start_stream(
        with_hour(clicks, "ts"), process_batch, state_dir, interval_seconds
    )


def unbacked_conversion_table(spark: SparkSession, path: str) -> ReplacingTable:
    schema = {**UNATTRIBUTED_CONVERSION_SCHEMA, **DATE_HOUR_SCHEMA}
    return ReplacingTable(spark, path, schema, list(schema), "dates", _JOB_SORT_COLUMNS)


def watch_conversions(
    events: DataFrame,
    unbacked: ReplacingTable,
    state_dir: str,
    interval_seconds: float | None = None,
    within_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Track conversions with no click for the same job and publisher in the preceding `within_seconds`.

    Clicks are never joined directly to conversions. The clicks in each `within_seconds` bucket cover one contiguous
    interval, from the first click to `within_seconds` after the last, and only these intervals are stored. Each
    micro-batch matches new conversions against stored intervals and new intervals against stored conversions,
    reading only the affected hours.
    """
    require_checkpoint(unbacked, state_dir)
    coverage_table = KeyedTable(
        unbacked.spark,
        f"{state_dir}/cover",
        _CLICK_COVERAGE_SCHEMA,
        _merge_click_coverage,
        "dates",
        _JOB_SORT_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df), cached(
            _build_click_coverage(batch_df.filter(is_kind("click")), within_seconds)
        ) as new_coverage:
            coverage_table.upsert(new_coverage, batch)
            conversions = with_hour(
                batch_df.filter(is_kind("conversion")).select(
                    *UNATTRIBUTED_CONVERSION_SCHEMA
                ),
                "ts",
            )
            placement_keys = conversions.select(*_PLACEMENT_HOUR_KEY).distinct()
            stored_coverage = coverage_table.versions(
                compute_scan_bounds(conversions, "job_id"), keys=placement_keys
            )
            unattributed = unbacked.read(compute_scan_bounds(new_coverage, "job_id"))
            newly_attributed = _join_click_coverage(
                unattributed, new_coverage, "left_semi"
            )
            unbacked.put(
                _join_click_coverage(conversions, stored_coverage, "left_anti"),
                batch,
                withdrawn=newly_attributed,
            )

    filtered_events = filter_dated_events(events, "click", "conversion").select(
        *UNATTRIBUTED_CONVERSION_SCHEMA, "custom_track"
    )
    return start_stream(filtered_events, process_batch, state_dir, interval_seconds)


def _merge_instant_spend(spend: DataFrame) -> DataFrame:
    return spend.groupBy(*_CAMPAIGN_HOUR_KEY, "ts").agg(*sum_columns("spend"))


def _with_bucket_running_spend(spend: DataFrame) -> DataFrame:
    """Add each row's time bucket (`slot`) and the running spend within that bucket (`in_slot`)."""
    running_spend_expr = f"sum(spend) OVER (PARTITION BY {', '.join(_CAMPAIGN_HOUR_KEY)}, slot ORDER BY ts) AS in_slot"
    return spend.withColumn(
        "slot", time_bucket("ts", _SPEND_BUCKET_SECONDS)
    ).selectExpr("*", running_spend_expr)


def _aggregate_bucket_spend(running_spend: DataFrame) -> DataFrame:
    """Return each bucket's total `spend`, its running `peak`, and the spend earlier in the hour (`before_slot`)."""
    prior_spend_expr = f"sum(spend) OVER (PARTITION BY {', '.join(_CAMPAIGN_HOUR_KEY)} ORDER BY slot) - spend AS before_slot"
    buckets = running_spend.groupBy(*_CAMPAIGN_HOUR_KEY, "slot").agg(
        *sum_columns("spend"), F.max("in_slot").alias("peak")
    )
    return buckets.selectExpr("*", prior_spend_expr)


def _aggregate_hourly_spend(running_spend: DataFrame) -> DataFrame:
    peak = expr("max(before_slot + peak) AS peak")
    return (
        _aggregate_bucket_spend(running_spend)
        .groupBy(*_CAMPAIGN_HOUR_KEY)
        .agg(*sum_columns("spend"), peak)
    )


def _find_alerts_to_recompute(
    hourly_spend: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the first `hour` each threshold is reached (null if never), excluding crossings before `changed_from`."""
    prior_spend_expr = f"sum(spend) OVER (PARTITION BY {', '.join(_CAMPAIGN_DAY_KEY)} ORDER BY hour) - spend AS before_hour"
    crossing_hour_expr = "IF(before_hour + peak >= threshold, hour, NULL)"
    return (
        hourly_spend.selectExpr("*", prior_spend_expr)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*_ALERT_KEY, "changed_from")
        .agg(
            expr(f"min({crossing_hour_expr}) AS hour"),
            expr(f"min_by(before_hour, {crossing_hour_expr}) AS before_hour"),
        )
        .filter("hour IS NULL OR hour >= changed_from")
    )


def _find_first_crossings(
    running_spend: DataFrame, crossing_hours: DataFrame
) -> DataFrame:
    """Find the first bucket, then the exact timestamp, at which each threshold is reached within its crossing hour."""
    crossing_buckets = (
        _aggregate_bucket_spend(running_spend)
        .join(crossing_hours, _CAMPAIGN_HOUR_KEY)
        .filter("before_hour + before_slot + peak >= threshold")
        .groupBy(*_CAMPAIGN_HOUR_KEY, "threshold")
        .agg(
            expr("min(slot) AS slot"),
            expr("min_by(before_hour + before_slot, slot) AS opening"),
        )
    )
    return (
        running_spend.join(crossing_buckets, [*_CAMPAIGN_HOUR_KEY, "slot"])
        .filter("opening + in_slot >= threshold")
        .groupBy(*_CAMPAIGN_HOUR_KEY, "slot", "threshold")
        .agg(
            expr("min(ts) AS reached_at"),
            expr("min_by(opening + in_slot, ts) AS spend"),
        )
    )


def _build_click_coverage(clicks: DataFrame, within_seconds: int) -> DataFrame:
    """Build the attribution interval covered by each bucket's clicks, with one row per hour it overlaps."""
    intervals = clicks.select(
        "job_id",
        "publisher_id",
        time_bucket("ts", within_seconds).alias("slot"),
        col("ts").alias("covered_from"),
        expr(
            f"timestamp_micros(unix_micros(ts) + {within_seconds * MICROS_PER_SECOND}) AS covered_to"
        ),
    )
    hours = sequence(
        time_bucket("covered_from", SECONDS_PER_HOUR),
        time_bucket("covered_to", SECONDS_PER_HOUR),
    )
    exploded = intervals.withColumn("reached", explode(hours))
    return _merge_click_coverage(
        with_hour(exploded, timestamp_seconds(col("reached") * SECONDS_PER_HOUR))
    )


def _merge_click_coverage(cover: DataFrame) -> DataFrame:
    return cover.groupBy("job_id", "publisher_id", "slot", *DATE_HOUR_SCHEMA).agg(
        expr("min(covered_from) AS covered_from"), expr("max(covered_to) AS covered_to")
    )


def _join_click_coverage(
    conversions: DataFrame, cover: DataFrame, how: str
) -> DataFrame:
    """Range-join each conversion to the few coverage intervals with the same job, publisher and hour."""
    aliased_keys = (f"{name} AS covered_{name}" for name in _PLACEMENT_HOUR_KEY)
    intervals = cover.selectExpr(*aliased_keys, "covered_from", "covered_to")
    key_condition = " AND ".join(
        f"{name} = covered_{name}" for name in _PLACEMENT_HOUR_KEY
    )
    return conversions.join(
        intervals,
        expr(f"{key_condition} AND ts BETWEEN covered_from AND covered_to"),
        how,
    )
