"""Streaming jobs that read directly from the topic. Results are unaffected by lag between topic partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from hirefunnel.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    utc_date,
    whole_periods_between,
)
from hirefunnel.operators.events import (
    REPORT_COUNT_COLUMNS,
    click_spend,
    filter_job_events,
    kind_counts,
)
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.messages import parse_valid_events, parse_messages
from hirefunnel.operators.spells import build_partial_sessions, merge_sessions
from hirefunnel.schemas import EVENT_SCHEMA, FUNNEL_EVENT_TYPES, POSITION_SCHEMA
from hirefunnel.sources.footprint import (
    DATE_HOUR_SCHEMA,
    compute_scan_bounds,
    with_hour,
)
from hirefunnel.sources.stored import MicroBatch, KeyedTable, StoredTable
from hirefunnel.streaming.runner import cached, require_checkpoint, start_stream

_HEALTH_COUNTS = ("messages", "rejected", "undated", "late", "early")
_FUNNEL_TOTALS = (*REPORT_COUNT_COLUMNS.values(), "spend")
HOURLY_FUNNEL_SCHEMA = {
    "hour_start": "timestamp",
    "job_id": "bigint",
    **dict.fromkeys(_FUNNEL_TOTALS, "bigint"),
}
FEED_HEALTH_SCHEMA = {
    "partition_id": "bigint",
    "window_start": "timestamp",
    **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
    "newest_ts": "timestamp",
}
SILENCE_SCHEMA = {
    "publisher_id": "bigint",
    "silent_from": "timestamp",
    "resumed_at": "timestamp",
    "silent_seconds": "bigint",
}
_PUBLISHER_SESSION_SCHEMA = {
    "publisher_id": "bigint",
    "first_event": "timestamp",
    "last_event": "timestamp",
}


def hourly_funnel_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        {**HOURLY_FUNNEL_SCHEMA, "dates": "date"},
        merge=lambda df: df.groupBy("hour_start", "job_id", "dates").agg(
            *sum_columns(*_FUNNEL_TOTALS)
        ),
        by="dates",
    )


def timestamp_quarantine_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the hourly funnel's quarantine table for valid messages whose event time is null or far from arrival time."""
    return StoredTable(
        spark, f"{state_dir}/untimely", {**EVENT_SCHEMA, **POSITION_SCHEMA}
    )


def count_hourly_funnel(
    messages: DataFrame,
    funnel: KeyedTable,
    state_dir: str,
    interval_seconds: float | None = None,
    timely_seconds: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Aggregate deduplicated funnel events per hour and job, quarantining those with a null or out-of-tolerance event time.

    A redelivered event has the same timestamp and key as the original, so deduplication only scans that hour of the
    processed events. Processed events are written last, so a batch retried before its counts were written is still
    treated as new.
    """
    require_checkpoint(funnel, state_dir)
    quarantine_table = timestamp_quarantine_table(funnel.spark, state_dir)
    processed_table = StoredTable(
        funnel.spark,
        f"{state_dir}/counted",
        {**EVENT_SCHEMA, **DATE_HOUR_SCHEMA},
        "dates",
        ("hour", "create_time"),
    )
    is_timely = coalesce(
        F.abs(micros_between("ts", "arrived_at")) <= timely_seconds * MICROS_PER_SECOND,
        lit(False),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            quarantine_table.append(batch_df.filter(~is_timely), batch)
            events = with_hour(
                filter_job_events(
                    batch_df.filter(is_timely), *FUNNEL_EVENT_TYPES
                ).select(*EVENT_SCHEMA),
                "ts",
            )
            with cached(
                events.distinct().subtract(
                    processed_table.read(compute_scan_bounds(events, "create_time"))
                )
            ) as new_events:
                hourly_groups = new_events.groupBy(
                    floor_time("ts", SECONDS_PER_HOUR).alias("hour_start"),
                    "job_id",
                    "dates",
                )
                funnel.upsert(hourly_groups.agg(*kind_counts(), click_spend()), batch)
                processed_table.append(new_events, batch)

    return start_stream(
        parse_valid_events(messages), process_batch, state_dir, interval_seconds
    )


def feed_health_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        {**FEED_HEALTH_SCHEMA, "dates": "date"},
        _merge_feed_health,
        by="dates",
    )


def watch_feed_health(
    messages: DataFrame,
    health: KeyedTable,
    state_dir: str,
    interval_seconds: float | None = None,
    window_seconds: int = 10 * SECONDS_PER_MINUTE,
    tolerance_seconds: int = SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Count rejected, undated, late and future-dated messages per topic partition and arrival-time window."""
    require_checkpoint(health, state_dir)
    is_valid = isnull("rejection")
    delay_micros = micros_between("ts", "arrived_at")
    metric_conditions = {
        "messages": lit(True),
        "rejected": ~is_valid,
        "undated": is_valid & isnull("ts"),
        "late": is_valid & (delay_micros > tolerance_seconds * MICROS_PER_SECOND),
        "early": is_valid & (delay_micros < -tolerance_seconds * MICROS_PER_SECOND),
    }
    message_metrics = parse_messages(messages).select(
        "partition_id",
        floor_time("arrived_at", window_seconds).alias("window_start"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in metric_conditions.items()
        ),
        when(is_valid, col("ts")).alias("newest_ts"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        health.upsert(_merge_feed_health(batch_df), batch)

    return start_stream(
        message_metrics.withColumn("dates", utc_date("window_start")),
        process_batch,
        state_dir,
        interval_seconds,
    )


def silence_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, SILENCE_SCHEMA)


def watch_publisher_silence(
    messages: DataFrame,
    output_table: StoredTable,
    state_dir: str,
    interval_seconds: float | None = None,
    session_gap_seconds: int = 3 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Track gaps over `session_gap_seconds` in each publisher's valid messages. Ongoing gaps have a null `resumed_at`.

    The state holds each publisher's activity sessions, which the session gap limits to a few per day. Rejected messages
    and those without a publisher are assigned to publisher 0: they raise no alert but still advance stream time.
    """
    sessions_table = StoredTable(
        output_table.spark, f"{state_dir}/spells", _PUBLISHER_SESSION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        partial_sessions = build_partial_sessions(
            batch_df, ["publisher_id"], "arrived_at", session_gap_seconds
        )
        merged_sessions = merge_sessions(
            sessions_table.read().unionByName(partial_sessions),
            ["publisher_id"],
            session_gap_seconds,
        )
        sessions_table.replace(merged_sessions, batch=batch)
        output_table.replace(
            _find_silent_periods(sessions_table.read(), session_gap_seconds),
            batch=batch,
        )

    publisher_activity = parse_messages(messages).selectExpr(
        "IF(rejection IS NULL, coalesce(publisher_id, 0), 0) AS publisher_id",
        "arrived_at",
    )
    return start_stream(publisher_activity, process_batch, state_dir, interval_seconds)


def _merge_feed_health(counts: DataFrame) -> DataFrame:
    window_groups = counts.groupBy("partition_id", "window_start", "dates")
    return window_groups.agg(
        *sum_columns(*_HEALTH_COUNTS), F.max("newest_ts").alias("newest_ts")
    )


def _find_silent_periods(sessions: DataFrame, session_gap_seconds: int) -> DataFrame:
    stream_time = sessions.agg(F.max("last_event")).scalar()
    resumed_at = lead("first_event").over(
        Window.partitionBy("publisher_id").orderBy("first_event")
    )
    return (
        sessions.filter("publisher_id <> 0")
        .select(
            "publisher_id",
            col("last_event").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn("until", coalesce("resumed_at", stream_time))
        .filter(
            micros_between("silent_from", "until")
            > session_gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("silent_seconds", whole_periods_between("silent_from", "until"))
    )
