"""Loading events into the warehouse as hourly facts: full loads, polling, and exactly-once incremental loads.

Each load first reads the source's maximum timestamp and uses it as the upper bound of its scan, so events that arrive
mid-run are left for the next load rather than loaded twice.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_seconds

from hirefunnel.functions.clock import (
    EARLIEST_TIME,
    floor_time,
    get_max_timestamp,
    format_utc_timestamp,
)
from hirefunnel.operators.funnel import DEFAULT_SOURCE, build_hourly_facts
from hirefunnel.sources.protocols import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed load: its low and high watermarks, and the fact rows it appended."""

    low: datetime | None
    high: datetime | None
    facts: DataFrame


def load_all(
    events: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    source: str = DEFAULT_SOURCE,
) -> LoadResult:
    """Append facts for the full event history, including events with a null timestamp."""
    high_watermark = get_max_timestamp(events, "ts")
    bounded_events = events.filter(
        col("ts").isNull() | (col("ts") <= lit(high_watermark))
    )
    new_watermark = max(filter(None, [high_watermark, warehouse.mark()]), default=None)
    return LoadResult(
        None,
        high_watermark,
        warehouse.load(
            build_hourly_facts(bounded_events, jobs, high_watermark, source),
            new_watermark,
        ),
    )


def poll(
    events: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    source: str = DEFAULT_SOURCE,
) -> LoadResult | None:
    """Poll once with second-precision watermarks, loading from the warehouse's watermark if the source is newer.

    The watermark's second is reread so that no events are missed if the warehouse lacks sub-second precision.
    As a result, events in that second may be double-counted. `load_next` has no such overlap.
    """
    low_watermark = _truncate_to_seconds(warehouse.mark() or EARLIEST_TIME)
    pending_events = events.filter(col("ts") >= low_watermark)
    max_ts = get_max_timestamp(pending_events, "ts") or low_watermark
    high_watermark = _truncate_to_seconds(max_ts)
    if high_watermark == low_watermark:
        return None
    new_events = pending_events.filter(col("ts") <= max_ts)
    return LoadResult(
        low_watermark,
        high_watermark,
        warehouse.load(
            build_hourly_facts(new_events, jobs, high_watermark, source), high_watermark
        ),
    )


def load_next(
    events: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    source: str = DEFAULT_SOURCE,
) -> LoadResult | None:
    """Load events after the warehouse's watermark at microsecond precision, so successive runs load each event once."""
    low_watermark = warehouse.mark() or EARLIEST_TIME
    new_events, high_watermark = get_events_after_watermark(events, low_watermark)
    if high_watermark is None:
        return None
    return LoadResult(
        low_watermark,
        high_watermark,
        warehouse.load(
            build_hourly_facts(new_events, jobs, high_watermark, source), high_watermark
        ),
    )


def get_read_lower_bound(warehouse: Warehouse) -> datetime | None:
    """Return the earliest `ts` that the next `poll` or `load_next` may need, so a store can skip older events."""
    watermark = warehouse.mark()
    return watermark and _truncate_to_seconds(watermark)


def get_events_after_watermark(
    events: DataFrame, watermark: datetime
) -> tuple[DataFrame, datetime | None]:
    """Return the events after `watermark` and the next watermark: their maximum `ts`, or None if there are none."""
    new_events = events.filter(col("ts") > watermark)
    high_watermark = get_max_timestamp(new_events, "ts")
    return new_events.filter(col("ts") <= lit(high_watermark)), high_watermark


def get_poll_status(
    events: DataFrame, warehouse_watermark: datetime | None
) -> DataFrame:
    """Return one row showing whether `poll` would load, the warehouse lag, and counts of the events it would read."""
    low_watermark = _truncate_to_seconds(warehouse_watermark or EARLIEST_TIME)
    ts = col("ts")
    counts = events.agg(
        floor_time(F.max(ts)).alias("high"),
        count_if(ts >= low_watermark).alias("pending_events"),
        count_if(floor_time(ts) == low_watermark).alias("boundary_events"),
        count_if(ts.isNull()).alias("undated_events"),
    )
    return counts.select(
        format_utc_timestamp("high").alias("source_mark"),
        format_utc_timestamp(lit(low_watermark)).alias("warehouse_mark"),
        coalesce(col("high") > low_watermark, lit(False)).alias("has_new_data"),
        (unix_seconds("high") - unix_seconds(lit(low_watermark))).alias("lag_seconds"),
        "pending_events",
        "boundary_events",
        "undated_events",
    )


def _truncate_to_seconds(timestamp: datetime) -> datetime:
    return timestamp.replace(microsecond=0)
