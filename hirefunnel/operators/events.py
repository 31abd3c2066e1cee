"""Filter, clean and count tracking events. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hirefunnel.schemas import FUNNEL_EVENT_TYPES

# Report column name for the count of each funnel event type.
REPORT_COUNT_COLUMNS = {
    "click": "clicks",
    "conversion": "conversions",
    "qualified": "qualified",
    "unqualified": "unqualified",
}

# Columns in which nulls are treated as 0.
ZERO_FILL_COLUMNS = ("bid", "campaign_id", "group_id", "publisher_id")


def is_kind(*event_types: str) -> Column:
    """Return a predicate matching any of `event_types`. Matching is case- and whitespace-sensitive."""
    return col("custom_track").isin(*event_types)


def filter_job_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events with a non-null job_id, restricted to `event_types` if given."""
    job_events = events.filter("job_id IS NOT NULL")
    return job_events.filter(is_kind(*event_types)) if event_types else job_events


def fill_unknown(events: DataFrame) -> DataFrame:
    """Replace a null bid, campaign, group or publisher with 0."""
    return events.fillna(
        0, [name for name in ZERO_FILL_COLUMNS if name in events.columns]
    )


def filter_dated_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the standard report input: timestamped job events of the given types, with numeric nulls set to 0."""
    return fill_unknown(
        filter_job_events(events, *event_types).filter("ts IS NOT NULL")
    )


def filter_identified_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types whose job_id and publisher_id are both non-null and non-zero."""
    return filter_job_events(events, *event_types).filter(
        "job_id <> 0 AND publisher_id <> 0"
    )


def kind_counts(*event_types: str) -> list[Column]:
    """Return a count aggregate for each event type, defaulting to the four funnel event types."""
    return [
        expr(f"count_if(custom_track = '{name}') AS {REPORT_COUNT_COLUMNS[name]}")
        for name in event_types or FUNNEL_EVENT_TYPES
    ]


def click_spend() -> Column:
    """Return the `spend` aggregate, the sum of click bids. Bids on other event types are not billed."""
    return expr("coalesce(sum(IF(custom_track = 'click', bid, 0)), 0) AS spend")


def count_by_placement(events: DataFrame) -> DataFrame:
    """Count clicks and conversions per job and publisher, including events without a timestamp."""
    interactions = fill_unknown(filter_job_events(events, "click", "conversion"))
    return interactions.groupBy("job_id", "publisher_id").agg(
        *kind_counts("click", "conversion")
    )


def get_clicked_placements(events: DataFrame) -> DataFrame:
    return count_by_placement(events).filter("clicks > 0")
