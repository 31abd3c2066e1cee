"""Sessionization of events per job and publisher.

Spark's `session_window` needs a watermark, so it would drop late events that could merge two old sessions. Merging is
associative, however: partial sessions built from subsets of the events merge into the complete sessions. Each batch
therefore stores only its own sessions, split by date, and reads no earlier state however late its events are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from hirefunnel.functions.clock import SECONDS_PER_MINUTE, utc_date
from hirefunnel.operators.events import click_spend, filter_dated_events, kind_counts
from hirefunnel.operators.spells import build_partial_sessions, merge_sessions
from hirefunnel.sources.stored import MicroBatch, KeyedTable
from hirefunnel.streaming.runner import require_checkpoint, start_stream

_PLACEMENT_KEY = ["job_id", "publisher_id"]
_PLACEMENT_DAY_KEY = [*_PLACEMENT_KEY, "dates"]
_METRIC_COLUMNS = ("events", "clicks", "conversions", "spend")
SESSION_SCHEMA = {
    **dict.fromkeys(_PLACEMENT_KEY, "bigint"),
    "first_event": "timestamp",
    "last_event": "timestamp",
    **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
}


class SessionTable:
    """A table of sessions, including open ones. An inactivity gap longer than `gap_seconds` starts a new session."""

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 30 * SECONDS_PER_MINUTE
    ):
        self.gap_seconds = gap_seconds
        self.stored = KeyedTable(
            spark,
            path,
            {**SESSION_SCHEMA, "dates": "date"},
            self._within_dates,
            by="dates",
        )

    def add(self, events: DataFrame, batch: MicroBatch | None = None) -> None:
        aggregations = (
            count("*").alias("events"),
            *kind_counts("click", "conversion"),
            click_spend(),
        )
        dated_events = events.withColumn("dates", utc_date("ts"))
        partial_sessions = build_partial_sessions(
            dated_events, _PLACEMENT_DAY_KEY, "ts", self.gap_seconds, *aggregations
        )
        self.stored.upsert(self._within_dates(partial_sessions), batch)

    def read(self) -> DataFrame:
        """Return sessions merged across dates. `stored.read(days)` returns those of given dates, split at midnight."""
        return merge_sessions(
            self.stored.versions(), _PLACEMENT_KEY, self.gap_seconds, *_METRIC_COLUMNS
        )

    def _within_dates(self, partial_sessions: DataFrame) -> DataFrame:
        return merge_sessions(
            partial_sessions, _PLACEMENT_DAY_KEY, self.gap_seconds, *_METRIC_COLUMNS
        )


def track_sessions(
    events: DataFrame,
    sessions: SessionTable,
    state_dir: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Sessionize events of any kind that have a job ID and a timestamp."""
    require_checkpoint(sessions.stored, state_dir)
    filtered_events = filter_dated_events(events).select(
        *_PLACEMENT_KEY, "ts", "custom_track", "bid"
    )
    return start_stream(filtered_events, sessions.add, state_dir, interval_seconds)
