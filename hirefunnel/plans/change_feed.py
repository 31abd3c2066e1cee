"""Change data capture (CDC) for the hourly funnel: per-minute inserts, updates and deletes for incremental replicas."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, pmod, struct, when, xxhash64

from hirefunnel.functions.clock import SECONDS_PER_MINUTE, floor_time, utc_date
from hirefunnel.operators.events import filter_job_events
from hirefunnel.operators.funnel import (
    HAS_EVENTS,
    compute_partial_aggs,
    partial_agg_exprs,
    with_grain_columns,
)
from hirefunnel.operators.grouping import last_per_key, sum_columns
from hirefunnel.operators.joins import find_hot_keys
from hirefunnel.operators.messages import parse_valid_events
from hirefunnel.schemas import (
    EVENT_VALUE_COLUMNS,
    FACT_COUNTS,
    GRAIN_SCHEMA,
    FUNNEL_EVENT_TYPES,
    POSITION_SCHEMA,
)
from hirefunnel.session import materialize, get_shuffle_partitions
from hirefunnel.sources.event_table import EventTable
from hirefunnel.sources.footprint import compute_scan_bounds, with_grain_hour
from hirefunnel.sources.stored import ReplacingTable, StoredTable

METRIC_COLUMNS = {**FACT_COUNTS, "spend_hour": "bigint"}
FACT_CHANGE_SCHEMA = {
    "feed_minute": "timestamp",
    **GRAIN_SCHEMA,
    "operation": "string",
    **METRIC_COLUMNS,
    "spend_change": "bigint",
}

# Keys are counted in hash buckets, this many per shuffle task, so only a hot key makes a bucket too large for a task.
_BUCKETS_PER_TASK = 8


class ChangeFeed:
    """Manages the change feed in FOLDER/changes, a funnel replica built only from the feed, and the source events.

    Each of the three tables commits a watermark with its data: the minute up to which it is complete. The feed is
    committed first, and if an interrupted run leaves either of the others behind, it catches up before the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.changes = StoredTable(
            spark,
            f"{folder}/changes",
            {**FACT_CHANGE_SCHEMA, "feed_date": "date"},
            by="feed_date",
        )
        self.events = EventTable(spark, f"{folder}/events")
        replica_schema = {**GRAIN_SCHEMA, **METRIC_COLUMNS, "hour": "bigint"}
        self.copy = ReplacingTable(
            spark,
            f"{folder}/copy",
            replica_schema,
            [*GRAIN_SCHEMA, "hour"],
            "dates",
            ("hour", "job_id"),
        )

    def read(self) -> DataFrame:
        return self.changes.read().select(*FACT_CHANGE_SCHEMA)

    def publish(self, messages: DataFrame, until: datetime) -> None:
        """Publish changes for the unpublished whole minutes before `until`. All their messages must have arrived."""
        until = until.astimezone(UTC).replace(second=0, microsecond=0)
        since = _get_watermark(self.changes)
        if (events_watermark := _get_watermark(self.events.stored)) != since:
            self._remember(
                parse_valid_events(
                    messages.filter(
                        _in_time_range("arrived_at", events_watermark, since)
                    )
                ),
                since,
            )
        self._update_copy()
        if since and until <= since:
            return

        arrived = materialize(
            parse_valid_events(
                messages.filter(_in_time_range("arrived_at", since, until))
            )
        )
        versions = materialize(
            _versions(_deduplicate_hot_keys(arrived), self.events.versions_of(arrived))
        )
        weighted_versions = with_grain_hour(_to_weighted_versions(versions))
        previous_totals = self.copy.read(
            compute_scan_bounds(weighted_versions, "job_id"),
            keys=weighted_versions.select(*GRAIN_SCHEMA).distinct(),
        )
        changes = _deltas_to_changes(
            _aggregate_deltas(weighted_versions), previous_totals
        ).withColumn("feed_date", utc_date("feed_minute"))
        self.changes.append(changes, until=until.isoformat())
        self._remember(versions.filter("valid_to IS NULL"), until, distinct_keys=True)
        self._update_copy()

    def verify(self) -> None:
        """Raise if the replica differs from the funnel recomputed from the current events. Fully scans both tables."""
        expected = compute_partial_aggs(
            self.events.read().filter("ts IS NOT NULL")
        ).withColumnRenamed("click_bids", "spend_hour")
        negated_replica = self.copy.read().selectExpr(
            *GRAIN_SCHEMA, *(f"-{name} AS {name}" for name in METRIC_COLUMNS)
        )
        differences = (
            expected.select(*negated_replica.columns)
            .unionByName(negated_replica)
            .groupBy(*GRAIN_SCHEMA)
            .agg(*sum_columns(*METRIC_COLUMNS))
        )
        if mismatch_count := differences.filter(_any_nonzero_metric_sql()).count():
            raise RuntimeError(
                f"The copy in {self.copy.path} differs from the events in {mismatch_count} grains"
            )

    def _remember(
        self, arrived: DataFrame, until: datetime, distinct_keys: bool = False
    ) -> None:
        self.events.upsert(
            arrived, distinct_keys=distinct_keys, until=until.isoformat()
        )

    def _update_copy(self) -> None:
        """Apply pending changes to the replica as any consumer would, using the latest change for each grain."""
        since = _get_watermark(self.copy)
        until = _get_watermark(self.changes)
        if since == until:
            return
        partition_dates = [
            day for day in self.changes.days() if not since or day >= str(since.date())
        ]
        latest_change_expr = F.max(
            struct("feed_minute", "operation", *METRIC_COLUMNS)
        ).alias("last")
        pending_changes = self.changes.read(partition_dates).filter(
            _in_time_range("feed_minute", since, until)
        )
        latest_changes = with_grain_hour(
            pending_changes.groupBy(*GRAIN_SCHEMA)
            .agg(latest_change_expr)
            .select(*GRAIN_SCHEMA, "last.*")
        )
        self.copy.put(
            latest_changes,
            withdrawn=col("operation") == "delete",
            until=until.isoformat(),
        )


def _get_watermark(table: StoredTable) -> datetime | None:
    watermark_iso = table.progress.get("until")
    return watermark_iso and datetime.fromisoformat(watermark_iso)


def _in_time_range(column: str, since: datetime | None, until: datetime) -> Column:
    is_before_end = col(column) < until
    return is_before_end if since is None else is_before_end & (col(column) >= since)


def _any_nonzero_metric_sql() -> str:
    return " OR ".join(f"{name} <> 0" for name in METRIC_COLUMNS)


def _deduplicate_hot_keys(arrived: DataFrame) -> DataFrame:
    """Deduplicate hot keys to their latest message per minute, the only one that affects the feed.

    Hot keys are detected without shuffling the keys. The number of hot buckets collected to the driver is always less
    than the number of shuffle tasks.
    """
    bucket = pmod(
        xxhash64("create_time"),
        lit(_BUCKETS_PER_TASK * get_shuffle_partitions(arrived.sparkSession)),
    )
    is_hot = bucket.isin(
        [
            row.bucket
            for row in find_hot_keys(
                arrived.select(bucket.alias("bucket")), ["bucket"]
            ).collect()
        ]
    )
    hot_events = arrived.filter(is_hot).withColumn(
        "feed_minute", floor_time("arrived_at", SECONDS_PER_MINUTE)
    )
    deduplicated = last_per_key(
        hot_events, ["create_time", "feed_minute"], POSITION_SCHEMA
    ).drop("feed_minute")
    return arrived.filter(~is_hot).unionByName(deduplicated)


def _versions(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the event versions valid for at least a minute, with `valid_from` and `valid_to` truncated to the minute.

    `valid_from` is null for versions published by an earlier run. `valid_to` is null for each key's current version.
    """
    arrival_minute = when(col("is_new"), floor_time("arrived_at", SECONDS_PER_MINUTE))
    version_window = Window.partitionBy("create_time").orderBy(
        "is_new", *POSITION_SCHEMA, *EVENT_VALUE_COLUMNS
    )
    return (
        arrived.withColumn("is_new", lit(True))
        .unionByName(stored.select(*arrived.columns, lit(False).alias("is_new")))
        .select(
            *arrived.columns,
            "is_new",
            lead(arrival_minute).over(version_window).alias("valid_to"),
        )
        .select(*arrived.columns, arrival_minute.alias("valid_from"), "valid_to")
        .filter("NOT valid_from <=> valid_to")
    )


def _to_weighted_versions(versions: DataFrame) -> DataFrame:
    """Return funnel event versions with their grain and a `weight`: 1 at `valid_from`, -1 (retraction) at `valid_to`."""
    return (
        with_grain_columns(
            filter_job_events(versions, *FUNNEL_EVENT_TYPES).filter("ts IS NOT NULL")
        )
        .selectExpr(
            *GRAIN_SCHEMA,
            "custom_track",
            "bid",
            "stack(2, valid_from, 1, valid_to, -1) AS (feed_minute, weight)",
        )
        .filter("feed_minute IS NOT NULL")
    )


def _aggregate_deltas(weighted_versions: DataFrame) -> DataFrame:
    """Return the nonzero metric deltas per minute and grain."""
    return (
        weighted_versions.groupBy("feed_minute", *GRAIN_SCHEMA)
        .agg(*partial_agg_exprs("weight"))
        .selectExpr(
            "feed_minute", *GRAIN_SCHEMA, *FACT_COUNTS, "click_bids AS spend_hour"
        )
        .filter(_any_nonzero_metric_sql())
    )


def _deltas_to_changes(deltas: DataFrame, before: DataFrame) -> DataFrame:
    """Accumulate the deltas onto the totals in `before`, producing at most one change record per grain and minute."""
    window_sql = f"OVER (PARTITION BY {', '.join(GRAIN_SCHEMA)} ORDER BY feed_minute)"
    event_count_sql = " + ".join(FACT_COUNTS)
    return (
        deltas.unionByName(before, allowMissingColumns=True)
        .selectExpr(
            *(
                "feed_minute",
                *GRAIN_SCHEMA,
                "spend_hour AS spend_change",
                f"{event_count_sql} AS added_events",
            ),
            *(f"sum({name}) {window_sql} AS {name}" for name in METRIC_COLUMNS),
        )
        .filter("feed_minute IS NOT NULL")
        .selectExpr(
            "*",
            f"IF({HAS_EVENTS}, IF({event_count_sql} = added_events, 'insert', 'update'), 'delete') AS operation",
        )
    )
