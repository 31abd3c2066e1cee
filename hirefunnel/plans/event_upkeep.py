"""Event table maintenance: merging tables, archiving old events and repairing timestamps."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from hirefunnel.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from hirefunnel.functions.timeuuid import uuid_time
from hirefunnel.operators.grouping import last_per_key
from hirefunnel.operators.repeats import Repeats
from hirefunnel.schemas import EVENT_SCHEMA, EVENT_VALUE_COLUMNS
from hirefunnel.sources.event_table import EventTable
from hirefunnel.sources.protocols import EventStore
from hirefunnel.sources.stored import KeyedTable


def merge_event_tables(
    history: DataFrame,
    live: DataFrame,
    target: EventStore,
    history_duplicates: Repeats | None = None,
    live_duplicates: Repeats | None = None,
) -> None:
    """Load the history into the keyed table, then upsert the live events, which take precedence on key conflicts."""
    target.create()
    target.upsert(history, repeats=history_duplicates)
    target.upsert(live, repeats=live_duplicates)


def read_with_origins(
    merged_table: EventTable, history_duplicates: Repeats, live_duplicates: Repeats
) -> DataFrame:
    """Read a table built by a single `merge_event_tables` call, adding the lineage columns of `get_key_origins`.

    A key that appears once across history and live events has one version, and its write number identifies its origin.
    The other keys are resolved from the stored duplicate candidates they were loaded from, so the table is read once.
    Both sets of duplicates must come from a single `find_repeats` call over both tables.
    """
    duplicate_origins = get_key_origins(
        history_duplicates.suspects, live_duplicates.suspects
    )
    origin = when(col("write_no") == merged_table.stored.version, "live").otherwise(
        "history"
    )
    unique_events = history_duplicates.keys.singles(
        merged_table.read(with_write_no=True)
    )
    events = duplicate_origins.unionByName(
        unique_events.select(
            *EVENT_SCHEMA, origin.alias("origin"), lit(1).alias("versions")
        )
    )
    return events.filter("create_time IS NOT NULL")


def get_key_origins(history: DataFrame, live: DataFrame) -> DataFrame:
    """For each key, return the row a merge keeps, which tables contain the key, and its number of distinct versions."""
    return (
        history.withColumn("is_live", lit(False))
        .unionByName(live.withColumn("is_live", lit(True)))
        .groupBy(*EVENT_SCHEMA)
        .agg(
            expr("bool_or(is_live) AS in_live"),
            expr("bool_or(NOT is_live) AS in_history"),
        )
        .groupBy("create_time")
        .agg(
            F.max(struct("in_live", *EVENT_VALUE_COLUMNS)).alias("survivor"),
            expr(
                "IF(bool_or(in_live), IF(bool_or(in_history), 'both', 'live'), 'history') AS origin"
            ),
            count("*").alias("versions"),
        )
        .select(
            "create_time",
            *(f"survivor.{name}" for name in EVENT_VALUE_COLUMNS),
            "origin",
            "versions",
        )
    )


def event_archive_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the event archive table, partitioned by UTC date. Events archived more than once are deduplicated."""
    return KeyedTable(
        spark,
        path,
        {**EVENT_SCHEMA, "write_no": "bigint", "dates": "date"},
        merge=lambda df: last_per_key(df, ["create_time", "dates"], ["write_no"]),
        by="dates",
    )


def archive_events(live: EventTable, archive: KeyedTable, cutoff: datetime) -> None:
    """Move events older than `cutoff` to the archive. The live table must have no concurrent writers.

    Events are deleted from the live table only after the archive commit. If the job is interrupted between the two
    steps, rerun it to complete the move.
    """
    is_expired = col("ts") < cutoff
    expired_events = live.read().filter(is_expired)
    archive.upsert(
        expired_events.withColumns(
            {"write_no": lit(archive.version + 1), "dates": utc_date("ts")}
        )
    )
    live.delete(is_expired)


def build_store_inventory(**stores: DataFrame) -> DataFrame:
    """Summarize each named store per UTC date, to verify that a move neither lost nor duplicated events."""
    labelled_dfs = [
        events.select(lit(name).alias("store"), *EVENT_SCHEMA)
        for name, events in stores.items()
    ]
    all_events = reduce(DataFrame.unionByName, labelled_dfs)
    return all_events.groupBy("store", utc_date("ts").alias("dates")).agg(
        count("*").alias("events"),
        expr("sum(coalesce(bid, 0)) AS bid_total"),
        F.min("create_time").alias("first_key"),
        F.max("create_time").alias("last_key"),
    )


def repair_timestamps(events: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Replace `ts` with the key's timestamp where `ts` is null or the two differ by more than the tolerance."""
    corrected_ts = when(
        _needs_timestamp_repair(tolerance_seconds), col("repaired_ts")
    ).otherwise(col("ts"))
    return (
        _with_key_timestamp(events).withColumn("ts", corrected_ts).select(*EVENT_SCHEMA)
    )


def list_timestamp_repairs(events: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return the events that `repair_timestamps` changes, with the reason and whether their funnel hour changes."""
    reason = expr(
        "CASE WHEN ts IS NULL THEN 'missing' WHEN ts > repaired_ts THEN 'ahead' ELSE 'behind' END"
    )
    is_same_hour = time_bucket("ts", SECONDS_PER_HOUR).eqNullSafe(
        time_bucket("repaired_ts", SECONDS_PER_HOUR)
    )
    return (
        _with_key_timestamp(events)
        .filter(_needs_timestamp_repair(tolerance_seconds))
        .select(
            "create_time",
            "publisher_id",
            "ts",
            "repaired_ts",
            reason.alias("reason"),
            (~is_same_hour).alias("changes_hour"),
        )
    )


def _with_key_timestamp(events: DataFrame) -> DataFrame:
    """Add `repaired_ts`: the key's timestamp, truncated to milliseconds to match the producers' clock precision."""
    return events.withColumn(
        "repaired_ts", timestamp_millis(unix_millis(uuid_time("create_time")))
    )


def _needs_timestamp_repair(tolerance_seconds: int) -> Column:
    exceeds_tolerance = (
        F.abs(micros_between("ts", "repaired_ts"))
        > tolerance_seconds * MICROS_PER_SECOND
    )
    return isnotnull("repaired_ts") & (isnull("ts") | exceeds_tolerance)
