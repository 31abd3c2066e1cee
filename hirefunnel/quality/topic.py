"""Data quality checks for the event topic and its upstream feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from hirefunnel.functions.clock import SECONDS_PER_MINUTE, floor_time, time_bucket
from hirefunnel.functions.json_text import (
    split_json_array,
    infer_field_types,
    parse_json_object,
)
from hirefunnel.functions.timeuuid import is_time_uuid
from hirefunnel.operators.events import filter_job_events
from hirefunnel.operators.grouping import first_per_key, last_per_key
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.messages import (
    mistyped_field_names,
    parse_valid_events,
    decode_message_value,
    parse_messages,
    with_event_fields,
)
from hirefunnel.operators.ordered import (
    running_max,
    collapse_runs,
    with_preceding_aggregates,
)
from hirefunnel.operators.slots import with_previous_value
from hirefunnel.schemas import (
    EVENT_SCHEMA,
    EVENT_VALUE_COLUMNS,
    FUNNEL_EVENT_TYPES,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
)
from hirefunnel.session import materialize

_OFFSETS_PER_BUCKET = 1 << 16

MALFORMED_MESSAGE_SCHEMA = {
    **MESSAGE_SCHEMA,
    "reason": "string",
    "bad_fields": "string",
    "value_bytes": "bigint",
}
EVENT_VERSION_SCHEMA = {
    "create_time": "string",
    "version_no": "int",
    **EVENT_SCHEMA,
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "deliveries": "bigint",
}


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return messages that ingestion rejects or accepts with a mistyped field, with the reason and raw bytes."""
    mistyped_fields = when(isnull("rejection"), array_join(mistyped_field_names(), ","))
    return (
        parse_messages(messages)
        .withColumn("bad_fields", mistyped_fields)
        .filter("NOT bad_fields <=> ''")
        .selectExpr(
            *MESSAGE_SCHEMA,
            "coalesce(rejection, 'bad_field') AS reason",
            "bad_fields",
            "bigint(coalesce(octet_length(value), 0)) AS value_bytes",
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report how often and when each top-level field and JSON type occurs, including fields not in the schema."""
    json_messages = messages.filter(
        parse_json_object(decode_message_value(), {"create_time": "string"}).isNotNull()
    )
    return (
        json_messages.select(
            "arrived_at", inline(infer_field_types(decode_message_value()))
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_SCHEMA))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the arrival times of the adjacent messages."""
    offset_bucket = expr(f"msg_offset DIV {_OFFSETS_PER_BUCKET}")
    position = struct("msg_offset", "arrived_at")
    positions = messages.select(*POSITION_SCHEMA)
    follows_gap = expr("msg_offset > previous.msg_offset + 1")
    after_gaps = with_previous_value(
        positions,
        ["partition_id"],
        offset_bucket,
        ["msg_offset"],
        position,
        follows_gap,
    )
    return after_gaps.selectExpr(
        "partition_id",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing_messages",
        "previous.arrived_at AS arrived_before",
        "arrived_at AS arrived_after",
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Return each event key's versions with their validity intervals. Redeliveries do not create a new version."""
    events = materialize(parse_valid_events(messages))
    versions = collapse_runs(
        events,
        ["create_time"],
        list(POSITION_SCHEMA),
        EVENT_VALUE_COLUMNS,
        weight=lit(1),
    )
    return versions.selectExpr(
        "create_time",
        "int(run_no) AS version_no",
        "current.*",
        "valid_from",
        "valid_to",
        "weight AS deliveries",
    )


def reconcile_event_store(messages: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the keys whose latest valid message is missing from the event store or differs from the stored row."""
    latest_events = last_per_key(
        parse_valid_events(messages), ["create_time"], POSITION_SCHEMA
    )
    field_diff_sql = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(EVENT_VALUE_COLUMNS)
    )
    return (
        latest_events.join(
            stored_events.select(
                "create_time", struct(*EVENT_VALUE_COLUMNS).alias("stored")
            ),
            "create_time",
            "left",
        )
        .selectExpr(
            "create_time",
            "IF(stored IS NULL, 'missing', 'different') AS status",
            f"IF(stored IS NULL, NULL, concat_ws(',', {field_diff_sql})) AS differing_fields",
            "partition_id",
            "msg_offset",
        )
        .filter("NOT differing_fields <=> ''")
    )


def find_events_missed_by_polling(
    messages: DataFrame, poll_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return late funnel events that timestamp-based polling never loads because they arrived behind the watermark."""
    delivered = parse_valid_events(messages).select(
        "create_time", "ts", "job_id", "custom_track", "bid", *POSITION_SCHEMA
    )
    events = materialize(
        first_per_key(delivered, ["create_time"], POSITION_SCHEMA)
        .filter("ts IS NOT NULL")
        .drop("partition_id", "msg_offset")
        .withColumn("poll", time_bucket("arrived_at", poll_seconds))
    )
    polls = events.groupBy("poll").agg(floor_time(F.max("ts")).alias("newest"))
    watermarks = with_preceding_aggregates(
        polls, [], ["poll"], mark=running_max(col("newest"))
    ).drop("newest")
    return (
        lookup_join(
            filter_job_events(events, *FUNNEL_EVENT_TYPES), watermarks, ["poll"]
        )
        .filter("ts < mark")
        .drop("poll")
    )


def find_unpublished_events(responses: DataFrame) -> DataFrame:
    """Return the latest version of each valid event that appeared in the feed but never as a response's first item."""
    items = responses.select(
        "*", posexplode(split_json_array(col("body"))).alias("place", "item")
    )
    feed_events = (
        with_event_fields(items, col("item"))
        .filter(is_time_uuid("create_time"))
        .select(
            lower("create_time").alias("create_time"),
            "response_id",
            "fetched_at",
            "place",
            *EVENT_VALUE_COLUMNS,
        )
    )
    return (
        first_per_key(feed_events, ["create_time", "response_id"], ["place"])
        .groupBy("create_time")
        .agg(
            F.max(
                struct(
                    "fetched_at",
                    "response_id",
                    struct(*EVENT_VALUE_COLUMNS).alias("event"),
                )
            ).alias("newest"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.min("place").alias("best_place"),
        )
        .filter("best_place > 0")
        .select("create_time", "newest.event.*", "responses", "first_fetched_at")
    )
