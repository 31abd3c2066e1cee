"""Serialize events as UTF-8 JSON messages, parse them with the fixed schema, and report validation errors.

A message is valid if it is a single JSON object whose `create_time` is a version-1 UUID. Its other fields parse as
null if they are missing or have the wrong type, and unknown fields are ignored. All functions also support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from hirefunnel.functions.binding import let
from hirefunnel.functions.clock import format_utc_timestamp
from hirefunnel.functions.json_text import parse_json_object
from hirefunnel.functions.timeuuid import is_time_uuid, time_uuid
from hirefunnel.schemas import (
    EVENT_SCHEMA,
    EVENT_ATTRIBUTE_COLUMNS,
    EVENT_VALUE_COLUMNS,
    POSITION_SCHEMA,
    to_ddl,
)

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def event_to_json() -> Column:
    """Serialize the eight event columns as a single-line JSON object that round-trips through `with_event_fields`."""
    fields = [
        (
            concat(format_utc_timestamp(name), lit("Z")).alias(name)
            if name == "ts"
            else name
        )
        for name in EVENT_SCHEMA
    ]
    return to_json(struct(*fields), {"writeNonAsciiCharacterAsCodePoint": "true"})


def decode_message_value() -> Column:
    """Decode the bytes in `value` to a string, or null if they are not valid UTF-8."""
    return expr("try_validate_utf8(CAST(value AS string))")


def with_event_fields(df: DataFrame, json_text: Column) -> DataFrame:
    """Add the eight event columns parsed from `json_text`, and `is_object`. The key is not validated or normalized."""
    fields = {name: col(f"_parsed.{name}") for name in EVENT_SCHEMA}
    fields |= {"ts": _parse_event_time(fields["ts"]), "is_object": isnotnull("_parsed")}
    # Catalyst inlines a projected expression into every filter that uses it. Inside a generator it runs once per row.
    parsed = df.withColumn(
        "_parsed",
        explode(array(parse_json_object(json_text, {**EVENT_SCHEMA, "ts": "string"}))),
    )
    return parsed.select(
        *df.columns,
        inline(array(struct(*(fields[name].alias(name) for name in fields)))),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the event columns, with the key lowercased, and a `rejection` reason that is null for valid messages."""
    rejection = (
        when(is_time_uuid("create_time"), lit(None))
        .when(expr("coalesce(octet_length(value), 0) = 0"), "empty")
        .when(~col("is_object"), "not_object")
        .when(_parse_raw_fields()["create_time"].isNull(), "no_key")
        .otherwise("bad_key")
    )
    parsed = with_event_fields(messages, decode_message_value())
    return parsed.withColumns(
        {"rejection": rejection, "create_time": lower("create_time")}
    ).drop("is_object")


def select_valid_events(parsed: DataFrame) -> DataFrame:
    """Select the valid events from parsed messages, each with its position in the topic."""
    return parsed.filter("rejection IS NULL").select(*EVENT_SCHEMA, *POSITION_SCHEMA)


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid events, each with its position in the topic."""
    return select_valid_events(parse_messages(messages))


def mistyped_field_names() -> Column:
    """Return the sorted names of a parsed message's fields that had a raw value but parsed as null."""

    def find_mistyped(raw_fields: Column) -> Column:
        names = [
            when(isnull(name) & raw_fields[name].isNotNull(), name)
            for name in sorted(EVENT_VALUE_COLUMNS)
        ]
        return array_compact(array(*names))

    any_null = expr(" OR ".join(f"{name} IS NULL" for name in EVENT_VALUE_COLUMNS))
    return when(any_null, let(_parse_raw_fields(), find_mistyped)).otherwise(array())


def complete_partial_events(messages: DataFrame) -> DataFrame:
    """Build events from messages that are JSON objects without a key.

    Missing numeric fields default to 0 and a missing event type to the empty string. `ts` is set to the arrival time.
    The generated key encodes that time and the message's position, so it is unique and deterministic across runs.
    """
    keyless = parse_messages(messages).filter("rejection = 'no_key'")
    defaults = {
        name: when(array_contains("_names", name), col(name)).otherwise(
            "" if name == "custom_track" else 0
        )
        for name in EVENT_ATTRIBUTE_COLUMNS
    }
    # Pack the partition and offset into the key's 14 + 48 free bits. Any overflow bits are hashed in.
    position_bits = expr(
        "(shiftleft(partition_id, 48) | (msg_offset & (shiftleft(1L, 48) - 1)))"
        " ^ xxhash64(shiftright(partition_id, 14), shiftright(msg_offset, 48))"
    )
    return (
        keyless.withColumn("_names", json_object_keys(decode_message_value()))
        .withColumns(
            {
                **defaults,
                "ts": col("arrived_at"),
                "create_time": time_uuid("arrived_at", position_bits),
            }
        )
        .select(*EVENT_SCHEMA, *POSITION_SCHEMA)
    )


def _parse_event_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS', with optional `T`, fractional seconds and zone offset. The zone defaults to UTC."""
    zoned = when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return zoned.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    ).try_cast("timestamp")


def _parse_raw_fields() -> Column:
    """Parse a message's event fields as strings, whatever their JSON type. Only missing or null fields give null."""
    return from_json(
        decode_message_value(), to_ddl(dict.fromkeys(EVENT_SCHEMA, "string"))
    )
