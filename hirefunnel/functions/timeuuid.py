"""Version-1 UUIDs (RFC 9562), used as time-based event keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    format_string,
    lit,
    regexp_like,
    shiftrightunsigned,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

# UUID timestamps count 100-nanosecond ticks since 1582-10-15. This is the tick count at the Unix epoch.
TICKS_AT_EPOCH = 122_192_928_000_000_000
TICKS_PER_MICROSECOND = 10

# Bits available in the clock sequence and node fields to distinguish UUIDs with the same timestamp.
SERIAL_BITS = 62

_TIME_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def is_time_uuid(key: Column | str) -> Column:
    """Check whether the entire string is a version-1 UUID, ignoring case."""
    return regexp_like(key, lit(_TIME_UUID_PATTERN))


def uuid_time(key: Column | str) -> Column:
    """Extract the timestamp from `key`, truncated to microseconds, or return null if it is not a version-1 UUID."""
    hex_ticks = concat(
        substring(key, 16, 3), substring(key, 10, 4), substring(key, 1, 8)
    )
    micros = call_function(
        "div", conv(hex_ticks, 16, 10).cast("bigint"), lit(TICKS_PER_MICROSECOND)
    )
    return when(
        is_time_uuid(key),
        timestamp_micros(micros - TICKS_AT_EPOCH // TICKS_PER_MICROSECOND),
    )


def time_uuid(ts: Column | str, serial: Column) -> Column:
    """Build a lowercase UUID for `ts`. UUIDs with the same timestamp differ if the low 62 bits of `serial` differ."""
    ticks = unix_micros(ts) * TICKS_PER_MICROSECOND + TICKS_AT_EPOCH
    return format_string(
        "%08x-%04x-1%03x-%04x-%012x",
        _extract_bits(ticks, 0, 32),
        _extract_bits(ticks, 32, 16),
        _extract_bits(ticks, 48, 12),
        _extract_bits(serial, 48, SERIAL_BITS - 48).bitwiseOR(0x8000),
        _extract_bits(serial, 0, 48),
    )


def _extract_bits(value: Column, offset: int, width: int) -> Column:
    return shiftrightunsigned(value.cast("bigint"), offset).bitwiseAND((1 << width) - 1)
