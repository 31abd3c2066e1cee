"""UTC date and time arithmetic.

Spark's `to_date` and `hour` depend on the session time zone. These functions use epoch offsets instead, so an event
is assigned to the same hour wherever a job runs.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Initial watermark for a warehouse that has never been loaded. Earlier event times come from unset clocks.
EARLIEST_TIME = datetime(1998, 1, 1, 23, 59, 59, tzinfo=UTC)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `ts`."""
    return floor(unix_seconds(ts) / seconds)


def floor_time(ts: Column | str, seconds: int = 1) -> Column:
    """Round `ts` down to a multiple of `seconds`."""
    return timestamp_seconds(time_bucket(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(time_bucket(ts, SECONDS_PER_HOUR), lit(24)).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing `date`."""
    return trunc(date, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_periods_between(
    start: Column | str, end: Column | str, seconds: int = 1
) -> Column:
    """Return the number of periods of length `seconds` from `start` to `end`, rounded down."""
    micros = micros_between(start, end)
    period = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period), period)


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format `ts` as 'YYYY-MM-DD HH:MM:SS' in UTC, with fractional seconds if they are non-zero."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(ts)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a timestamp string that has no time zone as UTC."""
    return concat(text, lit("Z")).cast("timestamp")


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column in UTC, regardless of host time zone, or None if it has no values."""
    return from_micros(df.agg(unix_micros(F.max(column))).first()[0])
