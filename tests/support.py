"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from hirefunnel.definitions import load_sql_definition
from hirefunnel.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, to_ddl
from hirefunnel.sources.datasets import DATASET_SCHEMAS
from hirefunnel.sources.folders import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_time_uuid(timestamp, serial):
    """Return a version 1 UUID that encodes the given timestamp."""
    ticks = (timestamp - at("1582-10-15")) // timedelta(microseconds=1) * 10
    return str(
        uuid.UUID(
            fields=(
                ticks & 0xFFFFFFFF,
                ticks >> 32 & 0xFFFF,
                ticks >> 48,
                0x80,
                0,
                serial,
            ),
            version=1,
        )
    )


def make_event(serial, ts="2025-03-01 10:00:00", kind="click", **values):
    return {
        "create_time": make_time_uuid(at("2025-03-01 10:00:00"), serial),
        "ts": at(ts) if isinstance(ts, str) else ts,
        "job_id": 1,
        "custom_track": kind,
        "bid": 1,
        "campaign_id": 1,
        "group_id": 10,
        "publisher_id": 1,
        **values,
    }


def make_message(offset, value, arrived_at="2025-03-01 10:00:00", partition=0):
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.isoformat)
    value = value.encode() if isinstance(value, str) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": at(arrived_at),
        "value": value,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, rows, schema=EVENT_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_messages_df(spark, values):
    return make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )


def job_frame(spark, *owners):
    """Build a job dimension DataFrame from (job_id, company_id) pairs."""
    schema = dict.fromkeys(
        ("job_id", "company_id", "group_id", "campaign_id"), "bigint"
    )
    return make_df(
        spark, [dict(zip(schema, (*owner, 900, 800))) for owner in owners], schema
    )


def write_tables(data_dir, **tables):
    """Write every dataset to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def collect_dicts(data):
    """Collect a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        f.with_type(_ARROW_TYPES["timestamp"]) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_sorted_tuples(rows, *columns):
    """Collect rows as sorted tuples, with nulls first."""

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    rows = rows if isinstance(rows, list) else collect_dicts(rows)
    return sorted(
        (tuple(row[name] for name in columns or row) for row in rows), key=sort_key
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows match on the columns of `expected`, including duplicates and ignoring order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_rows = collect_sorted_tuples(actual, *expected.column_names)
    expected_rows = collect_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row} in {expected.column_names}"


def assert_matches_sql_definition(actual, name, data_dir):
    expected = run_sql(data_dir, load_sql_definition(name))
    assert expected.num_rows, f"the tables in {data_dir} do not exercise {name}"
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual.select(expected.column_names)) == _get_column_types(
        expected
    )
    assert_same_rows(actual, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` each time a job reads one."""

    def increment():
        accumulator.add(1)
        return True

    return df.filter(udf(increment, "boolean").asNondeterministic()())


class Stopped(Exception):
    """Raised to simulate a killed run."""


def inject_commit_failures(monkeypatch, before=(), after=()):
    """Raise `Stopped` just before or after the given commit attempts, numbered from 1 across all tables."""
    original_publish = Folder.publish_text
    attempts = []

    def publish_or_fail(folder, name, text):
        attempts.append(name)
        if len(attempts) in before:
            raise Stopped
        original_publish(folder, name, text)
        if len(attempts) in after:
            raise Stopped

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)


class Inbox:
    """A file-based streaming source that tests feed one micro-batch at a time."""

    def __init__(self, spark, base_dir, schema):
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = spark.readStream.schema(to_ddl(schema)).parquet(str(self.folder))
        self.stops = 0

    def put(self, rows):
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / "_incoming")
        (self.folder / "_incoming").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def deliver(self, rows, start_query):
        """Process `rows` as one micro-batch, restarting the query after each injected failure."""
        self.put(rows)
        while True:
            try:
                return start_query(self.stream).awaitTermination()
            except StreamingQueryException as error:
                if "tests.support.Stopped" not in str(error):
                    raise
                self.stops += 1


def _get_column_types(table):
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _is_close(value, other):
    both_floats = isinstance(value, float) and isinstance(other, float)
    return (
        math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else value == other
    )
