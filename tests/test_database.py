"""Tests for the relational warehouse: column types and in-place updates."""

from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError

from hirefunnel.operators.funnel import build_hourly_facts, compute_partial_aggs
from hirefunnel.schemas import EVENT_SCHEMA
from hirefunnel.sources.database import (
    DatabaseFactTable,
    DatabaseTable,
    open_embedded_database,
)
from hirefunnel.sources.stored import MicroBatch
from tests.support import at, make_event, make_df, job_frame, collect_sorted_tuples


@pytest.fixture
def database(spark, tmp_path):
    return open_embedded_database(spark, tmp_path / "database")


def test_timestamps_use_native_type_and_round_trip_across_dst_transitions(
    spark, database
):
    timestamps = [
        None,
        "2025-03-09 02:30:00.000001",
        "2025-11-02 01:30",
        "2025-11-02 05:30",
        "2025-11-02 06:30:00.25",
    ]
    events = make_df(
        spark, [make_event(index, ts) for index, ts in enumerate(timestamps)]
    )
    table = DatabaseTable(
        spark, database, "events", EVENT_SCHEMA, indexes=[("job_id",)]
    )
    table.append(events)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(events)
    assert dict(spark.read.jdbc(database.url, "events").dtypes)["ts"] == "timestamp"
    assert table.count('HOUR("ts") = 2') == 1


def test_fact_reads_are_partitioned_on_indexed_column(spark, database):
    fact_table = DatabaseFactTable(spark, database, "facts")
    events = make_df(
        spark, [make_event(job_id, job_id=job_id) for job_id in range(100)]
    )
    fact_table.load(
        build_hourly_facts(events, job_frame(spark), at("2025-03-02")), None
    )
    assert (
        fact_table.read().selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        indexes = connection.getMetaData().getIndexInfo(
            None, None, "FACTS", False, True
        )
        assert indexes.next() and indexes.getString("COLUMN_NAME") == "job_id"


def test_micro_batch_write_is_atomic_and_idempotent(spark, database, monkeypatch):
    def add_batch(batch_id, bid):
        fact_table.add(
            compute_partial_aggs(make_df(spark, [make_event(1, bid=bid)])),
            job_frame(spark),
            "test",
            MicroBatch("stream", batch_id),
        )

    def execute_then_fail(table, *statements):
        original_execute(
            table,
            *statements,
            *(
                ["no statement"]
                if statements and statements[0].startswith("DELETE")
                else []
            )
        )

    fact_table = DatabaseFactTable(spark, database, "facts")
    original_execute = DatabaseTable._execute
    add_batch(0, bid=1)
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(DatabaseTable, "_execute", execute_then_fail)
        add_batch(1, bid=2)
    assert collect_sorted_tuples(fact_table.read(), "clicks", "bid_set") == [(1, 1.0)]
    for _ in range(2):
        add_batch(1, bid=2)
    assert collect_sorted_tuples(fact_table.read(), "clicks", "bid_set") == [(2, 1.5)]
