"""Tests that a batch or poll reads only the data it affects, regardless of table size."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hirefunnel.operators.funnel import aggregate_funnel_by_grain
from hirefunnel.quality.billing import find_double_fired_events
from hirefunnel.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from hirefunnel.sources import stored
from hirefunnel.sources.datasets import read_dataset, read_jobs
from hirefunnel.sources.footprint import (
    DATE_HOUR_SCHEMA,
    compute_scan_bounds,
    with_hour,
)
from hirefunnel.sources.replay import MAX_BATCH_BYTES_KEY, stream_dataset
from hirefunnel.sources.stored import ReplacingTable, StoredTable
from hirefunnel.streaming import alerts, counters, sessions, topic_watch
from hirefunnel.streaming.runner import start_stream
from tests.support import (
    Inbox,
    at,
    make_event,
    make_time_uuid,
    make_message,
    get_physical_plan,
    collect_sorted_tuples,
)

START_TIME = at("2025-03-01 10:00")
COUNTS_SCHEMA = {**DATE_HOUR_SCHEMA, "job_id": "bigint"}


def make_event_on_day(day, serial=0, event_type="click"):
    event_time = START_TIME + timedelta(days=day - 1)
    return make_event(
        serial,
        event_time,
        event_type,
        create_time=make_time_uuid(event_time, serial),
        bid=60,
    )


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scan. The plan must have one scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def make_monitor_runner(table_factory, start_monitor):
    return lambda spark, stream_df, base_dir: start_monitor(
        stream_df, table_factory(spark, base_dir / "table"), base_dir
    )


@pytest.mark.parametrize(
    ("start", "schema", "days_read"),
    [
        (
            make_monitor_runner(sessions.SessionTable, sessions.track_sessions),
            EVENT_SCHEMA,
            set(),
        ),
        (
            make_monitor_runner(alerts.budget_alert_table, alerts.watch_budgets),
            EVENT_SCHEMA,
            {"03", "30"},
        ),
        (
            make_monitor_runner(
                alerts.unbacked_conversion_table, alerts.watch_conversions
            ),
            EVENT_SCHEMA,
            {"03", "30"},
        ),
        (
            make_monitor_runner(
                counters.leaderboard_table, counters.rank_trending_jobs
            ),
            EVENT_SCHEMA,
            {"03", "30"},
        ),
        (
            make_monitor_runner(
                topic_watch.hourly_funnel_table, topic_watch.count_hourly_funnel
            ),
            MESSAGE_SCHEMA,
            {"03", "30"},
        ),
    ],
)
def test_new_and_late_events_scan_at_most_two_of_thirty_daily_partitions(
    spark, tmp_path, monkeypatch, start, schema, days_read
):
    def process_batch(events):
        rows = (
            events
            if schema is EVENT_SCHEMA
            else [make_message(0, row, f"{row['ts']:%F %T}") for row in events]
        )
        inbox.deliver(rows, lambda stream_df: start(spark, stream_df, tmp_path))

    inbox = Inbox(spark, tmp_path, schema)
    scanned_paths = []
    original_scan = StoredTable._scan
    unmatched_conversions = [
        make_event_on_day(day, 1, "conversion") | {"job_id": 2} for day in range(1, 31)
    ]
    process_batch(
        [*(make_event_on_day(day) for day in range(1, 31)), *unmatched_conversions]
    )
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    process_batch([make_event_on_day(30, 2), make_event_on_day(3, 2)])
    assert {
        re.search(r"2025-03-(\d\d)", path)[1] for path in scanned_paths
    } == days_read


def test_scan_within_partition_reads_only_pages_for_affected_hours_and_keys(
    spark, tmp_path
):
    def make_hourly_df(ids_df):
        timestamps_df = ids_df.selectExpr(
            "id DIV 24 AS job_id", "timestamp_seconds(id % 24 * 3600) AS ts"
        )
        return with_hour(timestamps_df, "ts")

    table = StoredTable(
        spark, tmp_path, COUNTS_SCHEMA, "dates", sort_by=("hour", "job_id")
    )
    table.append(make_hourly_df(spark.range(2_400_000, numPartitions=1)))
    pruned_df = table.read(
        compute_scan_bounds(
            make_hourly_df(spark.createDataFrame([(1000,), (2_000_003,)], "id bigint")),
            "job_id",
        )
    )
    assert collect_sorted_tuples(pruned_df, "hour", "job_id") == [
        (11, 83_333),
        (16, 41),
    ]
    assert count_scanned_rows(pruned_df) <= 80_000


def test_sparse_batch_yields_compact_predicate_covering_all_rows(spark):
    batch_df = spark.range(200).selectExpr(
        "IF(id = 0, NULL, id * id - 50) AS hour", "id % 7 AS job_id"
    )
    scan_bounds = compute_scan_bounds(batch_df, "job_id")
    assert len(scan_bounds.stretches) == 17 and {None, "1969-12-29"} <= set(
        scan_bounds.days
    )
    assert batch_df.filter(scan_bounds.condition("job_id")).count() == 200


def test_compacting_small_writes_does_not_rewrite_large_files(
    spark, tmp_path, monkeypatch
):
    def make_jobs_df(start, stop):
        return with_hour(
            spark.range(start, stop).selectExpr("xxhash64(id) AS job_id"),
            lit(START_TIME),
        )

    monkeypatch.setattr(stored, "MAX_WRITES", 3)
    table = ReplacingTable(
        spark, tmp_path, COUNTS_SCHEMA, list(COUNTS_SCHEMA), by="dates"
    )
    table.put(make_jobs_df(0, 50_000))
    large_files = set(table.read().inputFiles())
    for i in range(3):
        table.put(make_jobs_df(0, 0), withdrawn=make_jobs_df(i, i + 1))
    assert len(set(table.read().inputFiles()) - large_files) == 1 and large_files < set(
        table.read().inputFiles()
    )
    assert table.read().count() == 49_997


def test_larger_input_increases_batch_count_not_batch_size(
    spark, awkward_dir, tmp_path
):
    def collect_batch_sizes(num_files):
        data_dir, sizes = tmp_path / str(num_files), []
        (data_dir / "tracking_live.parquet").mkdir(parents=True)
        for i in range(num_files):
            pq.write_table(
                events_table, data_dir / "tracking_live.parquet" / f"{i}.parquet"
            )
        spark.conf.set(
            MAX_BATCH_BYTES_KEY,
            2 * (data_dir / "tracking_live.parquet" / "0.parquet").stat().st_size,
        )
        stream_df = stream_dataset(
            spark, data_dir, "tracking_live", f"{data_dir}/input"
        )
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        start_stream(
            stream_df, lambda batch_df, batch: sizes.append(batch_df.count()), data_dir
        ).awaitTermination()
        return sizes

    events_table = pq.read_table(f"{awkward_dir}/tracking_live.parquet")
    assert (collect_batch_sizes(4), collect_batch_sizes(40)) == (
        [1400] * 2,
        [1400] * 20,
    )


def test_raw_events_are_scanned_and_shuffled_once(spark, typical_dir, static_shuffles):
    events_df = read_dataset(spark, typical_dir, "tracking")
    assert (
        get_physical_plan(
            aggregate_funnel_by_grain(events_df, read_jobs(spark, typical_dir))
        ).count("FileScan")
        == 2
    )
    assert [
        get_physical_plan(find_double_fired_events(events_df)).count(node)
        for node in ("FileScan", "Exchange")
    ] == [1, 1]
