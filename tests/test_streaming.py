"""Test that streaming jobs produce the same output regardless of micro-batch boundaries and failure points."""

import time
from functools import partial

import pytest

from hirefunnel.operators.messages import parse_valid_events
from hirefunnel.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from hirefunnel.sources.datasets import DATASET_SCHEMAS, read_dataset
from hirefunnel.streaming import alerts, sessions, topic_watch
from tests.support import (
    Inbox,
    assert_matches_sql_definition,
    at,
    make_event,
    job_frame,
    collect_dicts,
    inject_commit_failures,
    collect_sorted_tuples,
)


def empty_jobs_loader(spark):
    return partial(job_frame, spark)


@pytest.fixture
def play_with_stops(spark, awkward_dir, tmp_path, monkeypatch):
    """Replay a dataset in two batches, failing the second before its first commit attempt and after each later one."""

    def replay(dataset, start_job):
        inbox = Inbox(spark, tmp_path, DATASET_SCHEMAS[dataset])
        rows = sorted(
            collect_dicts(read_dataset(spark, awkward_dir, dataset)),
            key=lambda row: row.get("arrived_at", 0),
        )
        inbox.deliver(rows[:400], start_job)
        inject_commit_failures(monkeypatch, before=[1], after=range(2, 10))
        inbox.deliver(rows[400:], start_job)
        assert inbox.stops >= 2

    return replay


@pytest.mark.parametrize(
    ("name", "open_table", "job"),
    [
        (
            "stream_feed_health",
            topic_watch.feed_health_table,
            topic_watch.watch_feed_health,
        ),
        (
            "stream_hourly_funnel",
            topic_watch.hourly_funnel_table,
            topic_watch.count_hourly_funnel,
        ),
    ],
)
def test_no_data_loss_when_topic_partitions_arrive_sequentially(
    spark, typical_dir, tmp_path, name, open_table, job
):
    inbox = Inbox(spark, tmp_path, MESSAGE_SCHEMA)
    messages = collect_dicts(read_dataset(spark, typical_dir, "topic_messages"))
    for partition in sorted({row["partition_id"] for row in messages}):
        rows = [row for row in messages if row["partition_id"] == partition]
        inbox.deliver(
            rows,
            lambda stream: job(stream, open_table(spark, tmp_path / "table"), tmp_path),
        )
    assert_matches_sql_definition(
        open_table(spark, tmp_path / "table").read(), name, typical_dir
    )


def test_hourly_funnel_resumes_and_quarantines_bad_timestamps_exactly_once(
    spark, awkward_dir, tmp_path, play_with_stops
):
    table = topic_watch.hourly_funnel_table(spark, tmp_path / "table")
    play_with_stops(
        "topic_messages",
        lambda stream: topic_watch.count_hourly_funnel(stream, table, tmp_path),
    )
    assert_matches_sql_definition(table.read(), "stream_hourly_funnel", awkward_dir)
    valid_events = collect_dicts(
        parse_valid_events(read_dataset(spark, awkward_dir, "topic_messages"))
    )
    expected_quarantined = [
        row
        for row in valid_events
        if not row["ts"] or abs(row["ts"] - row["arrived_at"]).total_seconds() > 3600
    ]
    assert collect_sorted_tuples(
        topic_watch.timestamp_quarantine_table(spark, tmp_path).read()
    ) == collect_sorted_tuples(expected_quarantined)


def test_late_event_merges_sessions_spanning_multiple_days(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, EVENT_SCHEMA)
    table = sessions.SessionTable(spark, tmp_path / "table")
    two_day_session = [
        make_event(n, f"2025-03-0{2 + n // 48} {n % 48 // 2:02}:{n % 2 * 30:02}")
        for n in range(97)
    ]
    for rows in (
        [make_event(100, "2025-03-01 23:00"), *two_day_session],
        [make_event(101, "2025-03-01 23:30")],
    ):
        inbox.deliver(
            rows, lambda stream: sessions.track_sessions(stream, table, tmp_path)
        )
    merged_session = (at("2025-03-01 23:00"), at("2025-03-04"), 99)
    assert collect_sorted_tuples(
        table.read(), "first_event", "last_event", "events"
    ) == [merged_session]


def test_late_refund_retracts_budget_alert(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, EVENT_SCHEMA)
    table = alerts.budget_alert_table(spark, tmp_path / "table")
    for row, expected_count in [
        (make_event(1, "2025-03-01 10:00", bid=50), 1),
        (make_event(2, "2025-03-01 09:00", bid=-1), 0),
    ]:
        inbox.deliver(
            [row],
            lambda stream: alerts.watch_budgets(
                stream, table, tmp_path, thresholds=[50]
            ),
        )
        assert table.read().count() == expected_count


def test_conversion_is_attributed_to_late_click_from_previous_day(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, EVENT_SCHEMA)
    table = alerts.unbacked_conversion_table(spark, tmp_path / "table")
    for row, expected_count in [
        (make_event(1, "2025-03-02 00:10", "conversion"), 1),
        (make_event(2, "2025-03-01 23:40"), 0),
    ]:
        inbox.deliver(
            [row], lambda stream: alerts.watch_conversions(stream, table, tmp_path)
        )
        assert table.read().count() == expected_count
