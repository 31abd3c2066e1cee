"""Test settlement, ID recovery, offboarding, the change feed and the star schema, including failures and reruns."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from hirefunnel.functions.clock import utc_date
from hirefunnel.plans import change_feed, offboarding
from hirefunnel.plans.change_feed import ChangeFeed
from hirefunnel.plans.recovery import recover_ids, list_id_recoveries
from hirefunnel.plans.settlement import Settlement
from hirefunnel.plans.star_schema import StarSchema
from hirefunnel.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from hirefunnel.sources.datasets import read_dataset, read_jobs
from tests.support import (
    Stopped,
    assert_matches_sql_definition,
    at,
    make_event,
    make_df,
    job_frame,
    make_message,
    collect_dicts,
    inject_commit_failures,
    collect_sorted_tuples,
)

START_TIME = at("2025-03-01")


def test_settlement_credits_each_click_once_with_first_matching_reason(spark, tmp_path):
    seconds_and_bids = [
        (0, 2),
        (1, 2),
        (1.5, -2),
        (2, -2),
        *((10 + 2 * n, 2) for n in range(5)),
        (30, 90),
        (30.5, 90),
    ]
    clicks = [
        make_event(n, START_TIME + timedelta(seconds=second), bid=bid)
        for n, (second, bid) in enumerate(seconds_and_bids)
    ]
    clicks += [
        make_event(20, "2025-03-02", bid=40),
        make_event(21, "2025-03-03", bid=39),
    ]
    settlement = Settlement(spark, tmp_path)
    for _ in range(2):
        settlement.settle(make_df(spark, clicks * 2), job_frame(spark, (1, 8), (1, 7)))
    expected_credits = [
        ("burst", 90),
        ("double", 2),
        ("double", 90),
        ("overpriced", 40),
    ]
    assert (
        collect_sorted_tuples(settlement.credits.read(), "reason", "bid")
        == expected_credits
    )
    assert collect_sorted_tuples(settlement.invoices.read()) == [
        (7, date(2025, 3, 1), 1, 13, 269, 92, 90, 40, 47)
    ]


def test_id_recovery_forward_fills_only_original_ids_and_preserves_other_events(spark):
    def make_event_with_ids(serial, ts, campaign_id, group_id, job_id=1):
        return make_event(
            serial,
            ts,
            bid=serial,
            campaign_id=campaign_id,
            group_id=group_id,
            job_id=job_id,
        )

    complete = [
        make_event_with_ids(1, "2025-03-02", 6, 60),
        make_event_with_ids(2, "2025-03-02", 5, 50),
        make_event_with_ids(3, "2025-03-02", 0, None, job_id=0),
    ]
    incomplete = [
        make_event_with_ids(4, "2025-03-01", 0, 0),
        make_event_with_ids(5, "2025-03-02", None, 0),
        make_event_with_ids(6, "2025-03-03", 6, None),
    ]
    incomplete += [
        make_event_with_ids(7, None, 0, 77),
        make_event_with_ids(8, "2025-03-04", 800, 0),
        make_event_with_ids(9, "2025-03-04", 0, 0, job_id=2),
    ]
    recovered_df = recover_ids(
        make_df(spark, complete + incomplete), job_frame(spark, (1, 7))
    )
    assert collect_sorted_tuples(
        list_id_recoveries(recovered_df).drop(
            "create_time", "ts", "job_id", "custom_track"
        )
    ) == [
        (4, 800, "dimension", 900, "dimension"),
        (5, 5, "event", 50, "event"),
        (6, 6, "own", 60, "event"),
        (7, 800, "dimension", 77, "own"),
        (8, 800, "own", 900, "dimension"),
        (9, None, "none", None, "none"),
    ]
    assert collect_sorted_tuples(
        recovered_df.filter("bid IN (1, 2, 3, 9)"), *EVENT_SCHEMA
    ) == collect_sorted_tuples([*complete, incomplete[-1]])


def test_change_feed_emits_net_changes_per_minute_and_deletes_empty_grains(
    spark, tmp_path
):
    versions = [
        ("00:10", make_event(1, bid=9)),
        ("00:50", make_event(1, bid=2)),
        ("01:00", make_event(1, bid=2)),
    ]
    versions += [
        ("02:00", make_event(1, bid=3)),
        ("03:00", make_event(1, "2025-03-01 11:00")),
        ("04:00", make_event(2)),
    ]
    messages = make_df(
        spark,
        [
            make_message(n, row, f"2025-03-02 00:{time}")
            for n, (time, row) in enumerate(versions)
        ],
        MESSAGE_SCHEMA,
    )
    feed = ChangeFeed(spark, tmp_path)
    feed.publish(messages, at("2025-03-02 00:04:59"))
    changes = collect_sorted_tuples(
        feed.read(), "feed_minute", "hours", "operation", "spend_hour", "spend_change"
    )
    assert [(time.minute, *rest) for time, *rest in changes] == [
        (0, 10, "insert", 2, 2),
        (2, 10, "update", 3, 1),
        (3, 10, "delete", 0, -3),
        (3, 11, "insert", 1, 1),
    ]
    feed.events.upsert(make_df(spark, [make_event(5)]))
    with pytest.raises(RuntimeError, match="1 grains"):
        feed.verify()


def test_incremental_publish_with_failures_matches_single_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    messages = read_dataset(spark, awkward_dir, "topic_messages")
    arrival_times = sorted(row["arrived_at"] for row in collect_dicts(messages))
    ChangeFeed(spark, tmp_path).publish(messages, arrival_times[150])
    for cutoff_index, failure_points in [
        (300, {"before": [1]}),
        (300, {"after": [1]}),
        (450, {"after": [4]}),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            inject_commit_failures(patch, **failure_points)
            ChangeFeed(spark, tmp_path).publish(messages, arrival_times[cutoff_index])
    feed = ChangeFeed(spark, tmp_path)
    for _ in range(2):
        feed.publish(messages, arrival_times[-1] + timedelta(minutes=1))
    feed.verify()
    assert_matches_sql_definition(feed.read(), "fact_change_feed", awkward_dir)


def test_hot_key_is_deduplicated_per_minute_before_sorting(
    spark, tmp_path, monkeypatch
):
    hot_key_messages = [
        make_message(n, make_event(0, bid=n), f"2025-03-01 10:0{n // 200}")
        for n in range(600)
    ]
    messages = make_df(
        spark,
        [
            *hot_key_messages,
            *(
                make_message(n, make_event(n, job_id=2), partition=1)
                for n in range(1, 401)
            ),
        ],
        MESSAGE_SCHEMA,
    )
    feed = ChangeFeed(spark, tmp_path)
    captured_dfs = []
    original_versions = change_feed._versions
    monkeypatch.setattr(
        change_feed,
        "_versions",
        lambda new, stored: captured_dfs.append(new) or original_versions(new, stored),
    )
    feed.publish(messages, at("2025-03-02"))
    assert captured_dfs[0].count() == 3 + 400
    assert collect_sorted_tuples(feed.read(), "job_id", "spend_hour") == [
        (1, 199),
        (1, 399),
        (1, 599),
        (2, 400),
    ]


def test_subsequent_load_adds_dimension_members_and_preserves_surrogate_keys(
    spark, awkward_dir, tmp_path
):
    def collect_dimension_members():
        return [
            set(collect_sorted_tuples(dim.stored.read(), dim.key, *dim.identity))
            for dim in (star.job, star.channel, star.time)
        ]

    facts = read_dataset(spark, awkward_dir, "warehouse_facts")
    jobs = read_jobs(spark, awkward_dir)
    star = StarSchema(spark, tmp_path)
    star.load(facts.filter("job_id = 3 AND publisher_id > 0"), jobs.limit(0))
    assert collect_sorted_tuples(
        star.job.stored.read().select("inferred").distinct()
    ) == [(True,)]
    initial_members = collect_dimension_members()
    star.load(facts, jobs)
    assert all(
        before < after
        for before, after in zip(initial_members, collect_dimension_members())
    )
    loaded_facts = star.read().toArrow()
    assert_matches_sql_definition(loaded_facts, "star_schema_load", awkward_dir)
    star.load(facts, jobs)
    assert collect_sorted_tuples(star.read()) == collect_sorted_tuples(loaded_facts)

    star.time.stored.append(star.time.stored.read().limit(1))
    with pytest.raises(RuntimeError, match="exactly one member"):
        star.time.check(star.facts.read())
