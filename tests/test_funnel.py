"""Tests for funnel aggregation on inputs small enough to verify by hand."""

from hirefunnel.operators.funnel import (
    aggregate_funnel_by_grain,
    build_hourly_facts,
    aggregate_by_event_type,
)
from hirefunnel.schemas import FACT_SCHEMA, FACT_COUNTS
from hirefunnel.sources.datasets import read_dataset, read_jobs
from tests.support import (
    at,
    make_event,
    make_df,
    job_frame,
    get_physical_plan,
    collect_sorted_tuples,
)

LOAD_TIMESTAMP = at("2025-03-01 11:20")
MORNING_EVENTS = [
    make_event(1, "2025-03-01 10:00:00", "click", bid=2),
    make_event(2, "2025-03-01 10:30:00", "click", bid=None),
    make_event(3, "2025-03-01 10:40:00", "conversion", bid=7),
    make_event(4, "2025-03-01 10:59:59", "qualified", bid=7),
    make_event(5, "2025-03-01 11:00:00", "unqualified", job_id=2),
    make_event(6, "2025-03-01 11:05:00", "click", job_id=None),
    make_event(7, "2025-03-01 11:10:00", None),
    make_event(8, "2025-03-01 11:20:00", "alive"),
]


def test_event_types_merge_only_when_bid_and_spend_match(spark):
    facts = build_hourly_facts(
        make_df(spark, MORNING_EVENTS), job_frame(spark, (1, 100)), LOAD_TIMESTAMP
    )
    assert facts.dtypes == list(FACT_SCHEMA.items())
    assert collect_sorted_tuples(
        facts, "job_id", "hours", "bid_set", "spend_hour", *FACT_COUNTS, "company_id"
    ) == [
        (1, 10, 1.0, 2, 2, 0, 0, 0, 100),
        (1, 10, 7.0, 7, 0, 1, 1, 0, 100),
        (2, 11, 1.0, 1, 0, 0, 0, 1, None),
    ]


def test_facts_include_ids_from_events_and_load_metadata(spark):
    events = make_df(spark, [make_event(1, group_id=None, publisher_id=None)])
    facts = build_hourly_facts(
        events, job_frame(spark, (1, 100)), LOAD_TIMESTAMP, source="lake"
    )
    columns = (
        "campaign_id",
        "group_id",
        "publisher_id",
        "sources",
        "latest_modified_time",
    )
    assert collect_sorted_tuples(facts, *columns) == [(1, 0, 0, "lake", LOAD_TIMESTAMP)]


def test_event_types_with_equal_spend_but_different_mean_bids_do_not_merge(spark):
    events = make_df(
        spark,
        [
            make_event(1, bid=1),
            make_event(2, bid=1),
            make_event(3, kind="conversion", bid=2),
        ],
    )
    facts = build_hourly_facts(events, job_frame(spark), LOAD_TIMESTAMP)
    assert collect_sorted_tuples(
        facts, "bid_set", "spend_hour", "clicks", "conversion"
    ) == [(1.0, 2, 2, 0), (2.0, 2, 0, 1)]


def test_event_types_with_null_timestamps_do_not_merge(spark):
    facts = build_hourly_facts(
        make_df(spark, [make_event(1, None), make_event(2, None, "conversion")]),
        job_frame(spark),
        None,
    )
    assert collect_sorted_tuples(facts, "dates", "hours", "clicks", "conversion") == [
        (None, None, 0, 1),
        (None, None, 1, 0),
    ]


def test_duplicate_job_keys_fan_out_facts_but_not_funnel_by_grain(spark):
    events = make_df(spark, MORNING_EVENTS[:4])
    jobs = job_frame(spark, (1, 200), (1, 100), (1, None))
    assert build_hourly_facts(events, jobs, LOAD_TIMESTAMP).count() == 6
    by_grain = aggregate_funnel_by_grain(events, jobs)
    assert collect_sorted_tuples(
        by_grain, "bid_set", "spend_hour", *FACT_COUNTS, "company_id"
    ) == [(1.0, 2, 2, 1, 1, 0, 100)]


def test_aggregates_single_event_type(spark):
    clicks = aggregate_by_event_type(
        make_df(spark, [*MORNING_EVENTS, make_event(9, kind="Click")]), "click"
    )
    assert collect_sorted_tuples(
        clicks, "job_id", "hours", "events", "spend_hour", "bid_set"
    ) == [(1, 10, 2, 2, 1.0)]


def test_hourly_facts_plan_has_one_pruned_event_scan_and_one_shuffle(
    spark, typical_dir
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    events = read_dataset(spark, typical_dir, "tracking")
    jobs = read_jobs(spark, typical_dir)
    plan = get_physical_plan(build_hourly_facts(events, jobs, LOAD_TIMESTAMP))
    (scan,) = [line for line in plan.splitlines() if "tracking.parquet" in line]
    assert (
        "IsNotNull(job_id)" in scan
        and "In(custom_track" in scan
        and "create_time" not in scan
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
