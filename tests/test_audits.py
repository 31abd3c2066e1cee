"""Tests for audits and reports, using hand-built inputs with known results."""

from datetime import date, timedelta

import pytest

from hirefunnel.quality.billing import detect_click_bursts, find_overpriced_clicks
from hirefunnel.quality.events import detect_outages
from hirefunnel.reports.attribution import attribute_multi_touch
from hirefunnel.reports.jobs import compute_application_backlog, build_campaign_periods
from tests.support import at, make_event, make_df, collect_sorted_tuples

START_TIME = at("2025-03-01")


def test_outage_detection_flags_daytime_gap_and_ignores_idle_nights(spark):
    baseline_events = [
        make_event(0, START_TIME + timedelta(hours=hour)) for hour in range(96)
    ]
    active_hours = [
        hour for hour in range(96) if hour % 24 >= 12 and not 38 <= hour < 42
    ]
    daytime_events = [
        make_event(0, START_TIME + timedelta(hours=hour), publisher_id=2)
        for hour in active_hours
    ] * 10
    outages_df = detect_outages(make_df(spark, baseline_events + daytime_events))
    assert collect_sorted_tuples(outages_df) == [
        (2, at("2025-03-02 14:00"), at("2025-03-02 18:00"), 4, 40.0)
    ]


@pytest.mark.parametrize(
    ("silent", "expected"),
    [
        (range(24, 72), [(24, 72, 48, 480.0)]),
        (range(60, 96), [(60, None, 36, 360.0)]),
        ([*range(26, 32), *range(50, 56)], [(26, 32, 6, 60.0), (50, 56, 6, 60.0)]),
    ],
)
def test_estimates_lost_events_for_long_ongoing_and_recurring_outages(
    spark, silent, expected
):
    def to_timestamp(hour):
        return hour and START_TIME + timedelta(hours=hour)

    baseline_events = [
        make_event(0, START_TIME + timedelta(hours=hour)) for hour in range(96)
    ]
    events_with_gaps = [
        row | {"publisher_id": 2}
        for hour, row in enumerate(baseline_events)
        if hour not in silent
    ] * 10
    outages = collect_sorted_tuples(
        detect_outages(make_df(spark, baseline_events + events_with_gaps))
    )
    assert outages == [
        (2, to_timestamp(start_hour), to_timestamp(end_hour), *metrics)
        for start_hour, end_hour, *metrics in expected
    ]


def test_bid_sent_in_cents_is_reported_as_excess_spend(spark):
    clicks = [
        make_event(n, bid=bid) for n, bid in enumerate([3, 4, 4, 79, 400, 0, -4, None])
    ]
    overpriced_df = find_overpriced_clicks(make_df(spark, clicks))
    assert collect_sorted_tuples(
        overpriced_df, "usual_bid", "clicks", "excess_spend"
    ) == [(4.0, 1, 396.0)]


def test_burst_window_spans_midnight_and_excludes_lower_bound(spark):
    clicks = [
        make_event(n, START_TIME + timedelta(seconds=second))
        for n, second in enumerate([-50, -20, 9, 10])
    ]
    bursts_df = detect_click_bursts(make_df(spark, clicks * 2), min_density=3)
    assert collect_sorted_tuples(
        bursts_df, "dates", "clicks", "suspect_clicks", "peak_density"
    ) == [(START_TIME.date(), 2, 2, 3)]


def test_attribution_splits_credit_across_clicks_in_one_day_lookback(spark):
    events = [
        make_event(1, "2025-03-01 09:59:59", publisher_id=1),
        make_event(2, "2025-03-01 10:00:00", publisher_id=2),
        *(make_event(3, "2025-03-02 10:00:00", publisher_id=3) for _ in range(3)),
        make_event(4, "2025-03-02 10:00:00", "conversion", publisher_id=1),
        make_event(5, "2025-03-09 10:00:00", "conversion", publisher_id=4),
    ]
    attribution_df = attribute_multi_touch(make_df(spark, events))
    assert collect_sorted_tuples(attribution_df) == [
        (1, 1, 1, 0.0),
        (2, 1, 0, 0.25),
        (3, 3, 0, 0.75),
        (4, 0, 1, 1.0),
    ]


def test_surplus_verdicts_are_not_carried_forward(spark):
    daily_event_types = [
        ["conversion"],
        ["qualified"] * 3,
        ["conversion"] * 2 + ["unqualified"],
    ]
    events = [
        make_event(n, START_TIME + timedelta(day), event_type)
        for day, event_types in enumerate(daily_event_types)
        for n, event_type in enumerate(event_types)
    ]
    backlog = collect_sorted_tuples(
        compute_application_backlog(make_df(spark, events)),
        "dates",
        "backlog",
        "surplus_verdicts",
    )
    assert [row[1:] for row in backlog] == [(1, 0), (0, 2), (1, 0)]


def test_outlier_event_does_not_change_job_campaign(spark):
    daily_campaign_ids = [[5], [5, 5, 9], [], [6, 6, 5], [None]]
    events = [
        make_event(0, START_TIME + timedelta(day), campaign_id=campaign_id)
        for day, ids in enumerate(daily_campaign_ids)
        for campaign_id in ids
    ]
    assert collect_sorted_tuples(build_campaign_periods(make_df(spark, events))) == [
        (1, 1, 5, None, date(2025, 3, 1), date(2025, 3, 4)),
        (1, 2, 6, 5, date(2025, 3, 4), None),
    ]
