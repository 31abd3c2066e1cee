"""Tests for models: brute-force reference checks, holdout performance against baselines, and data leakage."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    lit,
    try_element_at,
    when,
)

from hirefunnel.definitions import load_sql_definition
from hirefunnel.models import (
    budget,
    conversion,
    forecast,
    fraud,
    queries,
    recommend,
    segments,
)
from hirefunnel.models.evaluation import evaluation_table
from hirefunnel.models.factors import FactorModel
from hirefunnel.schemas import FUNNEL_EVENT_TYPES
from hirefunnel.sources.datasets import read_dataset
from hirefunnel.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_df,
    job_frame,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

CUT = queries.HOLDOUT_START
EVENTS_SQL = f"(SELECT *, ts >= TIMESTAMP '2025-03-03' AS held_out FROM ({load_sql_definition('dated_history')}))"
COUNTS_SQL = ", ".join(
    f"count(*) FILTER (custom_track = '{event_type}') AS {event_type}"
    for event_type in FUNNEL_EVENT_TYPES
)


def read_history(spark, data_dir):
    return read_dataset(spark, data_dir, "tracking")


def read_model_metrics(spark, model_dir):
    (row,) = collect_dicts(evaluation_table(spark, model_dir).read())
    return row["model"], row["baseline"]


def remap_holdout_event_types(events, type_mapping):
    remapped_type = try_element_at(
        create_map(*map(lit, sum(type_mapping.items(), ()))), col("custom_track")
    )
    return events.withColumn(
        "custom_track", coalesce(when(col("ts") >= CUT, remapped_type), "custom_track")
    )


def test_adjusted_lift_matches_ten_iteration_reference_fit(spark, data_dir):
    sql = f"SELECT job_id, coalesce(publisher_id, 0) AS publisher_id, {COUNTS_SQL} FROM tracking WHERE job_id IS NOT NULL"
    placements = (
        run_sql(data_dir, f"{sql} GROUP BY ALL HAVING click > 0")
        .to_pandas()
        .assign(lift=1.0)
    )
    global_rate = placements.conversion.sum() / placements.click.sum()

    def fit_factors(group_key, fixed_factors):
        expected = global_rate * (placements.click * fixed_factors).groupby(
            group_key
        ).transform("sum")
        return (1 + placements.conversion.groupby(group_key).transform("sum")) / (
            1 + expected
        )

    for _ in range(10):
        placements["lift"] = fit_factors(
            placements.publisher_id, fit_factors(placements.job_id, placements.lift)
        )
    expected = (
        placements.groupby("publisher_id")
        .agg({"click": "sum", "conversion": "sum", "lift": "first"})
        .reset_index()
    )
    assert np.allclose(
        collect_sorted_tuples(queries.publisher_adjusted_lift(spark, data_dir)),
        expected,
        rtol=1e-12,
        atol=0,
    )


def test_conversion_model_beats_global_rate_baseline(spark, large_dir, tmp_path):
    sql = f"SELECT job_id, publisher_id, dates, held_out, {COUNTS_SQL} FROM {EVENTS_SQL} GROUP BY ALL ORDER BY ALL"
    daily_counts = run_sql(large_dir, sql).to_pandas()
    training = daily_counts[~daily_counts.held_out]
    holdout = daily_counts[daily_counts.held_out & (daily_counts.click > 0)]
    predictions = collect_sorted_tuples(
        conversion.backtest_conversion_model(
            read_history(spark, large_dir), CUT, tmp_path
        )
    )
    assert [row[:4] for row in predictions] == list(
        zip(holdout.job_id, holdout.publisher_id, holdout.dates, holdout.click)
    )

    def poisson_deviance(predicted):
        observed = holdout.conversion
        return 2 * np.sum(
            observed * np.log(np.maximum(observed, 1) / predicted)
            - observed
            + predicted
        )

    model_deviance = poisson_deviance(np.array([row[4] for row in predictions]))
    baseline_deviance = poisson_deviance(
        holdout.click * training.conversion.sum() / training.click.sum()
    )
    assert model_deviance < 0.85 * baseline_deviance
    assert read_model_metrics(spark, tmp_path) == pytest.approx(
        (model_deviance, baseline_deviance)
    )


def test_quality_model_beats_global_rate_baseline(spark, large_dir, tmp_path):
    sql = f"SELECT job_id, publisher_id, held_out, {COUNTS_SQL} FROM {EVENTS_SQL} GROUP BY ALL ORDER BY ALL"
    placements = (
        run_sql(large_dir, sql).to_pandas().eval("verdicts = qualified + unqualified")
    )
    training = placements[~placements.held_out]
    holdout = placements[placements.held_out & (placements.verdicts > 0)]
    predictions = collect_sorted_tuples(
        conversion.backtest_quality_model(read_history(spark, large_dir), CUT, tmp_path)
    )
    assert [row[:3] for row in predictions] == list(
        zip(holdout.job_id, holdout.publisher_id, holdout.verdicts)
    )

    def log_loss(probability):
        return (
            -np.sum(
                holdout.qualified * np.log(probability)
                + holdout.unqualified * np.log(1 - probability)
            )
            / holdout.verdicts.sum()
        )

    model_loss = log_loss(np.array([row[3] for row in predictions]))
    baseline_loss = log_loss(training.qualified.sum() / training.verdicts.sum())
    assert model_loss < 0.95 * baseline_loss
    assert read_model_metrics(spark, tmp_path) == pytest.approx(
        (model_loss, baseline_loss)
    )


@pytest.mark.parametrize("tables", ["typical_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = run_sql(
        data_dir,
        f"SELECT publisher_id, date_trunc('hour', ts), {COUNTS_SQL} FROM {EVENTS_SQL} GROUP BY ALL",
    )
    clicks = defaultdict(
        int, {row[:2]: row[2] for row in collect_sorted_tuples(hourly_counts)}
    )
    training_publishers = sorted(
        {
            publisher
            for (publisher, hour), count in clicks.items()
            if count and hour < CUT
        }
    )
    forecast_keys = [
        (publisher, CUT + timedelta(hours=hour))
        for publisher in training_publishers
        for hour in range(168)
    ]

    rows = collect_sorted_tuples(
        forecast.backtest_click_forecast(read_history(spark, data_dir), CUT, tmp_path)
    )
    assert [(*row[:2], row[3]) for row in rows] == [
        (*key, clicks[key]) for key in forecast_keys
    ]
    model_sse = sum((predicted - actual) ** 2 for _, _, predicted, actual in rows)
    baseline_sse = sum(
        (clicks[publisher, hour - timedelta(weeks=1)] - actual) ** 2
        for publisher, hour, _, actual in rows
    )
    assert model_sse < 0.8 * baseline_sse
    assert read_model_metrics(spark, tmp_path) == pytest.approx(
        (model_sse, baseline_sse)
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    pairs_sql = f"""SELECT job_id, publisher_id, bool_and(held_out) FROM {EVENTS_SQL}
                WHERE custom_track = 'click' AND job_id <> 0 AND publisher_id <> 0 GROUP BY ALL"""
    publishers_by_job = defaultdict(set)
    job_counts = defaultdict(int)
    new_pairs = set()
    for job, publisher, is_new in collect_sorted_tuples(run_sql(large_dir, pairs_sql)):
        if is_new:
            new_pairs.add((job, publisher))
        else:
            publishers_by_job[job].add(publisher)
            job_counts[publisher] += 1
    by_popularity = sorted(
        job_counts, key=lambda publisher: (-job_counts[publisher], publisher)
    )
    candidates = {
        job: [
            publisher
            for publisher in by_popularity
            if publisher not in publishers_by_job[job]
        ]
        for job in publishers_by_job
    }

    rows = collect_sorted_tuples(
        recommend.backtest_recommendations(
            read_history(spark, large_dir), CUT, tmp_path
        )
    )
    assert [row[:2] for row in rows] == [
        (job, rank + 1)
        for job in publishers_by_job
        for rank in range(len(candidates[job][:3]))
    ]
    assert all(publisher in candidates[job] for job, _, publisher, _ in rows)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    model_hits = len(new_pairs & {(job, publisher) for job, _, publisher, _ in rows})
    baseline_hits = len(
        new_pairs
        & {
            (job, publisher)
            for job in publishers_by_job
            for publisher in candidates[job][:3]
        }
    )
    assert model_hits > 1.3 * baseline_hits
    assert read_model_metrics(spark, tmp_path) == (model_hits, baseline_hits)


def test_recommends_all_unused_publishers_when_no_similar_jobs_exist(spark):
    schema = dict.fromkeys(("job_id", "publisher_id", "clicks"), "bigint")
    placements = make_df(
        spark,
        [dict(zip(schema, row)) for row in [(1, 1, 5), (2, 2, 1), (2, 3, 9)]],
        schema,
    )
    recommendations = recommend.recommend(placements, 3)
    assert collect_sorted_tuples(
        recommendations, "job_id", "place", "publisher_id"
    ) == [(1, 1, 3), (1, 2, 2), (2, 1, 1)]


@pytest.mark.parametrize(
    ("backtest", "changes", "prediction"),
    [
        (
            conversion.backtest_conversion_model,
            {"conversion": "alive"},
            "expected_conversions",
        ),
        (
            conversion.backtest_quality_model,
            {"qualified": "unqualified", "unqualified": "qualified"},
            "p_qualified",
        ),
        (
            forecast.backtest_click_forecast,
            {"click": "alive", "conversion": "click"},
            "forecast_clicks",
        ),
        (
            recommend.backtest_recommendations,
            {"click": "alive", "conversion": "click"},
            "score",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, backtest, changes, prediction
):
    events = read_history(spark, awkward_dir)
    original = (
        backtest(events, CUT, tmp_path / "original").drop("actual_clicks").toArrow()
    )
    assert original.num_rows and all(
        0 < value < np.inf for value in original[prediction].to_pylist()
    )
    assert_same_rows(
        backtest(remap_holdout_event_types(events, changes), CUT, tmp_path / "changed"),
        original,
    )


def test_segments_converge_to_stored_centroids(spark, data_dir, tmp_path):
    hour_buckets_sql = ", ".join(
        f"count(*) FILTER (hour(ts) // 4 = {bucket})" for bucket in range(6)
    )
    sql = f"SELECT job_id, count(*), {hour_buckets_sql} FROM {EVENTS_SQL} WHERE custom_track = 'click' GROUP BY 1"
    counts = np.array(
        collect_sorted_tuples(run_sql(data_dir, f"{sql} HAVING count(*) >= 20"))
    )
    profiles = counts[:, 2:] / counts[:, 1:2]

    events = read_history(spark, data_dir)
    centroid_table = StoredTable(spark, tmp_path, segments.CENTROID_SCHEMA)
    rows = collect_sorted_tuples(segments.segment_jobs(events, centroid_table, seed=0))
    assert [list(row[:2]) for row in rows] == counts[:, :2].tolist()
    labels = np.array([row[2] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        [row[3] for row in rows], distances[np.arange(len(labels)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.allclose(
        [row[2:] for row in collect_sorted_tuples(centroid_table.read())], centroids
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            segments.segment_jobs(events.repartition(5), centroid_table, seed=0)
        )
    ] == labels.tolist()


def test_rare_profiles_form_separate_segments(spark, tmp_path):
    hours = [0] * 40 + [5, 10, 15]
    clicks = [
        make_event(0, f"2025-03-01 {hour:02}:00", job_id=job)
        for job, hour in enumerate(hours)
    ]
    centroid_table = StoredTable(spark, tmp_path, segments.CENTROID_SCHEMA)
    segments.segment_jobs(
        make_df(spark, clicks), centroid_table, seed=0, segments=5, min_clicks=1
    )
    assert collect_sorted_tuples(centroid_table.read(), "jobs") == [
        (1,),
        (1,),
        (1,),
        (40,),
    ]


def test_allocation_preserves_budgets_without_reducing_expected_yield(spark, data_dir):
    allocation = queries.campaign_budget_allocation(spark, data_dir).toPandas()
    campaigns = allocation.groupby("campaign_id").sum()
    assert np.allclose(campaigns.proposed_spend, campaigns.spend)
    assert (campaigns.proposed_qualified >= campaigns.expected_qualified - 1e-9).all()
    assert campaigns.proposed_qualified.sum() > campaigns.expected_qualified.sum()
    assert (allocation.proposed_spend >= 0.5 * allocation.spend).all()
    assert (allocation.proposed_spend == allocation.spend)[~allocation.adjustable].all()


def test_allocation_shifts_spend_to_publisher_with_qualified_applications(
    spark, tmp_path
):
    clicks = [
        make_event(n, campaign_id=800, publisher_id=1 + n % 2) for n in range(200)
    ]
    qualified = [
        make_event(n, kind="qualified", campaign_id=800, publisher_id=2)
        for n in range(20)
    ]
    events = make_df(spark, clicks + qualified)
    jobs = job_frame(spark, (1, 100))
    allocation = budget.allocate_budgets(events, jobs, FactorModel(spark, tmp_path))
    (_, low_yield_spend), (_, high_yield_spend) = collect_sorted_tuples(
        allocation, "publisher_id", "proposed_spend"
    )
    assert (
        50 <= low_yield_spend < 60
        and low_yield_spend + high_yield_spend == pytest.approx(200)
    )


def test_bot_clicks_score_highest_and_normal_traffic_is_rarely_flagged(
    spark, typical_dir, tmp_path
):
    events = read_history(spark, typical_dir)
    job, publisher, _ = (
        events.dropna()
        .groupBy("job_id", "publisher_id")
        .count()
        .orderBy(desc("count"))
        .first()
    )
    # Two synthetic bots: one clicks in a burst, the other at a constant rate throughout the day.
    bot_clicks = [
        make_event(
            n,
            at(start) + timedelta(seconds=n * interval_seconds),
            job_id=job,
            publisher_id=publisher,
        )
        for start, interval_seconds in (("2025-02-05 03:00", 0.1), ("2025-02-06", 100))
        for n in range(800)
    ]
    baseline_table = StoredTable(spark, tmp_path, fraud.TRAFFIC_BASELINE_SCHEMA)
    scores = collect_dicts(
        fraud.score_traffic(
            events.unionByName(make_df(spark, bot_clicks)), baseline_table
        ).orderBy(desc("score"))
    )
    assert [
        (row["job_id"], row["dates"].day, row["main_signal"], row["suspicious"])
        for row in scores[:2]
    ] == [
        (job, 5, "burst", True),
        (job, 6, "surge", True),
    ]
    assert np.mean([row["suspicious"] for row in scores]) < 0.01


def test_flags_bot_on_new_job_but_not_high_volume_launch_with_conversions(
    spark, typical_dir, tmp_path
):
    # Two synthetic jobs with 5,000 evenly spaced clicks in one day: one never converts, the other converts 1 in 8.
    timestamps = [at("2025-02-06") + timedelta(seconds=17 * n) for n in range(5000)]
    synthetic_events = [
        make_event(0, ts, job_id=job) for job in (-1, -2) for ts in timestamps
    ]
    synthetic_events += [
        make_event(0, ts, "conversion", job_id=-2) for ts in timestamps[::8]
    ]
    events = read_history(spark, typical_dir).unionByName(
        make_df(spark, synthetic_events)
    )
    scores = fraud.score_traffic(
        events, StoredTable(spark, tmp_path, fraud.TRAFFIC_BASELINE_SCHEMA)
    )
    assert collect_sorted_tuples(
        scores.where("job_id < 0"), "job_id", "suspicious"
    ) == [(-2, False), (-1, True)]


def test_every_placement_day_has_finite_score_on_edge_case_data(spark, awkward_dir):
    daily_clicks_sql = f"""SELECT job_id, publisher_id, dates, count(*) AS clicks FROM {EVENTS_SQL}
               WHERE custom_track = 'click' GROUP BY ALL"""
    scores = queries.suspicious_traffic_scores(spark, awkward_dir).toArrow()
    assert_same_rows(scores, run_sql(awkward_dir, daily_clicks_sql))
    assert all(0 <= score < np.inf for score in scores["score"].to_pylist())
