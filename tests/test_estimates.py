"""Tests comparing approximate results with exact values computed by brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirefunnel.definitions import load_sql_definition
from hirefunnel.estimates import peers, queries, sampling, sketches
from hirefunnel.sources.datasets import read_dataset
from tests.support import (
    make_event,
    make_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

EVENTS_SQL = f"({load_sql_definition('dated_history')})"
EVENT_TYPES = ("click", "conversion")


def make_clicks_df(spark, num_clicks, job):
    return spark.range(num_clicks).selectExpr(
        "timestamp_seconds(1740960000 + id % 500000) AS ts",
        "'click' AS custom_track",
        "1L AS publisher_id",
        f"{job} AS job_id",
    )


def test_approx_active_jobs_is_close_to_exact_distinct_count(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT publisher_id, span, span_start, count(*) AS events, count(DISTINCT job_id) AS jobs
            FROM (SELECT *, unnest(['day', 'week', 'all']) AS span, unnest([dates, monday, first_date]) AS span_start
                  FROM (SELECT *, date_trunc('week', dates)::DATE AS monday,
                               min(dates) OVER (PARTITION BY publisher_id) AS first_date FROM {EVENTS_SQL}))
            GROUP BY ALL""",
    )
    for estimate, expected in zip(
        collect_sorted_tuples(queries.approx_active_jobs(spark, data_dir)),
        collect_sorted_tuples(exact_counts),
        strict=True,
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4] == pytest.approx(expected[4], rel=0.03)


def test_job_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    daily_sketches = sketches.build_daily_job_sketches(
        make_clicks_df(spark, 1_000_000, job="id % 700000")
    )
    assert (
        max(
            len(sketch)
            for (sketch,) in collect_sorted_tuples(daily_sketches, "job_sketch")
        )
        < 20_000
    )
    assert sketches.estimate_active_jobs(daily_sketches).where(
        "span = 'all'"
    ).first().jobs == pytest.approx(700_000, rel=0.03)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = run_sql(
        data_dir,
        f"""SELECT coalesce(publisher_id, 0), list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) / 1e6))
            FROM ({load_sql_definition("parsed_messages")}) WHERE is_valid AND ts IS NOT NULL GROUP BY ALL""",
    )
    for row, (publisher, sorted_lags) in zip(
        collect_sorted_tuples(queries.approx_ingest_lag(spark, data_dir)),
        collect_sorted_tuples(lags),
        strict=True,
    ):
        count = len(sorted_lags)
        assert (row[0], row[1], row[5]) == (publisher, count, sorted_lags[-1])
        for estimate, quantile in zip(row[2:5], (0.5, 0.95, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_heavy_hitters_include_all_frequent_placements_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT date_trunc('week', dates)::DATE AS week, job_id, publisher_id, count(*) AS clicks,
                   sum(count(*)) OVER (PARTITION BY week)::BIGINT AS week_clicks
            FROM {EVENTS_SQL} WHERE custom_track = 'click' GROUP BY 1, 2, 3""",
    )
    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            queries.approx_heavy_placements(spark, data_dir)
        )
    }
    for *placement, clicks, week_clicks in collect_sorted_tuples(exact_counts):
        if estimate := heavy_hitters.pop(tuple(placement), None):
            assert clicks >= 0.001 * week_clicks
            assert estimate == (
                pytest.approx(clicks, abs=0.001 * week_clicks),
                week_clicks,
            )
        else:
            assert clicks < 0.002 * week_clicks
    assert not heavy_hitters


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    job_id_expr = "CASE WHEN id % 1000 < 100 THEN id % 50 WHEN id % 1000 < 400 THEN 100 + id DIV 1000 % 334 ELSE 1000 + id END"
    heavy_hitters = collect_sorted_tuples(
        sketches.find_heavy_hitter_placements(
            make_clicks_df(spark, 1_000_000, job_id_expr)
        ),
        "job_id",
        "clicks",
    )
    assert heavy_hitters == [
        (job_id, pytest.approx(2000, abs=250)) for job_id in range(50)
    ]


@pytest.mark.parametrize(
    ("tables", "block_size"),
    [("awkward_dir", 512), ("large_dir", 512), ("large_dir", 32)],
)
def test_similar_jobs_approximate_exact_nearest_neighbors(
    spark, request, tables, block_size
):
    data_dir = request.getfixturevalue(tables)
    clicks = run_sql(
        data_dir,
        """SELECT job_id, publisher_id, count(*) AS clicks FROM tracking
           WHERE custom_track = 'click' AND job_id <> 0 AND publisher_id <> 0 GROUP BY ALL""",
    )
    profiles = (
        clicks.to_pandas()
        .pivot(index="job_id", columns="publisher_id", values="clicks")
        .fillna(0)
    )
    profiles = profiles[profiles.sum(axis=1) >= 20]
    vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarity_matrix = vectors @ vectors.T
    job_index = {job: index for index, job in enumerate(profiles.index)}
    np.fill_diagonal(similarity_matrix, -1)
    fifth_best = np.sort(similarity_matrix)[:, -5]

    neighbors = peers.find_similar_jobs(
        read_dataset(spark, data_dir, "tracking"), seed=0, block_size=block_size
    )
    neighbors = collect_sorted_tuples(
        neighbors, "job_id", "place", "peer_id", "similarity"
    )
    assert [row[:2] for row in neighbors] == [
        (job, rank) for job in profiles.index for rank in range(1, 6)
    ]
    assert neighbors == sorted(neighbors, key=lambda row: (row[0], -row[3]))
    assert all(
        similarity == pytest.approx(similarity_matrix[job_index[job], job_index[peer]])
        for job, _, peer, similarity in neighbors
    )
    assert (
        np.mean(
            [
                similarity >= fifth_best[job_index[job]] - 0.05
                for job, _, _, similarity in neighbors
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("jobs", [1, 3])
def test_similar_jobs_returns_all_other_jobs_when_fewer_than_top_k(spark, jobs):
    clicks = make_df(
        spark,
        [
            make_event(n, job_id=1 + n % jobs, publisher_id=1 + n % jobs)
            for n in range(20 * jobs)
        ],
    )
    expected = [
        (job, peer, 0.0)
        for job in range(1, jobs + 1)
        for peer in range(1, jobs + 1)
        if peer != job
    ]
    assert (
        collect_sorted_tuples(
            peers.find_similar_jobs(clicks, seed=0), "job_id", "peer_id", "similarity"
        )
        == expected
    )


def test_stratified_sample_draws_up_to_fifty_events_uniformly_per_stratum(
    spark, data_dir
):
    population = run_sql(
        data_dir,
        """SELECT create_time, coalesce(publisher_id, 0) AS publisher, custom_track, ts, job_id, bid,
                  count(*) OVER (PARTITION BY publisher, custom_track) AS size,
                  row_number() OVER (PARTITION BY publisher, custom_track ORDER BY ts NULLS FIRST, create_time)
                       AS number
           FROM tracking_live
           WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')""",
    )
    row_numbers = {row[:-1]: row[-1] for row in collect_sorted_tuples(population)}
    sample = collect_sorted_tuples(queries.stratified_event_sample(spark, data_dir))
    assert Counter(row[1:3] for row in set(sample)) == {
        row[1:3]: min(row[6], 50) for row in row_numbers
    }
    assert all(row[7] == row[6] / min(row[6], 50) for row in sample)
    relative_ranks = [(row_numbers[row[:-1]] - 0.5) / row[6] for row in sample]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))


def test_stratified_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    events = read_dataset(spark, awkward_dir, "tracking_live")
    original, repartitioned, reseeded = (
        collect_sorted_tuples(sampling.draw_stratified_sample(df, 5, seed))
        for df, seed in ((events, 1), (events.repartition(7), 1), (events, 2))
    )
    assert original == repartitioned != reseeded


@pytest.mark.parametrize("outcomes_per_chunk", [500, 4])
def test_standard_errors_match_reference_bootstrap(
    spark, typical_dir, monkeypatch, outcomes_per_chunk
):
    monkeypatch.setattr(sampling, "_OUTCOMES_PER_CHUNK", outcomes_per_chunk)
    outcomes_by_publisher = defaultdict(list)
    counts_sql = """SELECT coalesce(publisher_id, 0), count(*) FILTER (custom_track = 'click') AS clicks,
                       count(*) FILTER (custom_track = 'conversion')
                FROM tracking WHERE job_id IS NOT NULL GROUP BY 1, job_id HAVING clicks > 0"""
    for publisher, *outcome in collect_sorted_tuples(run_sql(typical_dir, counts_sql)):
        outcomes_by_publisher[publisher].append(outcome)

    estimates = collect_dicts(queries.conversion_rate_uncertainty(spark, typical_dir))
    assert sorted(row["publisher_id"] for row in estimates) == sorted(
        outcomes_by_publisher
    )
    for row in estimates:
        job_outcomes = np.array(outcomes_by_publisher[row["publisher_id"]])
        assert (row["jobs"], row["clicks"], row["conversions"]) == (
            len(job_outcomes),
            *job_outcomes.sum(axis=0),
        )
        assert row["conversion_rate"] == row["conversions"] / row["clicks"]
        clicks, conversions = (
            np.random.default_rng(0)
            .choice(job_outcomes, (20_000, len(job_outcomes)))
            .sum(axis=1)
            .T
        )
        expected_std_error = pytest.approx(np.std(conversions / clicks), rel=0.1)
        assert row["standard_error"] == (
            expected_std_error if len(job_outcomes) >= 20 else None
        )


def test_standard_error_is_accurate_when_clicks_are_skewed_to_one_job(spark):
    small_job_events = [
        make_event(0, None, event_type, job_id=job, publisher_id=None)
        for job in range(19)
        for event_type in EVENT_TYPES
    ]
    events = make_df(
        spark, small_job_events + [make_event(0, job_id=99, publisher_id=0)] * 1000
    )
    binomial_pmf = [math.comb(20, k) * 0.05**k * 0.95 ** (20 - k) for k in range(21)]
    rates = [(20 - k) / (20 - k + 1000 * k) for k in range(21)]
    expected_std_error = math.sqrt(np.cov(rates, aweights=binomial_pmf, ddof=0))
    (row,) = collect_dicts(sampling.bootstrap_conversion_rates(events, seed=0))
    assert (row["jobs"], row["standard_error"]) == (
        20,
        pytest.approx(expected_std_error, rel=0.03),
    )


def test_standard_errors_depend_on_seed_not_partitioning(spark, awkward_dir):
    events = read_dataset(spark, awkward_dir, "tracking")
    original, repartitioned, reseeded = (
        collect_sorted_tuples(sampling.bootstrap_conversion_rates(df, seed, min_jobs=3))
        for df, seed in ((events, -1), (events.repartition(7), -1), (events, 2))
    )
    assert original == repartitioned != reseeded
