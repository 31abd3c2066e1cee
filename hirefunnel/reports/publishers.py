"""Reports that compare publishers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    from_utc_timestamp,
    lit,
    struct,
    try_divide,
    unix_date,
    weekday,
)

from hirefunnel.functions.clock import utc_date, utc_hour, week_start
from hirefunnel.operators.events import (
    REPORT_COUNT_COLUMNS,
    click_spend,
    get_clicked_placements,
    filter_dated_events,
    kind_counts,
)
from hirefunnel.operators.facts import fact_totals, deduplicate_facts
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.quantiles import exact_median
from hirefunnel.session import materialize


def build_scorecard(facts: DataFrame) -> DataFrame:
    """Return each publisher's volume, spend share, application quality, and overall and median per-job costs."""
    placements = materialize(
        deduplicate_facts(facts).groupBy("publisher_id", "job_id").agg(*fact_totals())
    )
    costs = placements.filter("qualified > 0").selectExpr(
        "publisher_id", "spend / qualified AS cost"
    )
    medians = exact_median(costs, ["publisher_id"], "cost").withColumnRenamed(
        "median", "median_job_cost"
    )
    return (
        placements.groupBy("publisher_id")
        .agg(
            count("*").alias("jobs"),
            *sum_columns(*REPORT_COUNT_COLUMNS.values(), "spend"),
        )
        .withColumn(
            "spend_share", try_divide("spend", placements.agg(F.sum("spend")).scalar())
        )
        .selectExpr(
            "*",
            "try_divide(spend, clicks) AS cost_per_click",
            "try_divide(qualified, qualified + unqualified) AS qualified_share",
            "try_divide(spend, qualified) AS cost_per_qualified",
        )
        .join(medians, "publisher_id", "left")
    )


def compute_weekly_trend(facts: DataFrame) -> DataFrame:
    """Decompose each publisher's week-over-week spend change into volume and price effects."""
    previous_week_window = (
        Window.partitionBy("publisher_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    # Use decimals: spend * clicks can overflow 64 bits, and doubles would lose precision when subtracting the products.
    price_change = "CAST(spend AS decimal(19)) * previous_clicks - CAST(previous_spend AS decimal(19)) * clicks"
    return (
        deduplicate_facts(facts.filter("dates IS NOT NULL AND clicks > 0"))
        .groupBy("publisher_id", week_start("dates").alias("week_start"))
        .agg(*sum_columns("clicks"), F.sum("spend_hour").alias("spend"))
        .withColumn(
            "previous_clicks",
            coalesce(F.sum("clicks").over(previous_week_window), lit(0)),
        )
        .withColumn(
            "previous_spend",
            coalesce(F.sum("spend").over(previous_week_window), lit(0)),
        )
        .selectExpr(
            "*",
            "clicks / sum(clicks) OVER (PARTITION BY week_start) AS click_share",
            "try_divide(double(clicks - previous_clicks) * previous_spend, previous_clicks) AS volume_effect",
            f"try_divide(double({price_change}), previous_clicks) AS price_effect",
        )
    )


def build_local_week_profile(events: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate each publisher's clicks, applications and spend by weekday (1 is Monday) and hour in `time_zone`."""
    local_ts = from_utc_timestamp("ts", time_zone)
    return (
        filter_dated_events(events, "click", "conversion")
        .groupBy(
            "publisher_id",
            (weekday(utc_date(local_ts)) + 1).alias("local_weekday"),
            utc_hour(local_ts).alias("local_hour"),
        )
        .agg(*kind_counts("click", "conversion"), click_spend())
        .selectExpr(
            "*",
            "try_divide(clicks, sum(clicks) OVER (PARTITION BY publisher_id)) AS click_share",
        )
    )


def compare_publisher_pairs(events: DataFrame) -> DataFrame:
    """For each publisher pair with shared jobs, return the Jaccard overlap and how many jobs each converts better on.

    Events are pre-aggregated by placement, so even a hot job's collected list has only one entry per publisher.
    """
    placements = get_clicked_placements(
        events.filter("job_id <> 0 AND publisher_id <> 0")
    )
    per_job = placements.groupBy("job_id").agg(
        collect_list(struct("publisher_id", "clicks", "conversions"))
    )
    pair_counts = materialize(
        _count_publisher_pairs(per_job.drop("job_id"))
        .groupBy("publisher_a", "publisher_b")
        .agg(*sum_columns("shared_jobs", "a_wins", "b_wins"))
    )
    publisher_job_counts = pair_counts.filter("publisher_a = publisher_b")
    return (
        pair_counts.filter("publisher_a < publisher_b")
        .join(
            publisher_job_counts.selectExpr("publisher_a", "shared_jobs AS jobs_a"),
            "publisher_a",
        )
        .join(
            publisher_job_counts.selectExpr("publisher_b", "shared_jobs AS jobs_b"),
            "publisher_b",
        )
        .withColumn("overlap", expr("shared_jobs / (jobs_a + jobs_b - shared_jobs)"))
        .select(
            "publisher_a", "publisher_b", "shared_jobs", "overlap", "a_wins", "b_wins"
        )
    )


def _count_publisher_pairs(placements_per_job: DataFrame) -> DataFrame:
    """Compute partial counts for pairs with publisher_a <= publisher_b, vectorized over each Arrow batch of jobs.

    Pairs are never exploded into per-job rows: each batch yields at most one row per publisher pair.
    """
    output_columns = ["publisher_a", "publisher_b", "shared_jobs", "a_wins", "b_wins"]

    def count_pairs(jobs: pa.ListArray) -> Iterator[pa.RecordBatch]:
        job_indices = jobs.value_parent_indices().to_numpy()
        publisher_ids, clicks, conversions = (
            field.to_numpy() for field in jobs.flatten().flatten()
        )
        publisher_ids, publisher_indices = np.unique(publisher_ids, return_inverse=True)
        # Rates are compared by cross-multiplying. Fall back to Python integers if the products could overflow int64.
        if int(clicks.max(initial=0)) * int(conversions.max(initial=0)) >= 2**63:
            clicks = clicks.astype(object)
            conversions = conversions.astype(object)
        for a_index, publisher_a in enumerate(publisher_ids):
            a_row_by_job = np.full(len(jobs), -1)
            a_row_by_job[job_indices[publisher_indices == a_index]] = np.flatnonzero(
                publisher_indices == a_index
            )
            b_rows = np.flatnonzero(
                (a_row_by_job[job_indices] >= 0) & (publisher_indices >= a_index)
            )
            a_rows = a_row_by_job[job_indices[b_rows]]
            scaled_rate_diff = (
                conversions[a_rows] * clicks[b_rows]
                - conversions[b_rows] * clicks[a_rows]
            )
            b_indices, pair_indices, shared_jobs = np.unique(
                publisher_indices[b_rows], return_inverse=True, return_counts=True
            )
            a_wins, b_wins = (
                np.bincount(pair_indices[win_mask], minlength=len(b_indices))
                for win_mask in (scaled_rate_diff > 0, scaled_rate_diff < 0)
            )
            yield pa.record_batch(
                [
                    np.full(len(b_indices), publisher_a),
                    publisher_ids[b_indices],
                    shared_jobs,
                    a_wins,
                    b_wins,
                ],
                output_columns,
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_pairs(batch.column(0))

    return placements_per_job.mapInArrow(
        process_batches, ", ".join(f"{name} bigint" for name in output_columns)
    )
