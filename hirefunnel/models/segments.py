"""k-means segmentation of jobs by the time of day of their clicks.

MLlib's KMeans seeds itself per partition and may return fewer clusters than requested. Schedules should not depend on
file layout, so centroids are sampled by hash here, and empty clusters are reseeded. Each iteration is one
aggregation over the jobs; only the centroids are collected to the driver.
"""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    sqrt,
    struct,
)

from hirefunnel.functions.clock import utc_hour
from hirefunnel.operators.events import filter_dated_events
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

HOURS_PER_BLOCK = 4
SHARE_COLUMNS = tuple(
    f"share_from_{hour:02d}" for hour in range(0, 24, HOURS_PER_BLOCK)
)
CENTROID_SCHEMA = {
    "segment": "int",
    "jobs": "bigint",
    **dict.fromkeys(SHARE_COLUMNS, "double"),
}

_MAX_ITERATIONS = 100
_CONVERGENCE_FRACTION = 0.99

Centroids = list[tuple[float, ...]]


def build_click_profiles(events: DataFrame, min_clicks: int) -> DataFrame:
    """Compute the share of clicks in each block of the UTC day, for each job with at least `min_clicks` clicks."""
    shares = [
        expr(f"count_if(block = {block}) / count(*) AS {name}")
        for block, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        filter_dated_events(events, "click")
        .withColumn("block", floor(utc_hour("ts") / HOURS_PER_BLOCK))
        .groupBy("job_id")
        .agg(count("*").alias("clicks"), *shares)
        .filter(col("clicks") >= min_clicks)
    )


def segment_jobs(
    events: DataFrame,
    centroid_table: StoredTable,
    seed: int,
    segments: int = 4,
    min_clicks: int = 20,
) -> DataFrame:
    """Store the segment centroids, and return each job's segment and its distance from that segment's centroid."""
    profiles = materialize(build_click_profiles(events, min_clicks))
    assignments = profiles.withColumn(
        "segment", _nearest_centroid(_fit_centroids(profiles, segments, seed))
    )
    centroid_table.replace(_compute_segment_means(assignments))
    centroids = centroid_table.read().select(
        "segment", struct(*SHARE_COLUMNS).alias("centre")
    )
    distance = sqrt(
        sum(expr(f"pow({name} - centre.{name}, 2)") for name in SHARE_COLUMNS)
    ).alias("distance")
    return assignments.join(broadcast(centroids), "segment").select(
        "job_id", "clicks", "segment", distance
    )


def _fit_centroids(profiles: DataFrame, segments: int, seed: int) -> Centroids:
    """Fit centroids whose assignments leave nearly every job closest to the mean of its own segment."""
    previous = None
    centroids = _sample_centroids(profiles, [], segments, seed)
    for _ in range(_MAX_ITERATIONS):
        unchanged = count_if(col("segment") == _nearest_centroid(previous or [])).alias(
            "stayed"
        )
        means = sorted(
            _compute_segment_means(
                profiles.withColumn("segment", _nearest_centroid(centroids)), unchanged
            ).collect()
        )
        if sum(row.stayed for row in means) >= _CONVERGENCE_FRACTION * sum(
            row.jobs for row in means
        ):
            break
        updated = [
            tuple(round(row[name], 12) for name in SHARE_COLUMNS) for row in means
        ]
        if len(updated) == len(centroids):
            previous, centroids = centroids, updated
        else:
            previous = None
            centroids = _sample_centroids(profiles, updated, len(centroids), seed)
    else:
        warnings.warn(
            f"The segments had not settled after {_MAX_ITERATIONS} steps", stacklevel=3
        )
    return previous or centroids


def _sample_centroids(
    profiles: DataFrame, centroids: Centroids, num_centroids: int, seed: int
) -> Centroids:
    """Add centroids by k-means++ seeding, sampling profiles with probability proportional to squared distance."""
    while len(centroids) < num_centroids:
        uniform = f"(pmod(xxhash64({seed}L, {len(centroids)}, job_id), {2**52}) + 1) / {2**52}"
        sampled = (
            profiles.withColumn(
                "gap",
                array_min(_squared_distances(centroids)) if centroids else lit(1.0),
            )
            .filter("gap > 0")
            .orderBy(expr(f"-ln({uniform}) / gap"), "job_id")
            .select(*SHARE_COLUMNS)
            .first()
        )
        if sampled is None:
            break
        centroids = [*centroids, tuple(sampled)]
    return centroids


def _compute_segment_means(assignments: DataFrame, *extra_aggs: Column) -> DataFrame:
    averages = [expr(f"avg({name}) AS {name}") for name in SHARE_COLUMNS]
    return assignments.groupBy("segment").agg(
        count("*").alias("jobs"), *averages, *extra_aggs
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    if not centroids:
        return lit(None).cast("int")
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Centroids) -> Column:
    sums = (
        " + ".join(
            f"pow({name} - {share!r}D, 2)"
            for name, share in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(sums)})")
