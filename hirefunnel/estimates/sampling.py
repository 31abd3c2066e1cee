"""Stratified event sampling and bootstrap standard errors for conversion rates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from hirefunnel.operators.events import get_clicked_placements, filter_job_events
from hirefunnel.operators.grouping import top_n_per_key
from hirefunnel.operators.joins import lookup_join
from hirefunnel.schemas import FUNNEL_EVENT_TYPES
from hirefunnel.session import materialize

# Approximate number of distinct outcomes a task resamples at once, in an array of this size times the replicate count.
_OUTCOMES_PER_CHUNK = 500


def draw_stratified_sample(events: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to `per_stratum` keyed events per publisher and funnel event type, with sampling weights.

    Selecting the events with the lowest hash of seed and key gives a uniform sample without replacement.
    """
    strata_cols = ["publisher_id", "custom_track"]
    population = filter_job_events(events, *FUNNEL_EVENT_TYPES).fillna(
        0, ["publisher_id"]
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        count("*").alias("stratum_events")
    )
    sample = top_n_per_key(
        population,
        strata_cols,
        [xxhash64(lit(seed), "create_time"), "create_time"],
        per_stratum,
    )
    return sample.join(stratum_sizes, strata_cols).selectExpr(
        "create_time",
        *strata_cols,
        "ts",
        "job_id",
        "bid",
        "stratum_events",
        f"stratum_events / least(stratum_events, {per_stratum}) AS weight",
    )


def bootstrap_conversion_rates(
    events: DataFrame, seed: int, replicates: int = 4000, min_jobs: int = 20
) -> DataFrame:
    """Return each publisher's conversion rate and, given at least `min_jobs` jobs, its bootstrap standard error.

    Jobs are the resampling unit. Those with equal clicks and conversions are interchangeable, so they are resampled as
    one outcome with a count. Cost then scales with the number of distinct outcomes, which grows far more slowly than
    the number of jobs.
    """
    outcomes = materialize(
        get_clicked_placements(events)
        .groupBy("publisher_id", "clicks", "conversions")
        .count()
    )
    totals = outcomes.groupBy("publisher_id").agg(
        expr("sum(count) AS jobs"),
        expr("sum(count * clicks) AS clicks"),
        expr("sum(count * conversions) AS conversions"),
        expr(f"ceil(count(*) / {_OUTCOMES_PER_CHUNK}) AS chunks"),
    )
    chunks = _chunk_outcomes(
        outcomes,
        totals.filter(col("jobs") >= min_jobs).select("publisher_id", "chunks"),
    )
    standard_errors = (
        _resample_totals(chunks, seed, replicates)
        .groupBy("publisher_id", "replicate")
        .agg(expr("sum(conversions) / sum(clicks) AS rate"))
        .groupBy("publisher_id")
        .agg(expr("round(stddev(rate), 12) AS standard_error"))
    )
    rates = totals.selectExpr(
        "* EXCEPT (chunks)", "conversions / clicks AS conversion_rate"
    )
    return rates.join(standard_errors, "publisher_id", "left")


def _chunk_outcomes(outcomes: DataFrame, chunk_counts: DataFrame) -> DataFrame:
    """Return one row per publisher and chunk, with its outcomes and the job count of each of the publisher's chunks."""
    chunks = (
        lookup_join(outcomes, chunk_counts, ["publisher_id"])
        .groupBy(
            "publisher_id", expr("pmod(xxhash64(clicks, conversions), chunks) AS chunk")
        )
        .agg(
            expr("sum(count) AS jobs"),
            expr(
                "sort_array(collect_list(array(clicks, conversions, count))) AS outcomes"
            ),
        )
    )
    layout = chunks.groupBy("publisher_id").agg(
        expr("sort_array(collect_list(array(chunk, jobs))) AS layout")
    )
    return chunks.drop("jobs").join(layout, "publisher_id")


def _resample_totals(chunks: DataFrame, seed: int, replicates: int) -> DataFrame:
    """Return click and conversion totals for each chunk and bootstrap replicate.

    A publisher's chunks use a shared seed to draw the same per-chunk sample sizes, then each resamples its own
    outcomes. This is exactly equivalent to one sample with replacement and needs no communication between chunks.
    """
    column_names = ["publisher_id", "replicate", "clicks", "conversions"]

    def resample_chunk(
        publisher_id: int, chunk: int, outcomes: list, layout: list
    ) -> pa.RecordBatch:
        shared_seed = [seed % 2**64, publisher_id % 2**64]
        shared_rng = np.random.default_rng(shared_seed)
        chunk_rng = np.random.default_rng([*shared_seed, chunk + 1])
        chunk_ids, job_counts = np.array(layout).T
        sample_sizes = shared_rng.multinomial(
            job_counts.sum(), job_counts / job_counts.sum(), replicates
        )
        clicks, conversions, counts = np.array(outcomes).T
        draws = chunk_rng.multinomial(
            sample_sizes[:, np.searchsorted(chunk_ids, chunk)], counts / counts.sum()
        )
        columns = [
            np.full(replicates, publisher_id),
            np.arange(replicates),
            draws @ clicks,
            draws @ conversions,
        ]
        return pa.record_batch(columns, column_names)

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield resample_chunk(**batch.slice(index, 1).to_pylist()[0])

    return chunks.mapInArrow(
        resample_batches, ", ".join(f"{name} bigint" for name in column_names)
    )
