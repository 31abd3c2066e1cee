"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.estimates import peers, sampling, sketches
from hirefunnel.session import new_work_dir
from hirefunnel.sources.datasets import read_dataset
from hirefunnel.sources.stored import StoredTable


def approx_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per publisher and day, then merge them to estimate distinct jobs per day, week and overall."""
    sketch_table = StoredTable(
        spark, new_work_dir(spark, "job-sketches"), sketches.JOB_SKETCH_SCHEMA
    )
    sketch_table.append(
        sketches.build_daily_job_sketches(read_dataset(spark, data_dir, "tracking"))
    )
    return sketches.estimate_active_jobs(sketch_table.read())


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles per publisher, to choose how long loads should wait for late data."""
    return sketches.estimate_ingest_lag(read_dataset(spark, data_dir, "topic_messages"))


def approx_heavy_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (job, publisher) pairs that account for at least 0.2% of each week's clicks."""
    return sketches.find_heavy_hitter_placements(
        read_dataset(spark, data_dir, "tracking")
    )


def approx_similar_jobs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Find five peers with a similar publisher mix for each job, to benchmark its performance against."""
    return peers.find_similar_jobs(read_dataset(spark, data_dir, "tracking"), seed)


def stratified_event_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of live events, stratified by publisher and funnel event type, for billing audits."""
    return sampling.draw_stratified_sample(
        read_dataset(spark, data_dir, "tracking_live"), per_stratum, seed
    )


def conversion_rate_uncertainty(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the standard error of each publisher's conversion rate, to avoid acting on random variation."""
    return sampling.bootstrap_conversion_rates(
        read_dataset(spark, data_dir, "tracking"), seed
    )
