"""Train and apply the models on the tables in a data directory. Each run stores its own model in shared storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.models import budget, conversion, forecast, fraud, recommend, segments
from hirefunnel.models.factors import FactorModel
from hirefunnel.session import new_work_dir
from hirefunnel.sources.datasets import read_dataset, read_jobs
from hirefunnel.sources.stored import StoredTable

HOLDOUT_START = datetime(2025, 3, 3, tzinfo=UTC)


def publisher_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's conversion lift, controlling for its job mix."""
    return conversion.compute_adjusted_lift(read_dataset(spark, data_dir, "tracking"))


def conversion_model(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """Model the expected applications from a job's clicks at a publisher, and score the days from `cut` onwards."""
    events = read_dataset(spark, data_dir, "tracking")
    return conversion.backtest_conversion_model(
        events, cut, new_work_dir(spark, "conversion-model")
    )


def application_quality_model(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """Model the probability that an application is marked qualified, and score the outcomes from `cut` onwards."""
    events = read_dataset(spark, data_dir, "tracking")
    return conversion.backtest_quality_model(
        events, cut, new_work_dir(spark, "quality-model")
    )


def publisher_click_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each publisher's hourly clicks for the week starting at `cut`."""
    events = read_dataset(spark, data_dir, "tracking")
    return forecast.backtest_click_forecast(
        events, cut, new_work_dir(spark, "click-forecast")
    )


def publisher_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """For each job, recommend three publishers that it had not used before `cut`."""
    events = read_dataset(spark, data_dir, "tracking")
    return recommend.backtest_recommendations(
        events, cut, new_work_dir(spark, "recommendations")
    )


def job_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster jobs into four segments by click time of day, so that jobs in a segment can share a bidding schedule."""
    centroid_table = StoredTable(
        spark, new_work_dir(spark, "segment-centres"), segments.CENTROID_SCHEMA
    )
    return segments.segment_jobs(
        read_dataset(spark, data_dir, "tracking"), centroid_table, seed
    )


def campaign_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each campaign's spend across its jobs and publishers to increase qualified applications."""
    model = FactorModel(spark, new_work_dir(spark, "yield-model"))
    return budget.allocate_budgets(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir), model
    )


def suspicious_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a traffic baseline, and score each job, publisher and day for signs of click fraud."""
    baseline_table = StoredTable(
        spark, new_work_dir(spark, "normal-traffic"), fraud.TRAFFIC_BASELINE_SCHEMA
    )
    return fraud.score_traffic(
        read_dataset(spark, data_dir, "tracking"), baseline_table
    )
