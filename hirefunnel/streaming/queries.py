"""Entry points that run the streaming jobs on the datasets in a data directory.

Each function replays a dataset to its job in several micro-batches, waits until all are processed, and returns the
job's output table. All state is stored in a new work directory under the shared directory.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.operators.facts import billed_spend, get_latest_job_owners
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.schemas import FACT_COUNTS, JOB_SCHEMA
from hirefunnel.session import new_work_dir
from hirefunnel.sources.database import create_empty_warehouse
from hirefunnel.sources.datasets import read_dataset, read_jobs
from hirefunnel.sources.fact_tables import FactTable, LiveFactTable
from hirefunnel.sources.footprint import DATE_HOUR_SCHEMA
from hirefunnel.sources.locations import read_job_dimension, stream_events
from hirefunnel.sources.replay import replay_by_arrival, stream_dataset
from hirefunnel.sources.stored import StoredTable
from hirefunnel.streaming import alerts, counters, sessions, topic_watch

ROLLOVER_AT = datetime(2025, 3, 10, tzinfo=UTC)


def stream_company_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live counters of clicks, conversions and spend per company and day."""
    folder = new_work_dir(spark, "company-spend")
    table = counters.company_spend_table(spark, f"{folder}/counters")
    events = _stream_live_events(spark, data_dir, folder)
    jobs_reader = partial(read_jobs, spark, data_dir)
    counters.count_company_spend(events, jobs_reader, table, folder).awaitTermination()
    return table.read()


def stream_current_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of the current bid for each job and publisher."""
    folder = new_work_dir(spark, "current-bids")
    table = counters.current_bid_table(spark, f"{folder}/bids")
    counters.track_current_bids(
        _stream_live_events(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read().drop("click_key")


def stream_trending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five most clicked jobs per one-hour window, sliding every 15 minutes."""
    folder = new_work_dir(spark, "trending-jobs")
    table = counters.leaderboard_table(spark, f"{folder}/leaderboard")
    counters.rank_trending_jobs(
        _stream_live_events(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read().drop(*DATE_HOUR_SCHEMA)


def stream_job_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per job and publisher with a 30-minute inactivity gap."""
    folder = new_work_dir(spark, "job-sessions")
    table = sessions.SessionTable(spark, f"{folder}/sessions")
    sessions.track_sessions(
        _stream_live_events(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read()


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a campaign's daily spend first reaches 50, 500 and 5,000."""
    folder = new_work_dir(spark, "budget-alerts")
    table = alerts.budget_alert_table(spark, f"{folder}/alerts")
    alerts.watch_budgets(
        _stream_live_events(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read()


def stream_unbacked_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions that have no click on the same job and publisher in the preceding 30 minutes."""
    folder = new_work_dir(spark, "unbacked-conversions")
    table = alerts.unbacked_conversion_table(spark, f"{folder}/unbacked")
    alerts.watch_conversions(
        _stream_live_events(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read().drop(*DATE_HOUR_SCHEMA)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly funnel per job directly from the topic, excluding redelivered and untimely messages."""
    folder = new_work_dir(spark, "hourly-funnel")
    table = topic_watch.hourly_funnel_table(spark, f"{folder}/funnel")
    replay_by_arrival(
        spark,
        data_dir,
        f"{folder}/input",
        lambda messages: topic_watch.count_hourly_funnel(messages, table, folder),
    )
    return table.read().drop("dates")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic in ten-minute windows for rejected, undated, late and future-dated messages."""
    folder = new_work_dir(spark, "feed-health")
    table = topic_watch.feed_health_table(spark, f"{folder}/health")
    topic_watch.watch_feed_health(
        _stream_topic_messages(spark, data_dir, folder), table, folder
    ).awaitTermination()
    return table.read().drop("dates")


def stream_publisher_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when a publisher's tracker is inactive for more than three hours, and when it resumes."""
    folder = new_work_dir(spark, "publisher-silence")
    table = topic_watch.silence_table(spark, f"{folder}/silences")
    replay_by_arrival(
        spark,
        data_dir,
        f"{folder}/input",
        lambda messages: topic_watch.watch_publisher_silence(messages, table, folder),
    )
    return table.read()


def _stream_live_events(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "tracking_live", f"{folder}/input")


def _stream_topic_messages(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    return stream_dataset(spark, data_dir, "topic_messages", f"{folder}/input")
