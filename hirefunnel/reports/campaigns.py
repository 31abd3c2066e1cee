"""Campaign-level reports. Window partitions hold one row per day, so their size is bounded by the date range."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from hirefunnel.functions.clock import utc_date
from hirefunnel.operators.components import connected_components
from hirefunnel.operators.events import click_spend, filter_dated_events
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize


def aggregate_daily_spend(events: DataFrame) -> DataFrame:
    """Aggregate clicks and spend by campaign and UTC date. Dates without clicks are omitted."""
    return (
        filter_dated_events(events, "click")
        .groupBy("campaign_id", utc_date("ts").alias("dates"))
        .agg(count("*").alias("clicks"), F.sum("bid").alias("spend"))
    )


def detect_spend_anomalies(
    events: DataFrame, min_days: int = 7, mad_threshold: float = 5
) -> DataFrame:
    """Return days when a campaign's spend is more than `mad_threshold` median absolute deviations from its median."""
    campaign_window = "OVER (PARTITION BY campaign_id)"
    return (
        aggregate_daily_spend(events)
        .selectExpr(
            "*",
            f"median(spend) {campaign_window} AS median_spend",
            f"count(*) {campaign_window} AS days",
        )
        .selectExpr(
            "*",
            f"median(abs(spend - median_spend)) {campaign_window} AS median_deviation",
        )
        .filter(
            f"days >= {min_days} AND abs(spend - median_spend) > {mad_threshold} * median_deviation"
        )
        .selectExpr(
            "* EXCEPT (clicks, days)",
            "try_divide(spend - median_spend, median_deviation) AS score",
        )
    )


def compute_spend_pacing(events: DataFrame, year: int) -> DataFrame:
    """Return each campaign's zero-filled daily spend and running totals from its first to its last click in `year`."""
    start, end = (
        datetime(boundary_year, 1, 1, tzinfo=UTC) for boundary_year in (year, year + 1)
    )
    date_window = "PARTITION BY campaign_id ORDER BY dates"
    daily_spend = (
        aggregate_daily_spend(events.filter((col("ts") >= start) & (col("ts") < end)))
        .selectExpr(
            "*",
            f"coalesce(datediff(lead(dates) OVER ({date_window}), dates), 1) - 1 AS quiet_days",
        )
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS later")
        .selectExpr(
            "campaign_id",
            "dates + later AS dates",
            "IF(later = 0, clicks, 0) AS clicks",
            "IF(later = 0, spend, 0) AS spend",
        )
    )
    return daily_spend.selectExpr(
        "*",
        f"sum(spend) OVER ({date_window}) AS cumulative_spend",
        "sum(spend) OVER (PARTITION BY campaign_id, month(dates) ORDER BY dates) AS month_to_date_spend",
        f"sum(spend) OVER ({date_window} ROWS 6 PRECEDING) / 7 AS seven_day_average",
    )


def find_campaign_families(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each campaign's family (the connected component of campaigns sharing jobs), with its size and spend.

    Each of a job's campaigns gets one edge to the job's lowest campaign ID, which avoids generating all pairs.
    Job ID 0 represents unknown jobs: its clicks count toward spend, but it creates no edges.
    """
    job_campaigns = materialize(
        events.select("job_id", "campaign_id", "custom_track", "bid")
        .unionByName(jobs.select("job_id", "campaign_id"), allowMissingColumns=True)
        .filter("job_id IS NOT NULL AND campaign_id <> 0")
        .groupBy("job_id", "campaign_id")
        .agg(click_spend())
    )
    min_campaign_ids = (
        job_campaigns.filter("job_id <> 0")
        .groupBy("job_id")
        .agg(F.min("campaign_id").alias("home"))
    )
    edges = materialize(
        lookup_join(job_campaigns, min_campaign_ids, ["job_id"], "left")
        .groupBy("campaign_id", "home")
        .agg(expr("count_if(campaign_id = home) AS jobs"), *sum_columns("spend"))
    )
    components = connected_components(
        edges.select("campaign_id", "home")
    ).withColumnRenamed("node", "campaign_id")
    campaigns = materialize(
        edges.groupBy("campaign_id")
        .agg(*sum_columns("jobs", "spend"), count("home").alias("homes"))
        .filter("homes > 0")
        .join(components, "campaign_id", "left")
        .withColumn("family_id", coalesce("root", "campaign_id"))
    )
    family_totals = campaigns.groupBy("family_id").agg(
        count("*").alias("family_campaigns"),
        F.sum("jobs").alias("family_jobs"),
        F.sum("spend").alias("family_spend"),
    )
    return lookup_join(campaigns, family_totals, ["family_id"]).select(
        "campaign_id", *family_totals.columns
    )
