"""Entry points that run each report on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.operators import funnel
from hirefunnel.reports import attribution, campaigns, companies, jobs, publishers
from hirefunnel.sources.datasets import read_dataset, read_jobs

REPORT_YEAR = 2025
REPORT_TIME_ZONE = "America/New_York"


def hourly_kind_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by hour, placement and event type, including non-funnel event types."""
    return funnel.aggregate_by_event_type(read_dataset(spark, data_dir, "tracking"))


def hourly_funnel_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly funnel with one row per grain and click-only spend, so that its measures are additive."""
    return funnel.aggregate_funnel_by_grain(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def company_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily funnel from clicks to qualified applications, with spend and cost."""
    return companies.build_daily_funnel(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def company_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's monthly bill per publisher, including clicks not yet loaded into the warehouse."""
    facts = read_dataset(spark, data_dir, "warehouse_facts")
    live_events = read_dataset(spark, data_dir, "tracking_live")
    return companies.build_monthly_statement(
        facts, live_events, read_jobs(spark, data_dir)
    )


def spend_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and funnel counts by job, group, campaign and company, with a grand total."""
    return companies.rollup_hierarchy(read_dataset(spark, data_dir, "warehouse_facts"))


def top_jobs_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three jobs per week by qualified applications."""
    return companies.rank_top_jobs(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def bid_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bid elasticity of daily clicks for each company."""
    return companies.estimate_bid_elasticity(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high or low spend for each campaign."""
    return campaigns.detect_spend_anomalies(read_dataset(spark, data_dir, "tracking"))


def campaign_spend_pacing(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report each campaign's daily spend for a year, with running totals and a seven-day moving average."""
    return campaigns.compute_spend_pacing(
        read_dataset(spark, data_dir, "tracking"), year
    )


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns connected by shared jobs, so that spend can be tracked across restructurings."""
    return campaigns.find_campaign_families(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publishers by volume, spend share, application quality and cost per qualified application."""
    return publishers.build_scorecard(read_dataset(spark, data_dir, "warehouse_facts"))


def publisher_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each publisher's week-over-week spend change into volume and price effects."""
    return publishers.compute_weekly_trend(
        read_dataset(spark, data_dir, "warehouse_facts")
    )


def local_time_profile(
    spark: SparkSession, data_dir: str, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Report each publisher's clicks and applications by weekday and hour in the advertiser's time zone."""
    return publishers.build_local_week_profile(
        read_dataset(spark, data_dir, "tracking"), time_zone
    )


def publisher_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of publishers on their shared jobs."""
    return publishers.compare_publisher_pairs(read_dataset(spark, data_dir, "tracking"))


def conversion_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each live application to the latest click on the same job and publisher within a day."""
    return attribution.attribute_last_click(
        read_dataset(spark, data_dir, "tracking_live")
    )


def publisher_shared_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each publisher's reported applications with its credit under linear multi-touch attribution."""
    return attribution.attribute_multi_touch(read_dataset(spark, data_dir, "tracking"))


def wasted_spend_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job and publisher pairs that keep accruing click spend without new applications."""
    return attribution.find_non_converting_placements(
        read_dataset(spark, data_dir, "tracking")
    )


def job_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs by spend and assign ABC tiers by cumulative spend share."""
    return jobs.compute_spend_concentration(read_dataset(spark, data_dir, "tracking"))


def job_funnel_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's milestone times from first click to interview, and spend to its first qualified application."""
    return jobs.compute_funnel_milestones(read_dataset(spark, data_dir, "tracking"))


def time_to_qualified_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of days to a job's first qualified application, accounting for right-censoring."""
    return jobs.estimate_survival_curve(read_dataset(spark, data_dir, "tracking"))


def screening_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily backlog of applications awaiting screening."""
    return jobs.compute_application_backlog(read_dataset(spark, data_dir, "tracking"))


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive periods of constant bid for each job and publisher from click events."""
    return jobs.build_bid_periods(read_dataset(spark, data_dir, "tracking"))


def job_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each job's campaign history from events, since the job dimension stores only the current campaign."""
    return jobs.build_campaign_periods(read_dataset(spark, data_dir, "tracking"))


def job_cohort_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how click activity decays with age for each weekly cohort of newly advertised jobs."""
    return jobs.compute_cohort_decay(read_dataset(spark, data_dir, "tracking"))
