"""Company-level reports. Events are pre-aggregated by job before the dimension join to avoid skew from hot jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, expr, grouping_id, trunc

from hirefunnel.functions.clock import utc_date, week_start
from hirefunnel.operators.dimension import with_owner
from hirefunnel.operators.events import (
    REPORT_COUNT_COLUMNS,
    click_spend,
    filter_dated_events,
    kind_counts,
)
from hirefunnel.operators.facts import (
    get_fact_watermark,
    fact_totals,
    deduplicate_facts,
)
from hirefunnel.operators.grouping import sum_columns, top_n_per_key
from hirefunnel.schemas import FUNNEL_EVENT_TYPES

HIERARCHY = ("company_id", "campaign_id", "group_id", "job_id")

# Bid variation or elasticity below this threshold is treated as floating-point noise.
_EPSILON = 1e-9


def build_daily_funnel(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return funnel counts, spend, conversion rate and cost per qualified application by company and UTC date."""
    per_job = (
        filter_dated_events(events, *FUNNEL_EVENT_TYPES)
        .groupBy("job_id", utc_date("ts").alias("dates"))
        .agg(*kind_counts(), click_spend())
    )
    return (
        with_owner(per_job, jobs)
        .groupBy("company_id", "dates")
        .agg(
            count("*").alias("jobs"),
            *sum_columns(*REPORT_COUNT_COLUMNS.values(), "spend"),
        )
        .selectExpr(
            "*",
            "try_divide(conversions, clicks) AS conversion_rate",
            "try_divide(spend, qualified) AS cost_per_qualified",
        )
    )


def build_monthly_statement(
    facts: DataFrame, live_events: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Build each company's monthly bill per publisher from loaded clicks plus live clicks after the fact watermark."""
    loaded = deduplicate_facts(
        facts.filter("dates IS NOT NULL AND clicks > 0")
    ).selectExpr(
        "company_id",
        "trunc(dates, 'month') AS month_start",
        "publisher_id",
        "clicks AS loaded_clicks",
        "spend_hour AS loaded_spend",
    )
    pending = (
        filter_dated_events(
            live_events.filter(col("ts") > get_fact_watermark(facts)), "click"
        )
        .groupBy(
            "job_id",
            trunc(utc_date("ts"), "month").alias("month_start"),
            "publisher_id",
        )
        .agg(count("*").alias("pending_clicks"), F.sum("bid").alias("pending_spend"))
    )
    metric_columns = [
        "loaded_clicks",
        "loaded_spend",
        "pending_clicks",
        "pending_spend",
    ]
    return (
        loaded.unionByName(with_owner(pending, jobs), allowMissingColumns=True)
        .fillna(0, metric_columns)
        .groupBy("company_id", "month_start", "publisher_id")
        .agg(*sum_columns(*metric_columns))
        .selectExpr("*", "loaded_spend + pending_spend AS total_spend")
    )


def rollup_hierarchy(facts: DataFrame) -> DataFrame:
    """Roll up funnel counts, spend and publisher counts at each `depth`, from the grand total (0) to the job (4)."""
    leaf_totals = (
        deduplicate_facts(facts).groupBy(*HIERARCHY, "publisher_id").agg(*fact_totals())
    )
    sum_exprs = sum_columns(*REPORT_COUNT_COLUMNS.values(), "spend")
    grouping_sets = [
        ["publisher_id", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    return (
        leaf_totals.groupingSets(grouping_sets, "publisher_id", *HIERARCHY)
        .agg((len(HIERARCHY) - bit_count(grouping_id())).alias("depth"), *sum_exprs)
        .groupBy("depth", *HIERARCHY)
        .agg(*sum_exprs, count("*").alias("publishers"))
    )


def rank_top_jobs(events: DataFrame, jobs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each company's weekly `top_n` jobs by qualified applications, breaking ties by lower spend."""
    weekly_totals = (
        filter_dated_events(events, "click", "qualified")
        .groupBy("job_id", week_start(utc_date("ts")).alias("week_start"))
        .agg(*kind_counts("qualified", "click"), click_spend())
        .filter("qualified > 0")
    )
    company_jobs = with_owner(weekly_totals, jobs).filter("company_id IS NOT NULL")
    top_jobs = top_n_per_key(
        company_jobs,
        ["company_id", "week_start"],
        [desc("qualified"), "spend", "job_id"],
        top_n,
    )
    return top_jobs.select(
        "company_id", "week_start", "place", "job_id", "qualified", "clicks", "spend"
    )


def estimate_bid_elasticity(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate each company's bid elasticity by regressing log daily clicks on log mean bid with job fixed effects."""
    job_days = (
        filter_dated_events(events.filter("bid > 0"), "click")
        .groupBy("job_id", utc_date("ts"))
        .agg(expr("ln(avg(bid)) AS x"), expr("ln(count(*)) AS y"))
    )
    per_job = job_days.groupBy("job_id").agg(
        count("*").alias("observations"),
        expr("regr_sxy(y, x) AS sxy"),
        expr("regr_sxx(y, x) AS sxx"),
    )
    return (
        with_owner(per_job, jobs)
        .filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(count("*").alias("jobs"), *sum_columns("observations", "sxy", "sxx"))
        .selectExpr(
            "company_id",
            "jobs",
            "observations",
            f"CASE WHEN sxx < {_EPSILON} THEN NULL WHEN abs(sxy / sxx) < {_EPSILON} THEN 0"
            " ELSE sxy / sxx END AS elasticity",
        )
    )
