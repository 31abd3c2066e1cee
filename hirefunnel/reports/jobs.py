"""Job-level lifecycle reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit

from hirefunnel.functions.clock import (
    SECONDS_PER_DAY,
    EARLIEST_TIME,
    get_max_timestamp,
    utc_date,
    week_start,
    whole_periods_between,
)
from hirefunnel.operators.events import (
    click_spend,
    filter_dated_events,
    is_kind,
    filter_job_events,
)
from hirefunnel.operators.grouping import last_per_key, sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import (
    running_product,
    collapse_runs,
    running_sum,
    with_preceding_aggregates,
)
from hirefunnel.session import materialize

# Milestone event types in funnel order, each mapped to the column for its first occurrence.
MILESTONES = {
    "click": "first_click",
    "conversion": "first_conversion",
    "qualified": "first_qualified",
    "interview_scheduled": "first_interview",
}


def compute_spend_concentration(
    events: DataFrame, tier_percents: tuple[int, int] = (80, 95)
) -> DataFrame:
    """Rank jobs with positive spend and assign ABC tiers by the cumulative spend share of higher-ranked jobs."""
    job_spend = materialize(
        filter_job_events(events, "click")
        .groupBy("job_id")
        .agg(click_spend())
        .filter("spend > 0")
    )
    ranked = with_preceding_aggregates(
        job_spend,
        [],
        [desc("spend"), "job_id"],
        ahead=running_sum(lit(1)),
        held=running_sum(col("spend")),
    )
    tier_a_percent, tier_b_percent = tier_percents
    return ranked.withColumn(
        "everything", job_spend.agg(F.sum("spend")).scalar()
    ).selectExpr(
        "job_id",
        "spend",
        "ahead + 1 AS place",
        "(held + spend) / everything AS cumulative_share",
        f"CASE WHEN 100 * held < {tier_a_percent} * everything THEN 'A'"
        f" WHEN 100 * held < {tier_b_percent} * everything THEN 'B' ELSE 'C' END AS tier",
    )


def compute_funnel_milestones(events: DataFrame) -> DataFrame:
    """Return when each job reached each milestone in order, and its spend up to the first qualified application."""
    events = _filter_plausible_timestamps(events)
    milestone_times = _first_in_sequence(events, list(MILESTONES))
    qualified_times = milestone_times.filter("first_qualified IS NOT NULL").select(
        "job_id", "first_qualified"
    )
    costs = (
        lookup_join(events.filter(is_kind("click")), qualified_times, ["job_id"])
        .filter("ts <= first_qualified")
        .groupBy("job_id")
        .agg(F.sum("bid").alias("spend_to_qualified"))
    )
    stage_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in MILESTONES.values())
    )
    return milestone_times.withColumn("stages", stage_count).join(
        costs, "job_id", "left"
    )


def estimate_survival_curve(events: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of whole days from a job's first click to its first qualified application.

    Jobs that have not reached a qualified application are right-censored at the latest event timestamp.
    """
    events = _filter_plausible_timestamps(events)
    duration_counts = (
        _first_in_sequence(events, ["click", "qualified"])
        .withColumn(
            "until", coalesce("first_qualified", lit(get_max_timestamp(events, "ts")))
        )
        .groupBy(
            whole_periods_between("first_click", "until", SECONDS_PER_DAY)
            .cast("int")
            .alias("wait_days")
        )
        .agg(count("*").alias("jobs"), count("first_qualified").alias("reached"))
    )
    risk_table = with_preceding_aggregates(
        duration_counts, [], [desc("wait_days")], longer=running_sum(col("jobs"))
    ).selectExpr(
        "wait_days", "longer + jobs AS at_risk", "reached", "jobs - reached AS censored"
    )
    conditional_survival = expr("1 - reached / at_risk")
    curve = with_preceding_aggregates(
        risk_table,
        [],
        ["wait_days"],
        still_waiting=running_product(conditional_survival),
    )
    return curve.withColumn(
        "still_waiting", col("still_waiting") * conditional_survival
    )


def compute_application_backlog(events: DataFrame) -> DataFrame:
    """Return each job's end-of-day backlog of unscreened applications for days with applications or verdicts.

    A backlog floored at zero equals the running balance minus its running minimum (capped at zero), and each drop in
    that minimum counts as surplus verdicts. This replaces a day-by-day recurrence with two window aggregates.
    """
    date_window = "OVER (PARTITION BY job_id ORDER BY dates)"
    is_application = is_kind("conversion")
    return (
        filter_job_events(events, "conversion", "qualified", "unqualified")
        .filter("ts IS NOT NULL")
        .distinct()
        .groupBy("job_id", utc_date("ts").alias("dates"))
        .agg(
            count_if(is_application).alias("applications"),
            count_if(~is_application).alias("verdicts"),
        )
        .selectExpr("*", f"sum(applications - verdicts) {date_window} AS balance")
        .selectExpr("*", f"least(min(balance) {date_window}, 0) AS lowest")
        .selectExpr(
            "* EXCEPT (balance, lowest)",
            "balance - lowest AS backlog",
            f"lag(lowest, 1, 0) {date_window} - lowest AS surplus_verdicts",
        )
    )


def build_bid_periods(events: DataFrame) -> DataFrame:
    """Derive periods of constant bid for each job and publisher from click events."""
    placement_keys = ["job_id", "publisher_id"]
    click_counts = (
        filter_dated_events(events.filter("bid IS NOT NULL"), "click")
        .groupBy(*placement_keys, "ts", "bid")
        .count()
    )
    return collapse_runs(
        click_counts, placement_keys, ["ts", "bid"], ["bid"], weight=col("count")
    ).selectExpr(
        *placement_keys,
        "run_no AS period_no",
        "current.bid",
        "previous.bid AS previous_bid",
        "weight AS clicks",
        "valid_from",
        "valid_to",
    )


def build_campaign_periods(events: DataFrame) -> DataFrame:
    """Build each job's campaign history as a type 2 slowly changing dimension.

    Each day is assigned the most frequent campaign among the job's events, with ties broken by the latest event. An
    outlier event therefore starts a new period only if no other campaign has more events that day.
    """
    daily_campaign_counts = (
        _filter_plausible_timestamps(events)
        .filter("job_id <> 0 AND campaign_id <> 0")
        .groupBy("job_id", utc_date("ts").alias("dates"), "campaign_id")
        .agg(count("*").alias("events"), F.max("ts").alias("last_named"))
    )
    date_window = "OVER (PARTITION BY job_id ORDER BY dates)"
    return (
        last_per_key(
            daily_campaign_counts, ["job_id", "dates"], ["events", "last_named"]
        )
        .selectExpr("*", f"lag(campaign_id) {date_window} AS previous_campaign_id")
        .filter("NOT campaign_id <=> previous_campaign_id")
        .selectExpr(
            "job_id",
            f"bigint(row_number() {date_window}) AS period_no",
            "campaign_id",
            "previous_campaign_id",
            "dates AS valid_from",
            f"lead(dates) {date_window} AS valid_to",
        )
    )


def compute_cohort_decay(events: DataFrame) -> DataFrame:
    """Return weekly active jobs, clicks and spend for each cohort of jobs first clicked in the same week."""
    return (
        _filter_plausible_timestamps(events)
        .filter(is_kind("click"))
        .groupBy("job_id", week_start(utc_date("ts")).alias("week"))
        .agg(count("*").alias("clicks"), click_spend())
        .selectExpr("*", "min(week) OVER (PARTITION BY job_id) AS cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS age_weeks")
        )
        .agg(count("*").alias("active_jobs"), *sum_columns("clicks", "spend"))
        .selectExpr(
            "*", "max(active_jobs) OVER (PARTITION BY cohort_week) AS cohort_jobs"
        )
        .select(
            "cohort_week", "age_weeks", "cohort_jobs", "active_jobs", "clicks", "spend"
        )
        .selectExpr("*", "active_jobs / cohort_jobs AS active_share")
    )


def _filter_plausible_timestamps(events: DataFrame) -> DataFrame:
    return filter_dated_events(events.filter(col("ts") >= EARLIEST_TIME))


def _first_in_sequence(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Return each job's first timestamp for each event type at or after the previous milestone.

    Only jobs with the first event type are included. Each step is a lookup join and a min aggregation over one event
    type, which avoids sorting or collecting a job's events.
    """
    previous_column = MILESTONES[event_types[0]]
    milestone_times = materialize(
        events.filter(is_kind(event_types[0]))
        .groupBy("job_id")
        .agg(F.min("ts").alias(previous_column))
    )
    for event_type in event_types[1:]:
        first_times = (
            lookup_join(
                events.filter(is_kind(event_type)),
                milestone_times.select("job_id", previous_column),
                ["job_id"],
            )
            .filter(f"ts >= {previous_column}")
            .groupBy("job_id")
            .agg(F.min("ts").alias(MILESTONES[event_type]))
        )
        milestone_times = materialize(
            milestone_times.join(first_times, "job_id", "left")
        )
        previous_column = MILESTONES[event_type]
    return milestone_times
