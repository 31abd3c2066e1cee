"""Data quality audits for tracking events and the job dimension they reference."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, translate, trim, when

from hirefunnel.functions.clock import (
    EARLIEST_TIME,
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
)
from hirefunnel.operators.domains import value_counts
from hirefunnel.operators.events import fill_unknown, is_kind, filter_job_events
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import with_row_index
from hirefunnel.schemas import FUNNEL_EVENT_TYPES
from hirefunnel.session import materialize


def count_events_by_drop_reason(events: DataFrame) -> DataFrame:
    """Count each publisher's events by outcome: included in the dated hourly facts, or the reason for exclusion."""
    normalized_type = translate(
        trim("custom_track"), string.ascii_uppercase, string.ascii_lowercase
    )
    outcome = (
        when(isnull("job_id"), "no_job")
        .when(isnull("custom_track"), "no_kind")
        .when(
            is_kind(*FUNNEL_EVENT_TYPES), expr("IF(ts IS NULL, 'no_time', 'measured')")
        )
        .when(normalized_type.isin(*FUNNEL_EVENT_TYPES), "misspelled_kind")
        .otherwise("other_kind")
    )
    return (
        fill_unknown(events)
        .groupBy("publisher_id", outcome.alias("outcome"))
        .agg(count("*").alias("events"), F.sum("bid").alias("bid_total"))
        .selectExpr(
            "*", "events / sum(events) OVER (PARTITION BY publisher_id) AS event_share"
        )
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Return exact counts of nulls, zeros, distinct values and first-seen values per UTC date and column."""
    counts = value_counts(
        events.filter("ts IS NOT NULL").withColumn("dates", utc_date("ts")), "dates"
    )
    return (
        counts.selectExpr(
            "*",
            "min(dates) OVER (PARTITION BY column_name, column_value) AS first_date",
        )
        .groupBy("dates", "column_name")
        .agg(
            expr("sum(events) AS events"),
            expr("sum(IF(column_value IS NULL, events, 0)) AS null_values"),
            expr("sum(IF(column_value IN ('0', ''), events, 0)) AS zero_values"),
            expr("count(column_value) AS distinct_values"),
            expr(
                "count_if(column_value IS NOT NULL AND dates = first_date) AS new_values"
            ),
            expr("max(IF(column_value IS NULL, 0, events)) AS top_value_events"),
        )
    )


def detect_outages(events: DataFrame, min_expected: float = 20) -> DataFrame:
    """Find consecutive full hours in which a publisher sent no events but at least `min_expected` were expected.

    Expected volume is the other publishers' traffic in those hours, scaled by the publisher's baseline ratio to them
    at that hour of day. This avoids false positives from its own nightly lows or from overall weekend dips. Detection
    uses a baseline that excludes the gap being tested, and the loss estimate uses one that excludes all outages.
    `resumed_at` is null if the outage lasts until the end of the other publishers' traffic.
    """
    hourly_counts = materialize(
        events.filter((col("publisher_id") != 0) & (col("ts") >= EARLIEST_TIME))
        .groupBy("publisher_id", time_bucket("ts", SECONDS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("events"))
    )
    # Index only hours with traffic so that a far-future timestamp cannot explode into a huge range of empty hours.
    hourly_totals = hourly_counts.groupBy("hour").agg(F.sum("events").alias("everyone"))
    hourly_totals = materialize(with_row_index(hourly_totals, [], ["hour"], "step"))
    over_publisher = "OVER (PARTITION BY publisher_id ORDER BY hour)"
    next_step = f"coalesce(lead(step) {over_publisher}, {hourly_totals.count()})"
    gap_filled = (
        lookup_join(hourly_counts, hourly_totals, ["hour"])
        .selectExpr(
            "*",
            f"lead(hour) {over_publisher} AS next_active",
            f"{next_step} - 1 AS last_step",
        )
        .selectExpr("*", "posexplode(sequence(step, last_step)) AS (later, each_step)")
        .selectExpr(
            "publisher_id",
            "hour AS last_active",
            "next_active",
            "each_step AS step",
            "IF(later = 0, events, 0) AS own",
        )
    )
    hour_of_day_window = "PARTITION BY publisher_id, hour % 24"
    gap_window = "PARTITION BY publisher_id, last_active"
    detection_estimate = f"try_divide(everyone * all_own, all_others - sum(everyone) OVER ({hour_of_day_window}, last_active))"
    loss_estimate = f"try_divide(everyone * all_own, all_others - sum(everyone) OVER ({hour_of_day_window}))"
    return (
        lookup_join(gap_filled, hourly_totals, ["step"])
        .withColumn("all_own", expr(f"double(sum(own) OVER ({hour_of_day_window}))"))
        .withColumn(
            "all_others", expr(f"sum(everyone - own) OVER ({hour_of_day_window})")
        )
        .filter("own = 0")
        .withColumn("due", expr(detection_estimate))
        .withColumn("due_in_gap", expr(f"round(sum(due) OVER ({gap_window}), 6)"))
        .filter(col("due_in_gap") >= min_expected)
        .withColumn("lost", expr(f"coalesce({loss_estimate}, due)"))
        .groupBy("publisher_id", "last_active", "next_active")
        .agg(F.max("hour").alias("last_silent"), F.sum("lost").alias("expected_events"))
        .selectExpr(
            "publisher_id",
            f"timestamp_seconds((last_active + 1) * {SECONDS_PER_HOUR}) AS silent_from",
            f"timestamp_seconds(next_active * {SECONDS_PER_HOUR}) AS resumed_at",
            "coalesce(next_active - 1, last_silent) - last_active AS silent_hours",
            "expected_events",
        )
    )


def audit_job_dimension(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Report whether each job in either table has exactly one dimension row with an owner, and count event mismatches.

    The tables are unioned and aggregated by job, attribute and value, which avoids a join.
    """
    event_attributes = filter_job_events(events).selectExpr(
        "job_id",
        "stack(2, 'campaign', campaign_id, 'group', group_id) AS (attribute, id)",
        "1 AS events",
        "0 AS listings",
    )
    dimension_attributes = jobs.selectExpr(
        "job_id",
        "stack(3, 'campaign', campaign_id, 'group', group_id, 'company', company_id) AS (attribute, id)",
        "0 AS events",
        "1 AS listings",
    )
    job_stats = (
        event_attributes.unionByName(dimension_attributes)
        .groupBy("job_id", "attribute", "id")
        .agg(*sum_columns("events", "listings"))
        .selectExpr("*", "IF(id <> 0 AND listings = 0, events, 0) AS unlisted")
        .groupBy("job_id")
        .agg(
            expr("sum(IF(attribute = 'company', listings, 0)) AS dimension_rows"),
            expr("count_if(attribute = 'company' AND id IS NOT NULL) AS companies"),
            expr("sum(IF(attribute = 'campaign', events, 0)) AS events"),
            expr("sum(IF(attribute = 'campaign', unlisted, 0)) AS other_campaign"),
            expr("sum(IF(attribute = 'group', unlisted, 0)) AS other_group"),
        )
    )
    return job_stats.selectExpr(
        "job_id",
        "dimension_rows",
        "companies",
        "events",
        "IF(dimension_rows = 0, 0, other_campaign) AS campaign_mismatches",
        "IF(dimension_rows = 0, 0, other_group) AS group_mismatches",
        "CASE WHEN dimension_rows = 0 THEN 'unknown' WHEN dimension_rows > 1 THEN 'repeated'"
        " WHEN companies = 0 THEN 'no_company' WHEN events = 0 THEN 'idle' ELSE 'ok' END AS status",
    )
