"""The hourly funnel: event counts and bids per job, hour, publisher, campaign and group (the grain)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hirefunnel.functions.arithmetic import mean_to_cents
from hirefunnel.functions.clock import utc_date, utc_hour
from hirefunnel.operators.dimension import with_listed_companies, with_owner
from hirefunnel.operators.events import fill_unknown, filter_job_events
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.schemas import (
    FACT_SCHEMA,
    FACT_COUNTS,
    FUNNEL_COUNTS,
    GRAIN_SCHEMA,
    FUNNEL_EVENT_TYPES,
    conform_to_schema,
)

# Default event store name written to the `sources` column of the facts.
DEFAULT_SOURCE = "Cassandra"

# Partial aggregates hold the count and bid sum of each funnel event type per grain key. Unlike facts, they are additive.
PARTIAL_AGG_COLUMNS = (
    *FACT_COUNTS,
    *(f"{event_type}_bids" for event_type in FUNNEL_EVENT_TYPES),
)
HAS_EVENTS = f"{' + '.join(FACT_COUNTS)} > 0"


def with_grain_columns(events: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and add the UTC `dates` and `hours`, which are null for events without a timestamp."""
    return fill_unknown(events).withColumns(
        {"dates": utc_date("ts"), "hours": utc_hour("ts")}
    )


def aggregate_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Compute the count, bid sum and mean bid per event type and grain key, restricted to `event_types` if given."""
    return (
        with_grain_columns(
            filter_job_events(events, *event_types).filter("custom_track IS NOT NULL")
        )
        .groupBy("custom_track", *GRAIN_SCHEMA)
        .agg(count("*").alias("events"), F.sum("bid").alias("spend_hour"))
        .withColumn("bid_set", mean_to_cents("spend_hour", "events"))
    )


def compute_partial_aggs(events: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate funnel events in one scan and one shuffle. Events whose `weight` column is -1 are retractions."""
    grouped = with_grain_columns(
        filter_job_events(events, *FUNNEL_EVENT_TYPES)
    ).groupBy(*GRAIN_SCHEMA)
    return grouped.agg(*partial_agg_exprs(weight), F.max("ts").alias("newest_ts"))


def partial_agg_exprs(weight: str) -> list[Column]:
    agg_exprs = []
    for event_type, count_col in FUNNEL_COUNTS.items():
        agg_exprs.append(
            expr(f"sum(IF(custom_track = '{event_type}', {weight}, 0)) AS {count_col}")
        )
        agg_exprs.append(
            expr(
                f"sum(IF(custom_track = '{event_type}', bigint(bid) * {weight}, 0)) AS {event_type}_bids"
            )
        )
    return agg_exprs


def merge_partial_aggs(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per grain key."""
    return partial_aggs.groupBy(*GRAIN_SCHEMA).agg(
        *sum_columns(*PARTIAL_AGG_COLUMNS), F.max("newest_ts").alias("newest_ts")
    )


def partial_aggs_to_facts(
    partial_aggs: DataFrame,
    jobs: DataFrame,
    load_ts: Column,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Convert partial aggregates to warehouse facts, timestamped with `load_ts` and enriched with the company."""
    with_metadata = partial_aggs.withColumns(
        {"sources": lit(source), "latest_modified_time": load_ts}
    )
    return conform_to_schema(
        with_listed_companies(
            build_fact_rows(with_metadata, "sources", "latest_modified_time"), jobs
        ),
        FACT_SCHEMA,
    )


def build_fact_rows(partial_aggs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand partial aggregates into fact rows with the grain, price, counts and `passthrough_cols`.

    Each grain key yields one row per distinct price (bid mean and sum) among its event types, so one to four rows.
    If the date is null there is no shared hour, so each event type gets its own row. A partial aggregate whose
    events were all retracted yields a row with zero counts.
    """
    prices = {
        f"{event_type}_price": expr(
            f"IF({count_col} > 0, struct({event_type}_mean AS bid_set, {event_type}_bids AS spend_hour,"
            f" IF(dates IS NULL, '{event_type}', '') AS only_for), NULL)"
        )
        for event_type, count_col in FUNNEL_COUNTS.items()
    }
    return (
        partial_aggs.withColumns(
            {
                f"{event_type}_mean": mean_to_cents(f"{event_type}_bids", count_col)
                for event_type, count_col in FUNNEL_COUNTS.items()
            }
        )
        .withColumns(prices)
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(prices)}))) AS price"
        )
        .filter(f"price IS NOT NULL OR NOT {HAS_EVENTS}")
        .selectExpr(
            *GRAIN_SCHEMA,
            "price.bid_set",
            "price.spend_hour",
            *(
                f"IF({event_type}_price = price, {count_col}, 0) AS {count_col}"
                for event_type, count_col in FUNNEL_COUNTS.items()
            ),
            *passthrough_cols,
        )
    )


def facts_to_partial_aggs(facts: DataFrame) -> DataFrame:
    """Invert `partial_aggs_to_facts`, returning one partial aggregate per grain key and load.

    Within a load, an event type appears in one row per grain key, duplicated if the job has several dimension rows.
    """
    agg_exprs = []
    for event_type, count_col in FUNNEL_COUNTS.items():
        agg_exprs.append(expr(f"max({count_col}) AS {count_col}"))
        agg_exprs.append(
            expr(
                f"coalesce(max(IF({count_col} > 0, spend_hour, NULL)), 0) AS {event_type}_bids"
            )
        )
    return facts.groupBy(
        *GRAIN_SCHEMA, col("latest_modified_time").alias("newest_ts")
    ).agg(*agg_exprs)


def build_hourly_facts(
    events: DataFrame,
    jobs: DataFrame,
    load_ts: datetime | None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Build the fact rows that one load of these events appends to the warehouse."""
    return partial_aggs_to_facts(
        compute_partial_aggs(events), jobs, lit(load_ts), source
    )


def aggregate_funnel_by_grain(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate the funnel to one row per grain key, with bid and spend from clicks only, so it is safe to sum."""
    return with_owner(
        compute_partial_aggs(events.filter("ts IS NOT NULL")), jobs
    ).select(
        *GRAIN_SCHEMA,
        mean_to_cents("click_bids", "clicks").alias("bid_set"),
        col("click_bids").alias("spend_hour"),
        *FACT_COUNTS,
        "company_id",
    )
