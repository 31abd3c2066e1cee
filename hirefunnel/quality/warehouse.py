"""Data quality checks for warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hirefunnel.functions.clock import utc_date, whole_periods_between
from hirefunnel.operators.events import filter_dated_events
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.ordered import running_max, with_preceding_aggregates
from hirefunnel.schemas import (
    FACT_SCHEMA,
    FACT_COUNTS,
    GRAIN_SCHEMA,
    FUNNEL_EVENT_TYPES,
)
from hirefunnel.session import materialize

_LOAD_TIMESTAMP_COLUMN = "latest_modified_time"


def audit_load_history(facts: DataFrame) -> DataFrame:
    """Return audit metrics for each load.

    Reports the row and grain counts, duplicate rows, grains already seen in earlier loads, rows without a company
    and seconds since the previous load.
    """
    per_grain = materialize(
        facts.groupBy(*FACT_SCHEMA)
        .agg(count("*").alias("copies"))
        .groupBy(*GRAIN_SCHEMA, _LOAD_TIMESTAMP_COLUMN)
        .agg(
            expr("sum(copies) AS fact_rows"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr("sum(IF(company_id IS NULL, copies, 0)) AS rows_without_company"),
        )
    )
    first_loads = per_grain.groupBy(*GRAIN_SCHEMA).agg(
        F.min(_LOAD_TIMESTAMP_COLUMN).alias(_LOAD_TIMESTAMP_COLUMN)
    )
    new_grain_counts = first_loads.groupBy(_LOAD_TIMESTAMP_COLUMN).agg(
        count("*").alias("opened")
    )
    loads = per_grain.groupBy(_LOAD_TIMESTAMP_COLUMN).agg(
        *sum_columns("fact_rows", "repeated_rows", "rows_without_company"),
        count("*").alias("grains"),
    )
    return (
        with_preceding_aggregates(
            loads,
            [],
            [_LOAD_TIMESTAMP_COLUMN],
            previous=running_max(col(_LOAD_TIMESTAMP_COLUMN)),
        )
        .join(new_grain_counts, _LOAD_TIMESTAMP_COLUMN, "left")
        .select(
            _LOAD_TIMESTAMP_COLUMN,
            "fact_rows",
            "repeated_rows",
            "grains",
            expr("grains - coalesce(opened, 0) AS continued_grains"),
            "rows_without_company",
            whole_periods_between("previous", _LOAD_TIMESTAMP_COLUMN).alias(
                "seconds_since_previous"
            ),
        )
    )


def reconcile_load(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile funnel event counts and bid totals between the source and the fact table for each UTC date.

    Counts differ when a duplicate job ID causes join fan-out. Bids also differ when event types share a fact row.
    """
    source_totals = filter_dated_events(events, *FUNNEL_EVENT_TYPES).groupBy(
        utc_date("ts").alias("dates")
    )
    source_totals = source_totals.agg(
        count("*").alias("source_events"), F.sum("bid").alias("source_bids")
    )
    loaded_totals = facts.filter("dates IS NOT NULL").groupBy("dates")
    loaded_totals = loaded_totals.agg(
        count("*").alias("fact_rows"),
        expr(f"sum({' + '.join(FACT_COUNTS)}) AS fact_events"),
        F.sum("spend_hour").alias("fact_bids"),
    )
    joined_totals = source_totals.join(loaded_totals, "dates", "full").fillna(0)
    return joined_totals.selectExpr(
        "*", "source_events = fact_events AND source_bids = fact_bids AS balanced"
    )
