"""Fact table maintenance. Each job is idempotent and rewrites only the affected date partitions, in one commit."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from hirefunnel.functions.clock import EARLIEST_TIME, utc_date
from hirefunnel.operators.dimension import get_job_owners
from hirefunnel.operators.facts import (
    COMPACT_FACT_SCHEMA,
    billed_spend,
    get_fact_watermark,
    aggregate_to_grain,
)
from hirefunnel.operators.funnel import (
    DEFAULT_SOURCE,
    PARTIAL_AGG_COLUMNS,
    build_hourly_facts,
    facts_to_partial_aggs,
    compute_partial_aggs,
)
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.plans.loads import get_events_after_watermark
from hirefunnel.schemas import FACT_COUNTS, GRAIN_SCHEMA
from hirefunnel.session import materialize
from hirefunnel.sources.fact_tables import FactTable
from hirefunnel.sources.protocols import Warehouse
from hirefunnel.sources.stored import StoredTable, collect_partition_dates

GRAIN_TOTALS_SCHEMA = {**GRAIN_SCHEMA, "spend_hour": "bigint", **FACT_COUNTS}


def compact_fact_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, COMPACT_FACT_SCHEMA, by="dates")


def compact_facts(facts: DataFrame, target: StoredTable) -> None:
    """Overwrite the target with the facts aggregated to one row per grain, dropping duplicates caused by retries."""
    target.replace(aggregate_to_grain(facts))


def backfill_dates(
    events: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Rebuild the partitions from `start_date` through `end_date` from the events. Dates without events end up empty.

    New rows are stamped with the warehouse's current watermark, so the next incremental load's start is unaffected.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    partition_dates = _date_range(start_date, end_date)
    start_ts = _start_of_day(start_date)
    events_in_range = events.filter(
        (col("ts") >= start_ts)
        & (col("ts") < start_ts + timedelta(days=len(partition_dates)))
    )
    watermark = warehouse.mark() or EARLIEST_TIME
    warehouse.replace(
        build_hourly_facts(events_in_range, jobs, watermark, source),
        partition_dates,
        mark=watermark.isoformat(),
    )


def repair_dates(
    events: DataFrame,
    jobs: DataFrame,
    warehouse: Warehouse,
    start_date: date | None = None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Reconcile facts with events up to the watermark, rebuild the mismatched dates, and return the differences.

    This catches what timestamp-based loading cannot: late events, corrections, and events double-counted by a poll.
    Counts and bid sums are compared per event type, regardless of duplicate jobs in the dimension. Events with null
    timestamps or from unset clocks are compared only if a load has included such events. The events must be complete,
    so after archiving, set `start_date` to a date after the last archived one.
    """
    watermark = warehouse.mark() or EARLIEST_TIME
    expected_events = events.filter(col("ts").isNull() | (col("ts") <= watermark))
    stored_facts = warehouse.read()
    if start_date:
        expected_events = expected_events.filter(col("ts") >= _start_of_day(start_date))
        stored_facts = stored_facts.filter(col("dates") >= start_date)
    differences = materialize(
        _apply_sign(compute_partial_aggs(expected_events), 1)
        .unionByName(_apply_sign(facts_to_partial_aggs(stored_facts), -1))
        .groupBy(*GRAIN_SCHEMA)
        .agg(
            *sum_columns(*PARTIAL_AGG_COLUMNS), expr("bool_or(is_stored) AS is_stored")
        )
        .groupBy("dates")
        .agg(
            expr(
                f"count_if({' OR '.join(f'{name} <> 0' for name in PARTIAL_AGG_COLUMNS)}) AS changed_grains"
            ),
            expr(f"sum({' + '.join(FACT_COUNTS)}) AS added_events"),
            F.sum("click_bids").alias("added_spend"),
            expr("bool_or(is_stored) AS is_stored"),
        )
        .filter(
            (col("changed_grains") > 0)
            & (col("is_stored") | (col("dates") > EARLIEST_TIME.date()))
        )
        .drop("is_stored")
    )
    if partition_dates := collect_partition_dates(differences, "dates"):
        event_date = utc_date("ts").cast("string")
        affected_events = expected_events.filter(
            event_date.isin(partition_dates)
            | (event_date.isNull() & lit(None in partition_dates))
        )
        warehouse.replace(
            build_hourly_facts(affected_events, jobs, watermark, source),
            partition_dates,
            mark=watermark.isoformat(),
        )
    return differences


def restate_companies(warehouse: FactTable, jobs: DataFrame) -> DataFrame:
    """Update each stored fact to its job's current company, if the job has one, and return a summary of the changes."""
    stale_totals = materialize(
        warehouse.read()
        .groupBy("job_id", col("company_id").alias("old_company_id"), "dates")
        .agg(count("*").alias("fact_rows"), billed_spend().alias("spend"))
        .join(
            get_job_owners(jobs).withColumnRenamed("company_id", "new_company_id"),
            "job_id",
        )
        .filter("new_company_id IS NOT NULL AND NOT old_company_id <=> new_company_id")
    )
    partition_dates = collect_partition_dates(stale_totals, "dates")
    if partition_dates:
        corrections = stale_totals.select("job_id", "new_company_id").distinct()
        corrected_facts = lookup_join(
            warehouse.read(partition_dates), corrections, ["job_id"], "left"
        )
        warehouse.replace(
            corrected_facts.withColumn(
                "company_id", coalesce("new_company_id", "company_id")
            ),
            partition_dates,
        )
    return stale_totals.groupBy("job_id", "old_company_id", "new_company_id").agg(
        *sum_columns("fact_rows", "spend"),
        F.min("dates").alias("first_date"),
        F.max("dates").alias("last_date"),
    )


class GrainTotalsTable:
    """Hourly totals with one row per grain, even when an hour spans two loads.

    Each row records the watermarks at which it was inserted and last updated.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            **GRAIN_TOTALS_SCHEMA,
            "inserted_at": "timestamp",
            "updated_at": "timestamp",
        }
        self.stored = StoredTable(spark, path, schema, by="dates")

    def mark(self) -> datetime:
        watermark_iso = self.stored.progress.get("mark")
        return datetime.fromisoformat(watermark_iso) if watermark_iso else EARLIEST_TIME

    def start_from(self, facts: DataFrame) -> None:
        """Initialize the totals and watermark from an append-only fact table."""
        watermark = get_fact_watermark(facts)
        self.stored.replace(
            _with_audit_timestamps(aggregate_to_grain(facts), watermark),
            mark=watermark.isoformat(),
        )

    def merge(self, events: DataFrame) -> None:
        """Merge events after the watermark into the grain totals, and advance the watermark in the same commit."""
        new_events, high_watermark = get_events_after_watermark(events, self.mark())
        if high_watermark is None:
            return
        deltas = materialize(
            compute_partial_aggs(new_events)
            .withColumnRenamed("click_bids", "spend_hour")
            .select(*GRAIN_TOTALS_SCHEMA)
        )
        partition_dates = collect_partition_dates(deltas, "dates")
        merged_totals = (
            self.stored.read(partition_dates)
            .unionByName(_with_audit_timestamps(deltas, high_watermark))
            .groupBy(*GRAIN_SCHEMA)
            .agg(
                *sum_columns("spend_hour", *FACT_COUNTS),
                F.min("inserted_at").alias("inserted_at"),
                F.max("updated_at").alias("updated_at"),
            )
        )
        self.stored.replace(
            merged_totals, partition_dates, mark=high_watermark.isoformat()
        )

    def read(self, changed_since: datetime) -> DataFrame:
        """Return all totals, with `merge_action` indicating how each row has changed since the given watermark."""
        merge_action = (
            when(col("inserted_at") > changed_since, "inserted")
            .when(col("updated_at") > changed_since, "updated")
            .otherwise("kept")
        )
        return self.stored.read().select(
            *GRAIN_TOTALS_SCHEMA, merge_action.alias("merge_action")
        )


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _apply_sign(partial_aggs: DataFrame, sign: int) -> DataFrame:
    """Multiply the aggregates by `sign`: 1 for expected values, -1 for stored values."""
    signed_exprs = (f"{sign} * {name} AS {name}" for name in PARTIAL_AGG_COLUMNS)
    return partial_aggs.selectExpr(
        *GRAIN_SCHEMA, *signed_exprs, f"{sign} < 0 AS is_stored"
    )


def _with_audit_timestamps(totals: DataFrame, watermark: datetime) -> DataFrame:
    return totals.withColumns(
        {"inserted_at": lit(watermark), "updated_at": lit(watermark)}
    )
