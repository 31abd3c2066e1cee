"""Read the append-only fact table without double counting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hirefunnel.functions.arithmetic import mean_to_cents
from hirefunnel.functions.clock import EARLIEST_TIME, get_max_timestamp
from hirefunnel.operators.events import REPORT_COUNT_COLUMNS
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.schemas import FACT_SCHEMA, FACT_COUNTS, FUNNEL_COUNTS, GRAIN_SCHEMA

COMPACT_FACT_SCHEMA = {
    name: sql_type for name, sql_type in FACT_SCHEMA.items() if name != "sources"
}


def get_fact_watermark(facts: DataFrame) -> datetime:
    """Return the high-water mark: the latest load timestamp, or `EARLIEST_TIME` if there is none."""
    return get_max_timestamp(facts, "latest_modified_time") or EARLIEST_TIME


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Drop the exact duplicates left by retried loads."""
    return facts.distinct()


def billed_spend() -> Column:
    """Return the click spend aggregate. Rows without clicks hold bids for other event types, which are not billed."""
    return expr("sum(IF(clicks > 0, spend_hour, 0))")


def fact_totals() -> list[Column]:
    """Return aggregates for the four counts, aliased to their report column names, and for `spend`."""
    counts = [
        expr(f"sum({count_col}) AS {REPORT_COUNT_COLUMNS[event_type]}")
        for event_type, count_col in FUNNEL_COUNTS.items()
    ]
    return [*counts, billed_spend().alias("spend")]


def aggregate_to_grain(facts: DataFrame) -> DataFrame:
    """Aggregate facts across event types and loads to one row per grain key."""
    return (
        deduplicate_facts(facts)
        .groupBy(*GRAIN_SCHEMA)
        .agg(
            billed_spend().alias("spend_hour"),
            *sum_columns(*FACT_COUNTS),
            F.max("latest_modified_time").alias("latest_modified_time"),
            _latest_company_id(),
        )
        .withColumn("bid_set", mean_to_cents("spend_hour", "clicks"))
        .select(*COMPACT_FACT_SCHEMA)
    )


def get_latest_job_owners(facts: DataFrame) -> DataFrame:
    """Build a job table with each job's owner as of its latest load. Campaign and group are null."""
    owners = facts.groupBy(col("job_id").alias("id")).agg(_latest_company_id())
    return owners.selectExpr(
        "*", "bigint(NULL) AS group_id", "bigint(NULL) AS campaign_id"
    )


def _latest_company_id() -> Column:
    """Return an aggregate for the minimum `company_id` in the latest load.

    Bitwise NOT reverses the id's sort order and keeps null lowest, so one `max` finds both the load and the company.
    """
    return expr(
        "~max(struct(latest_modified_time, ~company_id AS inverted)).inverted AS company_id"
    )
