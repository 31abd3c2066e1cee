"""Entry points that run the batch jobs on the tables in a data directory.

Each function runs its job against new tables in the shared directory, leaves its input unchanged, and reads back and
returns the job's output.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from hirefunnel.functions.clock import get_max_timestamp, utc_date
from hirefunnel.operators.facts import get_fact_watermark
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.messages import (
    complete_partial_events,
    parse_valid_events,
    decode_message_value,
    with_event_fields,
)
from hirefunnel.plans import (
    event_upkeep,
    fact_upkeep,
    feed,
    loads,
    offboarding,
    recovery,
)
from hirefunnel.plans.change_feed import ChangeFeed
from hirefunnel.plans.settlement import Settlement
from hirefunnel.plans.star_schema import StarSchema
from hirefunnel.plans.synthetic import sample_events
from hirefunnel.schemas import EVENT_SCHEMA, FACT_SCHEMA, JOB_SCHEMA
from hirefunnel.session import materialize, new_work_dir
from hirefunnel.sources.database import create_empty_warehouse
from hirefunnel.sources.datasets import as_job_dimension, read_dataset, read_jobs
from hirefunnel.sources.fact_tables import FactTable
from hirefunnel.sources.stored import StoredTable

RUN_ENDS = (
    datetime(2025, 2, 10, 12, 30, tzinfo=UTC),
    datetime(2025, 2, 24, 12, 30, tzinfo=UTC),
)
BACKFILL_FROM = date(2025, 2, 10)
BACKFILL_THROUGH = date(2025, 2, 16)
ARCHIVE_BEFORE = datetime(2025, 3, 10, tzinfo=UTC)
SAMPLE_LOAD_TIME = datetime(2025, 3, 24, tzinfo=UTC)


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full event history into an empty warehouse as hourly facts with bid, spend and company."""
    warehouse = FactTable(spark, new_work_dir(spark, "facts"))
    loads.load_all(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir), warehouse
    )
    return warehouse.read()


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the live events once against a copy of the warehouse, and return the appended rows."""
    warehouse = _copy_warehouse(spark, data_dir)
    load = loads.poll(
        read_dataset(spark, data_dir, "tracking_live"),
        read_jobs(spark, data_dir),
        warehouse,
    )
    return load.facts if load else warehouse.read(days=[])


def warehouse_resumable_loads(
    spark: SparkSession, data_dir: str, run_ends: tuple[datetime, ...] = RUN_ENDS
) -> DataFrame:
    """Load the history exactly once in successive runs: one up to each of `run_ends`, then one for the rest."""
    events = read_dataset(spark, data_dir, "tracking")
    jobs = read_jobs(spark, data_dir)
    warehouse = FactTable(spark, new_work_dir(spark, "facts"))
    for run_end in run_ends:
        loads.load_next(events.filter(col("ts") <= run_end), jobs, warehouse)
    loads.load_next(events, jobs, warehouse)
    return warehouse.read()


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load is due, how far the warehouse lags the live events, and what the load would read."""
    watermark = get_fact_watermark(read_dataset(spark, data_dir, "warehouse_facts"))
    return loads.get_poll_status(
        read_dataset(spark, data_dir, "tracking_live"), watermark
    )


def warehouse_database_round_trip(
    spark: SparkSession,
    data_dir: str,
    fact_table: str = "loaded_facts",
    job_table: str = "loaded_job",
) -> DataFrame:
    """Write facts and jobs to a database, then read the facts back and flag those whose job is in the dimension.

    Uses the database configured on the session, falling back to an embedded one. Both tables must be absent or empty.
    """
    facts, jobs = create_empty_warehouse(spark, fact_table, job_table)
    jobs.append(read_dataset(spark, data_dir, "job"))
    facts.append(read_dataset(spark, data_dir, "warehouse_facts"))
    known_jobs = materialize(
        as_job_dimension(jobs.read())
        .select("job_id", lit(True).alias("listed"))
        .distinct()
    )
    joined = lookup_join(facts.read(), known_jobs, ["job_id"], "left")
    return joined.select(*FACT_SCHEMA, isnotnull("listed").alias("job_listed"))


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only warehouse to one row per grain key, dropping duplicates caused by retries."""
    compacted = fact_upkeep.compact_fact_table(
        spark, new_work_dir(spark, "compact-facts")
    )
    fact_upkeep.compact_facts(
        read_dataset(spark, data_dir, "warehouse_facts"), compacted
    )
    return compacted.read()


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live events into the warehouse totals, and report the change status of each grain key."""
    totals = fact_upkeep.GrainTotalsTable(spark, new_work_dir(spark, "grain-totals"))
    totals.start_from(read_dataset(spark, data_dir, "warehouse_facts"))
    watermark = totals.mark()
    totals.merge(read_dataset(spark, data_dir, "tracking_live"))
    return totals.read(changed_since=watermark)


def fact_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FROM,
    last: date = BACKFILL_THROUGH,
) -> DataFrame:
    """Backfill a date range from the event history into a copy of the warehouse, and return the whole copy."""
    warehouse = _copy_warehouse(spark, data_dir)
    events = read_dataset(spark, data_dir, "tracking")
    jobs = read_jobs(spark, data_dir)
    fact_upkeep.backfill_dates(events, jobs, warehouse, first, last)
    return warehouse.read()


def fact_company_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a copy of the warehouse with each job's current company, and report the reattributed spend."""
    return fact_upkeep.restate_companies(
        _copy_warehouse(spark, data_dir), read_jobs(spark, data_dir)
    )


def event_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the live events with missing and implausible timestamps repaired, and list the repairs."""
    events = read_dataset(spark, data_dir, "tracking_live")
    event_upkeep.repair_timestamps(events).write.parquet(
        new_work_dir(spark, "repaired-events")
    )
    return event_upkeep.list_timestamp_repairs(events)


def domain_sampled_events(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    load_time: datetime = SAMPLE_LOAD_TIME,
) -> DataFrame:
    """Generate a synthetic event table with the same row count as the history by sampling its column values."""
    events = read_dataset(spark, data_dir, "tracking")
    sample = StoredTable(spark, new_work_dir(spark, "sampled-events"), EVENT_SCHEMA)
    sample.append(sample_events(events, events.count(), seed, load_time))
    return sample.read()


def event_campaign_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history with missing campaigns and groups recovered, and list the events that lacked one."""
    output_path = new_work_dir(spark, "recovered-events")
    recovery.recover_ids(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    ).write.parquet(output_path)
    return recovery.list_id_recoveries(spark.read.parquet(output_path))


def click_billing_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the click history into monthly invoices, net of double-fired, burst and overpriced clicks."""
    settlement = Settlement(spark, new_work_dir(spark, "settlement"))
    settlement.settle(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )
    return settlement.invoices.read()


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the funnel's inserts, updates and deletes for each minute of the topic, and verify a replica."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    change_feed = ChangeFeed(spark, new_work_dir(spark, "changes"))
    if last_arrival := get_max_timestamp(messages, "arrived_at"):
        change_feed.publish(messages, until=last_arrival + timedelta(minutes=1))
        change_feed.verify()
    return change_feed.read()


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat warehouse into a star schema with stable keys, and return the facts joined to their dimensions."""
    star = StarSchema(spark, new_work_dir(spark, "star"))
    star.load(
        read_dataset(spark, data_dir, "warehouse_facts"), read_jobs(spark, data_dir)
    )
    return star.read()


def _copy_warehouse(spark: SparkSession, data_dir: str) -> FactTable:
    warehouse = FactTable(spark, new_work_dir(spark, "facts"))
    warehouse.append(read_dataset(spark, data_dir, "warehouse_facts"))
    return warehouse
