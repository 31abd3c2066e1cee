"""Entry points that run the data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.operators.domains import value_counts
from hirefunnel.plans.queries import warehouse_full_load
from hirefunnel.quality import billing, events, topic, warehouse
from hirefunnel.session import new_work_dir
from hirefunnel.sources.datasets import read_dataset, read_jobs
from hirefunnel.sources.stored import StoredTable


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's rejected and malformed messages to a quarantine table, and list them with the reason."""
    quarantine = StoredTable(
        spark, new_work_dir(spark, "quarantine"), topic.MALFORMED_MESSAGE_SCHEMA
    )
    quarantine.append(
        topic.find_malformed_messages(read_dataset(spark, data_dir, "topic_messages"))
    )
    return quarantine.read().drop("arrived_at", "value")


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields and JSON types that producers send, and when each first appeared."""
    return topic.detect_schema_drift(read_dataset(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the topic and silently skipped during ingestion."""
    return topic.find_offset_gaps(read_dataset(spark, data_dir, "topic_messages"))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic as a change history per event key, showing what each correction overwrote and when."""
    history = StoredTable(
        spark, new_work_dir(spark, "event-versions"), topic.EVENT_VERSION_SCHEMA
    )
    history.replace(
        topic.build_version_history(read_dataset(spark, data_dir, "topic_messages"))
    )
    return history.read()


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List topic events that are missing from the live table or stored with different values."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    live_events = read_dataset(spark, data_dir, "tracking_live")
    return topic.reconcile_event_store(messages, live_events)


def polling_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late events that polling every minute would never load because they arrive behind the watermark."""
    return topic.find_events_missed_by_polling(
        read_dataset(spark, data_dir, "topic_messages")
    )


def api_skipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that were skipped because only the first item of each API response is published."""
    return topic.find_unpublished_events(read_dataset(spark, data_dir, "api_responses"))


def event_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts, including nulls, for the six event attribute columns."""
    return value_counts(read_dataset(spark, data_dir, "tracking"))


def event_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's raw events by outcome: included in the hourly facts, or the reason for exclusion."""
    return events.count_events_by_drop_reason(read_dataset(spark, data_dir, "tracking"))


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column by day to detect trackers that start sending nulls, zeros or new values."""
    return events.profile_columns(read_dataset(spark, data_dir, "tracking"))


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live events sent twice within a second under different keys, which causes double billing."""
    return billing.find_double_fired_events(
        read_dataset(spark, data_dir, "tracking_live")
    )


def click_burst_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ten or more clicks within a minute for the same job and publisher, and report the spend to dispute."""
    return billing.detect_click_bursts(read_dataset(spark, data_dir, "tracking"))


def overpriced_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks billed at twenty times their job's median bid or more, and report the excess spend."""
    return billing.find_overpriced_clicks(read_dataset(spark, data_dir, "tracking"))


def publisher_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in each publisher's hourly traffic, and estimate the number of lost events."""
    return events.detect_outages(read_dataset(spark, data_dir, "tracking"))


def job_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the job dimension against the events for jobs that are unknown, duplicated, missing a company or idle."""
    return events.audit_job_dimension(
        read_dataset(spark, data_dir, "tracking"), read_jobs(spark, data_dir)
    )


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the warehouse load history for gaps, retried writes, split hours and rows without a company."""
    return warehouse.audit_load_history(
        read_dataset(spark, data_dir, "warehouse_facts")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and reconcile it against the source events by day."""
    return warehouse.reconcile_load(
        read_dataset(spark, data_dir, "tracking"), warehouse_full_load(spark, data_dir)
    )
