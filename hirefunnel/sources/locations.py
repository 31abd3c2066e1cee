"""Open data stores from location URIs given on the command line or in scheduler configuration.

kafka://HOST:PORT/TOPIC     a Kafka topic
cassandra://KEYSPACE/TABLE  an event table in Cassandra
db://TABLE                  a table in the database configured by `spark.hirefunnel.jdbc.*`
anything else               a directory or Parquet file on any file system that Spark supports
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirefunnel.schemas import EVENT_SCHEMA, FACT_SCHEMA, JOB_SCHEMA, Schema, to_ddl
from hirefunnel.session import get_settings_by_prefix
from hirefunnel.sources.cassandra import CassandraEventTable
from hirefunnel.sources.database import (
    JDBC_SETTINGS_PREFIX,
    Database,
    DatabaseFactTable,
    get_configured_database,
    database_job_table,
)
from hirefunnel.sources.datasets import as_job_dimension
from hirefunnel.sources.event_table import EventTable
from hirefunnel.sources.fact_tables import LIVE_FACT_SCHEMA, FactTable, LiveFactTable
from hirefunnel.sources.protocols import EventStore, LiveWarehouse, Topic, Warehouse
from hirefunnel.sources.replay import stream_folder
from hirefunnel.sources.stored import StoredTable, get_stored_columns
from hirefunnel.sources.topics import FolderTopic, KafkaTopic

KAFKA_SETTINGS_PREFIX = "spark.hirefunnel.topic."

_KAFKA = "kafka://"
_CASSANDRA = "cassandra://"
_DATABASE = "db://"


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic. Kafka options, such as `maxOffsetsPerTrigger`, come from `spark.hirefunnel.topic.*`."""
    if location.startswith(_KAFKA):
        servers, topic = location.removeprefix(_KAFKA).split("/")
        return KafkaTopic(
            spark, servers, topic, get_settings_by_prefix(spark, KAFKA_SETTINGS_PREFIX)
        )
    return FolderTopic(spark, location)


def open_event_store(spark: SparkSession, location: str) -> EventStore:
    if location.startswith(_CASSANDRA):
        return CassandraEventTable(spark, *location.removeprefix(_CASSANDRA).split("/"))
    return EventTable(spark, location)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    if location.startswith(_DATABASE):
        return DatabaseFactTable(
            spark, require_database(spark), location.removeprefix(_DATABASE)
        )
    return FactTable(spark, location)


def open_live_warehouse(spark: SparkSession, location: str) -> LiveWarehouse:
    return (
        open_warehouse(spark, location)
        if location.startswith(_DATABASE)
        else LiveFactTable(spark, location)
    )


def read_events(
    spark: SparkSession, location: str, since: datetime | None = None
) -> DataFrame:
    """Read events from an event store or plain Parquet, optionally filtered to `ts >= since`."""
    if location.startswith(_CASSANDRA) or get_stored_columns(spark, location):
        return open_event_store(spark, location).read(since)
    events = read_parquet(spark, location, EVENT_SCHEMA)
    return events if since is None else events.filter(col("ts") >= since)


def stream_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream events from Parquet files as they arrive in `landing_dir`."""
    return stream_folder(spark, landing_dir, to_ddl(EVENT_SCHEMA))


def read_facts(spark: SparkSession, location: str) -> DataFrame:
    """Read facts from a warehouse or plain Parquet."""
    if location.startswith(_DATABASE):
        return open_warehouse(spark, location).read()
    columns = get_stored_columns(spark, location)
    if not columns:
        return read_parquet(spark, location, FACT_SCHEMA)
    return (LiveFactTable if columns == list(LIVE_FACT_SCHEMA) else FactTable)(
        spark, location
    ).read()


def read_job_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Read the current job dimension from a database, an atomically replaced `StoredTable` or plain Parquet."""
    if location.startswith(_DATABASE):
        table = database_job_table(
            spark, require_database(spark), location.removeprefix(_DATABASE)
        )
        return as_job_dimension(table.read())
    if get_stored_columns(spark, location):
        return as_job_dimension(StoredTable(spark, location, JOB_SCHEMA).read())
    return as_job_dimension(read_parquet(spark, location, JOB_SCHEMA))


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(path)


def require_database(spark: SparkSession) -> Database:
    database = get_configured_database(spark)
    if database is None:
        raise ValueError(
            f"A {_DATABASE} location needs the setting {JDBC_SETTINGS_PREFIX}url"
        )
    return database
