"""Keyed event table in Cassandra. Requires the Spark Cassandra connector and its `spark.cassandra.*` settings."""

from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_micros,
    unix_millis,
)

from hirefunnel.operators.grouping import last_per_key
from hirefunnel.operators.repeats import Repeats
from hirefunnel.schemas import (
    EVENT_SCHEMA,
    EVENT_VALUE_COLUMNS,
    POSITION_SCHEMA,
    conform_to_schema,
)
from hirefunnel.sources.stored import MicroBatch

_FORMAT = "org.apache.spark.sql.cassandra"


def with_write_time(events: DataFrame) -> DataFrame:
    """Deduplicate events by key and add the `write_time` that Cassandra uses for last-write-wins resolution.

    Topic messages use their arrival time in microseconds. Rows loaded from a table use the current time in
    milliseconds, so they overwrite earlier table rows but never a message, matching `EventTable`.
    """
    position_columns = [name for name in POSITION_SCHEMA if name in events.columns]
    arrival_micros = unix_micros("arrived_at") if position_columns else lit(None)
    write_time = coalesce(arrival_micros, unix_millis(current_timestamp()))
    return last_per_key(events, ["create_time"], position_columns).select(
        *EVENT_SCHEMA, write_time.alias("write_time")
    )


class CassandraEventTable:
    """Event table in an existing keyspace. The primary key makes batch replays idempotent."""

    def __init__(self, spark: SparkSession, keyspace: str, table: str):
        self.spark = spark
        self.options = {"keyspace": keyspace, "table": table}

    def definition(self) -> str:
        """Return the CREATE TABLE CQL. The key is a `timeuuid`, which the connector converts to and from a string."""
        table_name = '"{keyspace}"."{table}"'.format(**self.options)
        column_defs = ", ".join(
            f"{name} {EVENT_SCHEMA[name].replace('string', 'text')}"
            for name in EVENT_VALUE_COLUMNS
        )
        return f"CREATE TABLE IF NOT EXISTS {table_name} (create_time timeuuid PRIMARY KEY, {column_defs})"

    def create(self) -> None:
        """Create the table if it does not exist. Uses the connector directly, as Spark SQL has no `timeuuid` type."""
        sc = self.spark.sparkContext
        connector = sc._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply(
            sc._jsc.getConf()
        )
        with closing(connector.openSession()) as session:
            session.execute(self.definition())

    def read(self, since: datetime | None = None) -> DataFrame:
        events = conform_to_schema(
            self.spark.read.format(_FORMAT).options(**self.options).load(), EVENT_SCHEMA
        )
        return events if since is None else events.filter(col("ts") >= since)

    def upsert(
        self,
        events: DataFrame,
        batch: MicroBatch | None = None,
        *,
        repeats: Repeats | None = None,
    ) -> None:
        """Upsert events by key. Deduplication takes a single pass, so `repeats` is unused."""
        writer = (
            with_write_time(events)
            .write.format(_FORMAT)
            .options(**self.options, writetime="write_time")
        )
        writer.mode("append").save()
