"""Relational warehouse tables accessed over JDBC.

Rows are written in parallel to a staging table, then moved to the target in a single transaction, so each write is
atomic. Timestamps are stored in UTC using the database's native type. They are transferred as strings because JDBC
would otherwise convert them using the executor's local time zone, which shifts values between hosts and loses an
hour at daylight saving transitions.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hirefunnel.functions.clock import EPOCH, parse_utc_timestamp, format_utc_timestamp
from hirefunnel.operators.funnel import (
    merge_partial_aggs,
    partial_aggs_to_facts,
    facts_to_partial_aggs,
)
from hirefunnel.schemas import (
    FACT_SCHEMA,
    FACT_COUNTS,
    GRAIN_SCHEMA,
    JOB_SCHEMA,
    Schema,
    conform_to_schema,
    to_ddl,
)
from hirefunnel.session import materialize, get_settings_by_prefix, new_work_dir
from hirefunnel.sources.footprint import HourRange, compute_scan_bounds, with_grain_hour
from hirefunnel.sources.stored import MicroBatch, PartitionDates

_log = logging.getLogger(__name__)

JDBC_SETTINGS_PREFIX = "spark.hirefunnel.jdbc."

# SQLSTATE codes for "table not found" in MySQL, PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQL_STATES = ("42S02", "42P01", "42X05")

_LAST_BATCH_SCHEMA = {"stream_id": "bigint", "batch_no": "bigint"}


class Dialect(NamedTuple):
    """Database-specific identifier quoting, type name overrides and timestamp conversion templates."""

    quote: str
    types: Mapping[str, str]
    text_as_time: str
    time_as_text: str


_POSTGRESQL = Dialect(
    '"',
    {"string": "text", "double": "double precision"},
    "CAST({0} AS TIMESTAMP)",
    "CAST({0} AS VARCHAR(32))",
)
_MYSQL = Dialect(
    "`",
    {"string": "longtext", "timestamp": "datetime(6)"},
    "CAST({0} AS DATETIME(6))",
    "CAST({0} AS CHAR)",
)
# Derby's timestamp casts use the host time zone, so the direct cast is used only for the fractional seconds.
_DERBY = Dialect(
    '"',
    {"string": "clob"},
    "TIMESTAMP({0})",
    "CAST(DATE({0}) AS CHAR(10)) || ' ' || CAST(TIME({0}) AS CHAR(8)) || SUBSTR(CAST({0} AS VARCHAR(32)), 20)",
)
_DIALECTS = {"mysql": _MYSQL, "mariadb": _MYSQL, "derby": _DERBY}


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` holds caller-supplied Spark JDBC options, such as user and password."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_request: int = 10_000

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _POSTGRESQL)

    def options(self) -> dict[str, str]:
        batch_size = str(self.rows_per_request)
        tuning_options = {
            "numPartitions": str(self.connections),
            "batchsize": batch_size,
            "fetchsize": batch_size,
        }
        return {"url": self.url, **tuning_options, **self.properties}

    def quoted(self, name: str) -> str:
        return f"{self.dialect.quote}{name}{self.dialect.quote}"


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by `spark.hirefunnel.jdbc.*` (`url`, `user`, `password`, etc.), if any."""
    settings = get_settings_by_prefix(spark, JDBC_SETTINGS_PREFIX)
    return Database(settings.pop("url"), settings) if "url" in settings else None


def open_embedded_database(spark: SparkSession, path: str) -> Database:
    """Return an embedded Derby database at a local path. Requires local mode, as only one process can open it."""
    location = urlparse(str(path))
    if spark.sparkContext.master.split("[")[0] != "local" or location.scheme not in (
        "",
        "file",
    ):
        raise RuntimeError(
            f"Set {JDBC_SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:{location.path};create=true")


class DatabaseTable:
    """A JDBC table created with the given `indexes`. Reads are partitioned on the first index's leading column."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: Schema,
        indexes: Sequence[Sequence[str]] = (),
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.indexes = indexes
        self._times = [
            column for column, sql_type in schema.items() if sql_type == "timestamp"
        ]

    def create(self) -> None:
        """Create the table and its indexes if the table does not exist."""
        if not self.exists():
            self._execute(self._definition(), *self._index_definitions())

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. `df` is evaluated twice, so it should already be materialized."""
        with self._staged(df) as staging:
            if self.exists():
                self._execute(self._insert_from(staging))
            else:
                # Building indexes after a bulk load is much cheaper than maintaining them row by row.
                self._execute(
                    self._definition(),
                    self._insert_from(staging),
                    *self._index_definitions(),
                )

    def read(self) -> DataFrame:
        """Read the full table. Spark pushes projections and simple filters down to the database."""
        reader = self._reader().option("dbtable", self._with_times_as_text())
        if self.indexes:
            partition_col = self.indexes[0][0]
            lower_bound, upper_bound = self.extremes(partition_col)
            if lower_bound != upper_bound:
                reader = reader.options(
                    partitionColumn=partition_col,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return self._decoded(reader.load())

    def read_where(self, predicates: Sequence[str]) -> DataFrame:
        """Read rows matching any of the SQL predicates, using one connection each. Predicates must not overlap."""
        table = self._with_times_as_text()
        options = self.database.options()
        predicates = list(predicates) or ["1 = 0"]
        return self._decoded(
            self.spark.read.jdbc(
                self.database.url, table, predicates=predicates, properties=options
            )
        )

    def extremes(self, column: str) -> tuple[str | None, str | None]:
        """Return a column's min and max as strings, computed in the database. Both are None for an empty table."""
        quoted_column = self.database.quoted(column)
        min_expr, max_expr = (
            self._as_text(column, f"{agg_func}({quoted_column})")
            for agg_func in ("MIN", "MAX")
        )
        return self._aggregate(low=min_expr, high=max_expr)

    def count(self, predicate: str = "1 = 1") -> int:
        """Count the rows matching a SQL predicate. Returns 0 if the table does not exist."""
        return (
            int(self._aggregate(predicate, found_rows="COUNT(*)")[0])
            if self.exists()
            else 0
        )

    def exists(self) -> bool:
        try:
            self._reader().option("dbtable", self.name).load()
        except Py4JJavaError as error:
            if _get_sql_state(error) not in _TABLE_NOT_FOUND_SQL_STATES:
                raise
            return False
        return True

    @contextmanager
    def _staged(
        self, df: DataFrame, *indexes: Sequence[str]
    ) -> Iterator["DatabaseTable"]:
        """Yield a staging table loaded with `df` and drop it on exit. Raises if a task retry wrote duplicate rows."""
        schema = {**self.schema, **dict.fromkeys(self._times, "varchar(32)")}
        staging = DatabaseTable(
            self.spark,
            self.database,
            f"{self.name}_{uuid.uuid4().hex[:12]}",
            schema,
            indexes,
        )
        formatted_timestamps = {
            name: coalesce(format_utc_timestamp(name), lit("")) for name in self._times
        }
        self._execute(staging._definition())
        try:
            staging._send(
                conform_to_schema(df, self.schema).withColumns(formatted_timestamps)
            )
            num_staged = staging.count()
            num_expected = df.count()
            if num_staged != num_expected:
                raise RuntimeError(
                    f"{num_staged} rows were staged instead of {num_expected}; {self.name} is unchanged"
                )
            self._execute(*staging._index_definitions())
            yield staging
            _log.info("Wrote %d rows to %s", num_staged, self.name)
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def _send(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(
            **self.database.options(), dbtable=self.name
        ).mode("append").save()

    def _definition(self) -> str:
        types = self.database.dialect.types
        column_defs = (
            f"{self.database.quoted(name)} {types.get(dtype, dtype)}"
            for name, dtype in self.schema.items()
        )
        return f"CREATE TABLE {self.name} ({', '.join(column_defs)})"

    def _index_definitions(self) -> list[str]:
        prefix = self.name.rpartition(".")[2]
        return [
            f"CREATE INDEX {prefix}_ix{i} ON {self.name} ({', '.join(map(self.database.quoted, columns))})"
            for i, columns in enumerate(self.indexes)
        ]

    def _insert_from(self, staging: "DatabaseTable") -> str:
        quote = self.database.quoted
        to_timestamp = self.database.dialect.text_as_time.format
        select_exprs = (
            (
                to_timestamp(f"NULLIF({quote(name)}, '')")
                if name in self._times
                else quote(name)
            )
            for name in self.schema
        )
        columns = ", ".join(map(quote, self.schema))
        return f"INSERT INTO {self.name} ({columns}) SELECT {', '.join(select_exprs)} FROM {staging.name}"

    def _as_text(self, column: str, expr: str) -> str:
        return (
            self.database.dialect.time_as_text.format(expr)
            if column in self._times
            else expr
        )

    def _with_times_as_text(self) -> str:
        quote = self.database.quoted
        select_exprs = (
            f"{self._as_text(name, quote(name))} AS {quote(name)}"
            for name in self.schema
        )
        return f"(SELECT {', '.join(select_exprs)} FROM {self.name}) as_text"

    def _decoded(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.withColumns({name: parse_utc_timestamp(name) for name in self._times}),
            self.schema,
        )

    def _aggregate(self, predicate: str = "1 = 1", **aggregates: str) -> tuple:
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in aggregates.items()
        )
        reader = self._reader().option(
            "customSchema", to_ddl(dict.fromkeys(aggregates, "string"))
        )
        return tuple(
            reader.option(
                "query", f"SELECT {select_list} FROM {self.name} WHERE {predicate}"
            )
            .load()
            .first()
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.database.options())


def database_job_table(
    spark: SparkSession, database: Database, name: str
) -> DatabaseTable:
    return DatabaseTable(spark, database, name, JOB_SCHEMA, indexes=[("id",)])


class DatabaseFactTable(DatabaseTable):
    """Hourly fact table in a database, usable in place of a `FactTable` or a `LiveFactTable`.

    Each stream's last batch number is stored in NAME_batches and updated in the same transaction as the facts.
    """

    _BY_GRAIN = ("dates", "hours", "job_id")

    def __init__(self, spark: SparkSession, database: Database, name: str):
        super().__init__(
            spark, database, name, FACT_SCHEMA, indexes=[("job_id",), self._BY_GRAIN]
        )
        self._batches = DatabaseTable(
            spark, database, f"{name}_batches", _LAST_BATCH_SCHEMA
        )

    def mark(self) -> datetime | None:
        """Return the high-water mark (max `latest_modified_time`), or None if the table is empty or missing."""
        max_timestamp = (
            self.extremes("latest_modified_time")[1] if self.exists() else None
        )
        return max_timestamp and datetime.fromisoformat(max_timestamp).replace(
            tzinfo=UTC
        )

    def load(self, facts: DataFrame, mark: datetime | None) -> DataFrame:
        """Append facts in a single transaction. `mark` is unused, as it is derived from `latest_modified_time`.

        Facts are materialized first so that the JDBC connection limit does not cap the aggregation's parallelism.
        """
        facts = materialize(facts)
        self.append(facts)
        return facts

    def replace(
        self, df: DataFrame, days: PartitionDates, mark: str | None = None
    ) -> None:
        """Overwrite the facts for the given dates in a single transaction. `mark` is unused, as in `load`."""
        dates = self.database.quoted("dates")
        predicates = [
            f"{dates} = '{date.fromisoformat(str(day))}'" if day else f"{dates} IS NULL"
            for day in days
        ]
        self.create()
        with self._staged(materialize(df)) as staging:
            self._execute(
                *(f"DELETE FROM {self.name} WHERE {pred}" for pred in predicates),
                self._insert_from(staging),
            )

    def has_batches(self) -> bool:
        return self._batches.count() > 0

    def add(
        self, partial_aggs: DataFrame, jobs: DataFrame, source: str, batch: MicroBatch
    ) -> None:
        """Merge partial aggregates with non-null dates into the facts, deleting rows that have no events left.

        Only the affected hours and jobs are read. Replaying a committed batch is a no-op.
        """
        stream_id = uuid.uuid5(uuid.NAMESPACE_URL, batch.query_id).int >> 65
        stream_filter = f"{self.database.quoted('stream_id')} = {stream_id}"
        batch_no = self.database.quoted("batch_no")
        self.create()
        self._batches.create()
        if self._batches.count(f"{stream_filter} AND {batch_no} >= {batch.number}"):
            return

        partial_aggs = materialize(partial_aggs)
        scan_bounds = compute_scan_bounds(with_grain_hour(partial_aggs), "job_id")
        predicates = [self._within(hour_range) for hour_range in scan_bounds.stretches]
        existing = self.read_where(predicates).join(
            partial_aggs.select(*GRAIN_SCHEMA), list(GRAIN_SCHEMA), "left_semi"
        )
        merged_aggs = merge_partial_aggs(
            facts_to_partial_aggs(existing).unionByName(partial_aggs)
        )
        facts = materialize(
            partial_aggs_to_facts(merged_aggs, jobs, col("newest_ts"), source)
        )

        quote = self.database.quoted
        join_condition = " AND ".join(
            f"changed.{name} = {self.name}.{name}" for name in map(quote, GRAIN_SCHEMA)
        )
        with self._staged(facts, self._BY_GRAIN) as staging:
            is_changed = (
                f"EXISTS (SELECT 1 FROM {staging.name} changed WHERE {join_condition})"
            )
            self._execute(
                *(
                    f"DELETE FROM {self.name} WHERE {predicate} AND {is_changed}"
                    for predicate in predicates
                ),
                f"{self._insert_from(staging)} WHERE {' + '.join(map(quote, FACT_COUNTS))} > 0",
                f"DELETE FROM {self._batches.name} WHERE {stream_filter}",
                f"INSERT INTO {self._batches.name} VALUES ({stream_id}, {batch.number})",
            )

    def _within(self, hour_range: HourRange) -> str:
        dates, hours, job_id = map(self.database.quoted, self._BY_GRAIN)
        start, end = (
            EPOCH + timedelta(hours=hour)
            for hour in (hour_range.first_hour, hour_range.last_hour)
        )
        return (
            f"{dates} BETWEEN '{start.date()}' AND '{end.date()}'"
            f" AND ({dates} > '{start.date()}' OR {hours} >= {start.hour})"
            f" AND ({dates} < '{end.date()}' OR {hours} <= {end.hour})"
            f" AND {job_id} BETWEEN {hour_range.low} AND {hour_range.high}"
        )


def create_empty_warehouse(
    spark: SparkSession, fact_table: str, job_table: str
) -> tuple[DatabaseFactTable, DatabaseTable]:
    """Return empty fact and job tables in the configured database, falling back to a new embedded one."""
    database = get_configured_database(spark) or open_embedded_database(
        spark, new_work_dir(spark, "database")
    )
    tables = DatabaseFactTable(spark, database, fact_table), database_job_table(
        spark, database, job_table
    )
    if non_empty_tables := [table.name for table in tables if table.count()]:
        raise ValueError(
            f"There are rows in {' and '.join(non_empty_tables)} already; name other tables"
        )
    return tables


def _get_sql_state(error: Py4JJavaError) -> str | None:
    """Return the innermost SQLSTATE in the cause chain, since Spark may wrap the database's exception."""
    cause, sql_state = error.java_exception, None
    while cause is not None:
        if "getSQLState" in dir(cause):
            sql_state = cause.getSQLState()
        cause = cause.getCause()
    return sql_state
