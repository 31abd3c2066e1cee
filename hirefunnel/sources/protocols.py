"""Storage interfaces that let jobs use Parquet directories and external systems interchangeably."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from hirefunnel.operators.repeats import Repeats
from hirefunnel.sources.stored import MicroBatch, PartitionDates


class Topic(Protocol):
    """Implemented by `FolderTopic` and `KafkaTopic`."""

    def publish(self, messages: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


class EventStore(Protocol):
    """Implemented by `EventTable` and `CassandraEventTable`."""

    def create(self) -> None: ...

    def read(self, since: datetime | None = None) -> DataFrame: ...

    def upsert(
        self,
        events: DataFrame,
        batch: MicroBatch | None = None,
        *,
        repeats: Repeats | None = None
    ) -> None: ...


class Warehouse(Protocol):
    """Implemented by `FactTable` and `DatabaseFactTable`."""

    def mark(self) -> datetime | None: ...

    def load(self, facts: DataFrame, mark: datetime | None) -> DataFrame: ...

    def replace(self, df: DataFrame, days: PartitionDates, *, mark: str) -> None: ...

    def read(self) -> DataFrame: ...


class StreamTarget(Protocol):
    """Implemented by every table that tracks its committed micro-batches."""

    def has_batches(self) -> bool: ...


class LiveWarehouse(StreamTarget, Protocol):
    """Implemented by `LiveFactTable` and `DatabaseFactTable`."""

    def add(
        self, partial_aggs: DataFrame, jobs: DataFrame, source: str, batch: MicroBatch
    ) -> None: ...

    def read(self) -> DataFrame: ...
