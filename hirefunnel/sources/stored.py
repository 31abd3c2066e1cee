"""Parquet tables with atomic commits, so that an interrupted run neither loses nor duplicates rows.

A plain Parquet append is not atomic, and an overwrite destroys the table while it runs. So every write goes to new
folders, `TABLE/dates=2025-03-01/write=ID`, and becomes visible once a numbered commit file in `TABLE/_commits` lists
them. The same file stores the writer's progress, so progress and data are committed atomically. Writes never delete
files, so a DataFrame read earlier stays valid. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hirefunnel.schemas import Schema, conform_to_schema, to_ddl
from hirefunnel.sources.folders import Folder
from hirefunnel.sources.footprint import ScanBounds

_log = logging.getLogger(__name__)

PartitionDates = Iterable[date | str | None]

# Compact a partition once it has more than this many writes: about hourly, at one batch a minute.
MAX_WRITES = 60

_COMMITS_DIR = "_commits"

# Spark's partition value for rows whose date is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query. Spark replays it if the query stopped while processing it."""

    query_id: str
    number: int


class _Commit(NamedTuple):
    """A table snapshot. `folders` maps each active folder to the version that wrote it, or to 0 if it is compacted."""

    version: int
    columns: list[str]
    folders: dict[str, int]
    progress: dict[str, Any]


def collect_partition_dates(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct dates in `column` as strings, to identify the affected partitions."""
    return [
        day
        for (day,) in df.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    ]


def get_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the table at `path`, or an empty list if it does not exist."""
    return StoredTable(spark, path, schema={})._latest().columns


class StoredTable:
    """A versioned Parquet table, optionally partitioned by the date column `by`. Reads as empty until first written.

    Reading by `ScanBounds` needs sorted files: set `sort_by` to `hour`, optionally followed by a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.by = by
        self.sort_by = sort_by
        self._folder = Folder(spark, self.path)
        self._commits = Folder(spark, f"{self.path}/{_COMMITS_DIR}")
        self._known: _Commit | None = None
        self._own_folders: set[str] = set()

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist."""
        return self._latest().version

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata that writers committed with their data."""
        return self._latest().progress

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._publish(_Commit(1, list(self.schema), {}, {}))

    def days(self) -> list[str | None]:
        """Return the dates of the existing partitions."""
        return list(self._writes_by_day())

    def has_batches(self) -> bool:
        """Return whether a streaming query has written to the table."""
        return any(
            isinstance(entry, dict) and "batch" in entry
            for entry in self.progress.values()
        )

    def read(
        self,
        days: PartitionDates | ScanBounds | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally limited to scan bounds or to dates (a None entry selects null dates).

        If `keys` is given, return only the rows that match one of its rows.
        """
        return self.versions(days, keys)

    def versions(
        self,
        days: PartitionDates | ScanBounds | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Like `read`, but always return the stored rows without merging them."""
        return self._narrowed(self._folders(days), days, keys)

    def append(
        self, df: DataFrame, batch: MicroBatch | None = None, **progress: Any
    ) -> list[str]:
        """Append rows and return the folders they were written to. An already committed batch is skipped."""
        new_folders = self._write(df, [], batch, progress)
        self._fold_writes()
        return new_folders

    def replace(
        self,
        df: DataFrame,
        days: PartitionDates | None = None,
        batch: MicroBatch | None = None,
        **progress: Any,
    ) -> None:
        """Overwrite the given partitions, even those with no rows in `df`, or the whole table if `days` is None."""
        self._write(df, self._folders(days), batch, progress)

    def unused_paths(self) -> list[str]:
        """List replaced or uncommitted writes and old commits, for a retention job to delete while no job is running."""
        commit = self._latest()
        existing = {
            name
            for pattern in ("write=*", "*/write=*", f"{_COMMITS_DIR}/*")
            for name in self._folder.glob(pattern)
        }
        in_use = {
            *commit.folders,
            f"{_COMMITS_DIR}/{_commit_file_name(commit.version)}",
        }
        return [f"{self.path}/{name}" for name in sorted(existing - in_use)]

    def discard_own_replaced_writes(self) -> None:
        """Delete only the folders that this instance wrote and that have since been replaced."""
        for folder in sorted(self._own_folders - self._latest().folders.keys()):
            self._folder.delete(folder)
            self._own_folders.remove(folder)

    def _write(
        self,
        df: DataFrame,
        replaced_folders: list[str],
        batch: MicroBatch | None = None,
        progress: Mapping[str, Any] | None = None,
        folded: bool = False,
    ) -> list[str]:
        """Write `df` to new folders, commit them in place of `replaced_folders`, and return them."""
        base_commit = self._latest()
        last_batch = batch and base_commit.progress.get(batch.query_id)
        if last_batch and last_batch["batch"] >= batch.number:
            return last_batch["folders"]

        version = base_commit.version + 1
        write_id = f"v{version}-{uuid.uuid4().hex[:12]}"
        df = conform_to_schema(df, self.schema)
        if self.by:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            rebalanced_df = df.hint("rebalance", self.by).withColumn(
                "write", lit(write_id)
            )
            if self.sort_by:
                rebalanced_df = rebalanced_df.sortWithinPartitions(
                    self.by, "write", *self.sort_by
                )
            rebalanced_df.write.mode("append").partitionBy(self.by, "write").parquet(
                self.path
            )
        else:
            df.write.parquet(f"{self.path}/write={write_id}")
        new_folders = self._folder.glob(
            f"*/write={write_id}" if self.by else f"write={write_id}"
        )
        self._own_folders.update(new_folders)

        progress = {**base_commit.progress, **(progress or {})}
        if batch:
            progress[batch.query_id] = {"batch": batch.number, "folders": new_folders}
        retained_folders = {
            folder: base_commit.folders[folder]
            for folder in sorted(base_commit.folders.keys() - replaced_folders)
        }
        folders = retained_folders | dict.fromkeys(
            new_folders, 0 if folded else version
        )
        self._publish(_Commit(version, list(self.schema), folders, progress))
        return new_folders

    def _fold_writes(self) -> None:
        """Compact the small appends of partitions that have too many. No row is rewritten more than once."""
        folder_versions = self._latest().folders
        uncompacted = (
            [folder for folder in writes if folder_versions[folder]]
            for writes in self._writes_by_day().values()
        )
        if to_compact := [
            folder
            for writes in uncompacted
            if len(writes) > MAX_WRITES
            for folder in writes
        ]:
            self._write(self._scan(to_compact), to_compact, folded=True)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_df = self.spark.range(1).selectExpr(
                *(f"NULL AS `{name}`" for name in self.schema)
            )
            return conform_to_schema(null_df, self.schema).limit(0)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return conform_to_schema(
            reader.parquet(*(f"{self.path}/{folder}" for folder in folders)),
            self.schema,
        )

    def _narrowed(
        self,
        folders: list[str],
        days: PartitionDates | ScanBounds | None,
        keys: DataFrame | None,
    ) -> DataFrame:
        df = self._scan(folders)
        if folders and isinstance(days, ScanBounds):
            df = df.filter(days.condition(*self.sort_by[1:]))
        if folders and keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(*self.schema)
        return df

    def _day_of(self, folder: str) -> str | None:
        day = folder.split("/")[0].removeprefix(f"{self.by}=")
        return day if self.by and day != _NULL_PARTITION else None

    def _writes_by_day(
        self, days: PartitionDates | ScanBounds | None = None
    ) -> dict[str | None, list[str]]:
        writes = defaultdict(list)
        for folder in self._folders(days):
            writes[self._day_of(folder)].append(folder)
        return writes

    def _folders(self, days: PartitionDates | ScanBounds | None) -> list[str]:
        days = days.days if isinstance(days, ScanBounds) else days
        selected_days = None if days is None else {day and str(day) for day in days}
        return [
            folder
            for folder in self._latest().folders
            if selected_days is None or self._day_of(folder) in selected_days
        ]

    def _latest(self) -> _Commit:
        if self._known is None or self._commits.exists(
            _commit_file_name(self._known.version + 1)
        ):
            latest_file = self._commits.last("*.json")
            self._known = (
                _Commit(**json.loads(self._commits.read_text(latest_file)))
                if latest_file
                else _Commit(0, [], {}, {})
            )
        if self.schema and self._known.columns not in ([], list(self.schema)):
            raise ValueError(
                f"{self.path} holds another kind of table, with the columns {self._known.columns}"
            )
        return self._known

    def _publish(self, commit: _Commit) -> None:
        self._commits.publish_text(
            _commit_file_name(commit.version), json.dumps(commit._asdict())
        )
        self._known = commit
        _log.info(
            "Committed version %d of %s, with %d folders",
            commit.version,
            self.path,
            len(commit.folders),
        )


class KeyedTable(StoredTable):
    """A merge-on-read table updated by key, where `merge` reduces all rows written for a key to its current rows.

    An upsert writes only its own rows, so its cost does not grow with the table. Partitions with multiple writes are
    merged on read, and compacted when they have too many writes or become idle. A large write is compacted only once
    the smaller ones total at least half its size. A key's date and `sort_by` values must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
        by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, by, sort_by)
        self._merge = merge

    def read(
        self,
        days: PartitionDates | ScanBounds | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        return self._merged(days, keys)

    def days_by_state(self) -> tuple[list[str | None], list[str | None]]:
        """Return the partition dates that can be read directly, and those whose writes still need merging."""
        writes = self._writes_by_day()
        return [day for day in writes if len(writes[day]) == 1], [
            day for day in writes if len(writes[day]) > 1
        ]

    def upsert(
        self, df: DataFrame, batch: MicroBatch | None = None, **progress: Any
    ) -> list[str | None]:
        """Upsert `df`, which must already be merged by key, and return its dates. A replayed batch is applied once."""
        return [self._day_of(folder) for folder in self.append(df, batch, **progress)]

    def _merged(
        self, days: PartitionDates | ScanBounds | None, keys: DataFrame | None = None
    ) -> DataFrame:
        writes = self._writes_by_day(days).values()
        single_write_df = self._narrowed(
            [folders[0] for folders in writes if len(folders) == 1], days, keys
        )
        to_merge = [
            folder for folders in writes if len(folders) > 1 for folder in folders
        ]
        return (
            single_write_df.unionByName(
                self._merge(self._narrowed(to_merge, days, keys))
            )
            if to_merge
            else single_write_df
        )

    def _fold_writes(self) -> None:
        commit = self._latest()
        full_compaction_days = []
        small_writes = []
        for day, folders in self._writes_by_day().items():
            commits_since_write = commit.version - max(
                commit.folders[folder] for folder in folders
            )
            if len(folders) > MAX_WRITES or (
                len(folders) > 1 and MAX_WRITES < commits_since_write <= 2 * MAX_WRITES
            ):
                to_compact = self._worth_folding(folders)
                if len(to_compact) == len(folders):
                    full_compaction_days.append(day)
                elif len(to_compact) > 1:
                    small_writes += to_compact
        if full_compaction_days:
            self._write(
                self._merged(full_compaction_days),
                self._folders(full_compaction_days),
                folded=True,
            )
        if small_writes:
            # Merging only some of a partition's writes could drop a tombstone before it is applied to its row.
            self._write(self._scan(small_writes), small_writes, folded=True)

    def _worth_folding(self, folders: list[str]) -> list[str]:
        sizes = {
            folder: Folder(self.spark, f"{self.path}/{folder}").size()
            for folder in folders
        }
        candidates = sorted(folders, key=sizes.get)
        while candidates and sizes[candidates[-1]] > 2 * sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates


class ReplacingTable(KeyedTable):
    """A keyed table in which a write replaces all rows for its keys, or deletes them with tombstones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        versioned_schema = {**schema, "write_no": "bigint", "withdrawn": "boolean"}
        super().__init__(spark, path, versioned_schema, self._latest_rows, by, sort_by)
        self._keys = keys

    def read(
        self,
        days: PartitionDates | ScanBounds | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        return (
            self._merged(days, keys)
            .filter("NOT withdrawn")
            .drop("write_no", "withdrawn")
        )

    def put(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        withdrawn: DataFrame | Column | None = None,
        **progress: Any,
    ) -> None:
        """Upsert `df` by key, and delete the rows whose keys appear in `withdrawn`.

        If the rows to delete are part of `df`, pass `withdrawn` as a predicate so that `df` is computed only once.
        """
        changes = df.withColumn("withdrawn", lit(False))
        if isinstance(withdrawn, Column):
            changes = df.withColumn("withdrawn", withdrawn.eqNullSafe(True))
        elif withdrawn is not None:
            tombstones = withdrawn.select(*self._keys, lit(True).alias("withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.upsert(
            changes.withColumn("write_no", lit(self.version + 1)), batch, **progress
        )

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        with_latest_write = df.withColumn(
            "latest", F.max("write_no").over(Window.partitionBy(*self._keys))
        )
        return with_latest_write.filter("write_no = latest AND NOT withdrawn").drop(
            "latest"
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
