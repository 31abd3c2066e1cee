"""Hourly fact tables in Parquet, partitioned by `dates`: appended by batch loads or updated by a stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirefunnel.functions.clock import get_max_timestamp
from hirefunnel.operators.dimension import with_listed_companies
from hirefunnel.operators.funnel import HAS_EVENTS, PARTIAL_AGG_COLUMNS, build_fact_rows
from hirefunnel.schemas import FACT_SCHEMA, GRAIN_SCHEMA, conform_to_schema
from hirefunnel.sources.stored import MicroBatch, KeyedTable, StoredTable

LIVE_FACT_SCHEMA = {
    **GRAIN_SCHEMA,
    **dict.fromkeys(PARTIAL_AGG_COLUMNS, "bigint"),
    **{
        name: FACT_SCHEMA[name]
        for name in ("sources", "latest_modified_time", "company_id")
    },
    "write_no": "bigint",
}


class FactTable(StoredTable):
    """Append-only fact table written by batch loads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FACT_SCHEMA, by="dates")

    def mark(self) -> datetime | None:
        """Return the high-water mark recorded by the last load, falling back to the max `latest_modified_time`."""
        recorded_mark = self.progress.get("mark")
        if recorded_mark:
            return datetime.fromisoformat(recorded_mark)
        return (
            get_max_timestamp(self.read(), "latest_modified_time")
            if self.version
            else None
        )

    def load(self, facts: DataFrame, mark: datetime | None) -> DataFrame:
        """Append facts and advance the high-water mark atomically. Returns the rows as stored."""
        return self._scan(self.append(facts, mark=mark and mark.isoformat()))


class LiveFactTable:
    """Merge-on-read fact table that a stream updates without reading existing rows.

    Counts and bid sums are additive, so each batch stores only its deltas per grain key, with one row for each company
    the job is listed under. Reads sum the deltas and attribute the totals to the companies in the key's latest write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = KeyedTable(
            spark, path, LIVE_FACT_SCHEMA, _merge_fact_deltas, by="dates"
        )

    def read(self) -> DataFrame:
        totals = self.stored.read().filter(HAS_EVENTS)
        return conform_to_schema(
            build_fact_rows(totals, "sources", "latest_modified_time", "company_id"),
            FACT_SCHEMA,
        )

    def has_batches(self) -> bool:
        return self.stored.has_batches()

    def add(
        self,
        partial_aggs: DataFrame,
        jobs: DataFrame,
        source: str,
        batch: MicroBatch | None = None,
    ) -> None:
        """Add partial aggregates, one row per grain key, to the facts. Replaying a committed batch is a no-op."""
        metadata_columns = {
            "sources": lit(source),
            "write_no": lit(self.stored.version + 1),
        }
        deltas = with_listed_companies(
            partial_aggs.withColumnRenamed("newest_ts", "latest_modified_time"), jobs
        )
        self.stored.upsert(deltas.withColumns(metadata_columns), batch)


def _merge_fact_deltas(changes: DataFrame) -> DataFrame:
    """Sum the deltas per grain key, counting each write once, and return the totals on the latest write's rows."""
    window_spec = f"PARTITION BY {', '.join(GRAIN_SCHEMA)} ORDER BY write_no"
    grain_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        changes.selectExpr(
            "*", f"write_no <=> lag(write_no) OVER ({window_spec}) AS is_copy"
        )
        .selectExpr(
            *GRAIN_SCHEMA,
            *(
                f"sum(IF(is_copy, 0, {name})) {grain_window} AS {name}"
                for name in PARTIAL_AGG_COLUMNS
            ),
            f"max(latest_modified_time) {grain_window} AS latest_modified_time",
            f"write_no = max(write_no) {grain_window} AS is_latest",
            *("sources", "company_id", "write_no"),
        )
        .filter(f"is_latest AND {HAS_EVENTS}")
        .select(*LIVE_FACT_SCHEMA)
    )
