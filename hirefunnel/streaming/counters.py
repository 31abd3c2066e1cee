"""Live counters and lookup tables over the event stream. Late events are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from hirefunnel.functions.clock import utc_date
from hirefunnel.operators.dimension import ReadJobs, with_owner
from hirefunnel.operators.events import click_spend, filter_dated_events, kind_counts
from hirefunnel.operators.grouping import last_per_key, sum_columns, top_n_per_key
from hirefunnel.sources.footprint import (
    DATE_HOUR_SCHEMA,
    compute_scan_bounds,
    with_hour,
)
from hirefunnel.sources.stored import MicroBatch, KeyedTable, ReplacingTable
from hirefunnel.streaming.runner import cached, require_checkpoint, start_stream

COMPANY_SPEND_SCHEMA = {
    "company_id": "bigint",
    "dates": "date",
    "clicks": "bigint",
    "conversions": "bigint",
    "spend": "bigint",
    "last_event": "timestamp",
}
CURRENT_BID_SCHEMA = {
    "job_id": "bigint",
    "publisher_id": "bigint",
    "bid": "int",
    "campaign_id": "bigint",
    "seen_at": "timestamp",
    "lowest_bid": "int",
    "highest_bid": "int",
    "click_key": "string",
}
_WINDOW_JOB_SCHEMA = {"window_start": "timestamp", "job_id": "bigint"}
_WINDOW_CLICKS_SCHEMA = {
    **_WINDOW_JOB_SCHEMA,
    "clicks": "bigint",
    "spend": "bigint",
    **DATE_HOUR_SCHEMA,
}
LEADERBOARD_SCHEMA = {
    "window_start": "timestamp",
    "place": "int",
    **_WINDOW_CLICKS_SCHEMA,
}


def company_spend_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, COMPANY_SPEND_SCHEMA, _merge_company_spend, by="dates"
    )


def count_company_spend(
    events: DataFrame,
    read_jobs: ReadJobs,
    counters: KeyedTable,
    state_dir: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Aggregate clicks, conversions and spend per company and day. Batches are aggregated by job before enrichment."""
    require_checkpoint(counters, state_dir)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        job_totals = batch_df.groupBy("job_id", utc_date("ts").alias("dates")).agg(
            *kind_counts("click", "conversion"),
            click_spend(),
            F.max("ts").alias("last_event"),
        )
        counters.upsert(
            _merge_company_spend(with_owner(job_totals, read_jobs())), batch
        )

    filtered_events = filter_dated_events(events, "click", "conversion").select(
        "job_id", "ts", "custom_track", "bid"
    )
    return start_stream(filtered_events, process_batch, state_dir, interval_seconds)


def current_bid_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CURRENT_BID_SCHEMA, _merge_current_bids)


def track_current_bids(
    events: DataFrame,
    bids: KeyedTable,
    state_dir: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Track the latest click's bid by event time, and the minimum and maximum bid, for each job and publisher."""
    clicks = filter_dated_events(events.filter("bid IS NOT NULL"), "click").selectExpr(
        "job_id",
        "publisher_id",
        "bid",
        "campaign_id",
        "ts AS seen_at",
        "bid AS lowest_bid",
        "bid AS highest_bid",
        "create_time AS click_key",
    )
    return start_stream(
        clicks,
        lambda batch_df, batch: bids.upsert(_merge_current_bids(batch_df), batch),
        state_dir,
        interval_seconds,
    )


def leaderboard_table(spark: SparkSession, path: str) -> ReplacingTable:
    return ReplacingTable(
        spark, path, LEADERBOARD_SCHEMA, ["window_start"], "dates", sort_by=["hour"]
    )


def rank_trending_jobs(
    events: DataFrame,
    leaderboard: ReplacingTable,
    state_dir: str,
    interval_seconds: float | None = None,
    places: int = 5,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the top jobs by click count for each sliding window.

    Counts are stored for all jobs, since late clicks can move any job onto the leaderboard. Counts only increase, so a
    batch only needs to rank the current leaders of the affected hours and the jobs that received new clicks.
    """
    require_checkpoint(leaderboard, state_dir)
    sort_columns = ("hour", "job_id")
    counts_table = KeyedTable(
        leaderboard.spark,
        f"{state_dir}/counts",
        _WINDOW_CLICKS_SCHEMA,
        _merge_window_clicks,
        "dates",
        sort_columns,
    )

    def process_batch(clicks: DataFrame, batch: MicroBatch) -> None:
        with cached(_merge_window_clicks(clicks)) as batch_counts:
            counts_table.upsert(batch_counts, batch)
            scan_bounds = compute_scan_bounds(batch_counts, "job_id")
            updated_counts = counts_table.read(
                scan_bounds, keys=batch_counts.select(*_WINDOW_JOB_SCHEMA)
            )
            leaders = leaderboard.read(scan_bounds).drop("place")
            candidates = last_per_key(
                _top_jobs_per_window(updated_counts, places)
                .drop("place")
                .unionByName(leaders),
                _WINDOW_JOB_SCHEMA,
                ["clicks"],
            )
            leaderboard.put(_top_jobs_per_window(candidates, places), batch)

    windowed_clicks = (
        filter_dated_events(events, "click")
        .select(F.window("ts", window, slide), "job_id", "bid")
        .selectExpr(
            "window.start AS window_start", "job_id", "1 AS clicks", "bid AS spend"
        )
    )
    return start_stream(
        with_hour(windowed_clicks, "window_start"),
        process_batch,
        state_dir,
        interval_seconds,
    )


def _merge_company_spend(counters: DataFrame) -> DataFrame:
    return counters.groupBy("company_id", "dates").agg(
        *sum_columns("clicks", "conversions", "spend"),
        F.max("last_event").alias("last_event"),
    )


def _merge_current_bids(bids: DataFrame) -> DataFrame:
    return (
        bids.groupBy("job_id", "publisher_id")
        .agg(
            expr("max(struct(seen_at, click_key, bid, campaign_id)) AS newest"),
            expr("min(lowest_bid) AS lowest_bid"),
            expr("max(highest_bid) AS highest_bid"),
        )
        .select("*", "newest.*")
        .select(*CURRENT_BID_SCHEMA)
    )


def _merge_window_clicks(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_JOB_SCHEMA, *DATE_HOUR_SCHEMA).agg(
        *sum_columns("clicks", "spend")
    )


def _top_jobs_per_window(counts: DataFrame, places: int) -> DataFrame:
    return top_n_per_key(counts, ["window_start"], [desc("clicks"), "job_id"], places)
