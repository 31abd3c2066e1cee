"""Publishing events to the topic from polled API responses or from the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirefunnel.functions.json_text import json_array_head
from hirefunnel.operators.funnel import DEFAULT_SOURCE
from hirefunnel.operators.joins import anti_join_history
from hirefunnel.operators.messages import event_to_json
from hirefunnel.plans.loads import LoadResult, get_read_lower_bound, poll
from hirefunnel.schemas import API_RESPONSE_SCHEMA
from hirefunnel.session import materialize
from hirefunnel.sources.protocols import EventStore, Topic, Warehouse
from hirefunnel.sources.stored import StoredTable
from hirefunnel.streaming.ingest import ingest


def response_log_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the log of processed responses. Those that produced no message have a `reason` and retain their body."""
    return StoredTable(
        spark, f"{state_dir}/responses", {**API_RESPONSE_SCHEMA, "reason": "string"}
    )


def publish_feed(responses: DataFrame, topic: Topic, state_dir: str) -> None:
    """Publish the first item of each unprocessed response unchanged, then log the responses as processed.

    Each message uses its response ID as its offset. On a file-based topic, later polls therefore count as later
    arrivals, and retrying a run that was interrupted before logging publishes no duplicates.
    """
    response_log = response_log_table(responses.sparkSession, state_dir)
    parsed_responses = materialize(
        anti_join_history(response_log.read(), responses, "response_id")
        .withColumn("items", json_array_head(col("body")))
        .selectExpr(
            "response_id",
            "fetched_at",
            "get(items, 0) AS item",
            "IF(size(items) > 0, NULL, body) AS body",
            "CASE WHEN size(items) = 0 THEN 'no_items' WHEN coalesce(body, '') = '' THEN 'empty'"
            " WHEN items IS NULL THEN 'not_array' END AS reason",
        )
    )
    topic.publish(
        parsed_responses.filter("reason IS NULL").selectExpr(
            "0L AS partition_id",
            "response_id AS msg_offset",
            "fetched_at AS arrived_at",
            "binary(item) AS value",
        )
    )
    response_log.append(parsed_responses)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish every event as one JSON message, for instance to replay the history to a new consumer."""
    topic.publish(events.select(event_to_json().cast("binary").alias("value")))


def run_feed_pipeline(
    responses: DataFrame,
    jobs: DataFrame,
    topic: Topic,
    event_store: EventStore,
    warehouse: Warehouse,
    state_dir: str,
    source: str = DEFAULT_SOURCE,
) -> LoadResult | None:
    """Publish the responses, ingest the topic until it is drained, and poll once. The pipeline is idempotent.

    `state_dir` holds the ingestion checkpoint, the response log and the quarantined messages.
    """
    publish_feed(responses, topic, state_dir)
    ingest(topic.stream(), event_store, state_dir).awaitTermination()
    return poll(
        event_store.read(get_read_lower_bound(warehouse)), jobs, warehouse, source
    )
