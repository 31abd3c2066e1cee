"""Generate a synthetic event table of any size from real column values, to load-test the pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from hirefunnel.functions.timeuuid import time_uuid
from hirefunnel.operators.domains import value_counts
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import with_row_index
from hirefunnel.schemas import EVENT_SCHEMA, EVENT_ATTRIBUTE_COLUMNS
from hirefunnel.session import materialize, get_shuffle_partitions

_BYTES_PER_DOMAIN_ROW = 32


def sample_events(
    events: DataFrame, num_rows: int, seed: int, load_time: datetime
) -> DataFrame:
    """Generate `num_rows` events at `load_time`, sampling each column's distinct values independently and uniformly.

    A sampled null becomes 0, and a null or empty event type becomes '0'. Sampling hashes the seed and row number to
    index into the sorted values, so the result does not depend on input partitioning. Value domains stay distributed
    because the cardinality of `job_id` grows with the data.
    """
    spark = events.sparkSession
    distinct_values = value_counts(events).drop("events")
    domains = materialize(
        with_row_index(distinct_values, ["column_name"], ["column_value"], "pick")
    )
    domain_sizes = domains.groupBy("column_name").agg(
        count("*"), expr("coalesce(sum(octet_length(column_value)), 0)")
    )
    domain_sizes = {
        name: (cardinality, text_bytes)
        for name, cardinality, text_bytes in domain_sizes.collect()
    }
    if num_rows and not domain_sizes:
        raise ValueError("Cannot draw events from an empty table")

    sampled = spark.range(num_rows, numPartitions=get_shuffle_partitions(spark))
    for name in EVENT_ATTRIBUTE_COLUMNS:
        cardinality, text_bytes = domain_sizes.get(name, (1, 0))
        domain = domains.filter(col("column_name") == name).selectExpr(
            "pick",
            f"CAST(coalesce(nullif(column_value, ''), '0') AS {EVENT_SCHEMA[name]}) AS {name}",
        )
        sampled = sampled.withColumn(
            "pick", expr(f"pmod(xxhash64({seed}L, '{name}', id), {cardinality})")
        )
        sampled = lookup_join(
            sampled,
            domain,
            ["pick"],
            max_bytes=cardinality * _BYTES_PER_DOMAIN_ROW + text_bytes,
        )
    event_key = time_uuid(lit(load_time), serial=expr(f"id ^ xxhash64({seed}L)"))
    return sampled.withColumns({"ts": lit(load_time), "create_time": event_key}).select(
        *EVENT_SCHEMA
    )
