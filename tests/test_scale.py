"""Test the properties that jobs need to scale well beyond the test datasets."""

import pytest
from pyspark.sql.functions import col

from hirefunnel.catalog import QUERIES
from hirefunnel.operators.grouping import top_n_per_key
from hirefunnel.plans import change_feed
from hirefunnel.schemas import MESSAGE_SCHEMA
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql_definition,
    at,
    make_event,
    make_df,
    make_message,
    get_physical_plan,
    collect_sorted_tuples,
)


def rows_shuffled(rows):
    """Execute the DataFrame and return the total shuffle records written. Adaptive query execution must be disabled."""

    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_full_load",
        "fact_company_restatement",
        "polling_missed_events",
        "wasted_spend_placements",
        "campaign_families",
    ],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_dir, static_shuffles, name
):
    assert_matches_sql_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            spark.range(10).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_change_feed_publish_shuffles_each_message_once(
    spark, tmp_path, static_shuffles, monkeypatch
):
    def spy_append(table, rows, *args, **kwargs):
        captured_dfs.append(rows)
        return original_append(table, rows, *args, **kwargs)

    feed = change_feed.ChangeFeed(spark, tmp_path)
    captured_dfs = []
    original_append = StoredTable.append
    monkeypatch.setattr(
        change_feed,
        "materialize",
        lambda rows: captured_dfs.append(rows.select("*")) or materialize(rows),
    )
    monkeypatch.setattr(StoredTable, "append", spy_append)
    feed.publish(
        make_df(
            spark, [make_message(n, make_event(n)) for n in range(1000)], MESSAGE_SCHEMA
        ).coalesce(2),
        at("2025-03-02"),
    )
    assert 1000 <= sum(map(rows_shuffled, captured_dfs)) < 1020
    assert get_physical_plan(captured_dfs[-1]).count("FileScan") == 1
    assert collect_sorted_tuples(feed.copy.read(), "clicks") == [(1000,)]
