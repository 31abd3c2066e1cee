"""Test the skew-resistant operators against plain Python reference implementations."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from hirefunnel.operators.components import connected_components
from hirefunnel.operators.grouping import first_per_key, last_per_key
from hirefunnel.operators.joins import find_hot_keys, lookup_join, salted_join
from hirefunnel.operators.ordered import (
    running_max,
    running_last,
    collapse_runs,
    running_sum,
    with_row_index,
    with_preceding_aggregates,
)
from hirefunnel.operators.quantiles import exact_median
from hirefunnel.session import get_shared_dir
from hirefunnel.sources.folders import Folder
from tests.support import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

NUMERIC_SCHEMA = dict.fromkeys(("key", "time", "value"), "bigint")


def generate_skewed_rows(values, count=600):
    """Generate rows where key 1 holds about half the data and spans several range partitions. Includes null keys."""
    rng = random.Random(count)
    keys = [1] * 12 + [None] * 5 + list(range(2, 9))
    return [
        {"key": rng.choice(keys), "time": time, "value": rng.choice(values)}
        for time in range(count)
    ]


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_include_all_earlier_rows_per_key(spark, keys):
    rows = generate_skewed_rows([None] * 60 + [-5, 3, 9])
    aggregates = {
        "sum": running_sum(col("value")),
        "max": running_max(col("value")),
        "last": running_last(col("value")),
    }
    aggregated_df = with_preceding_aggregates(
        make_df(spark, rows, NUMERIC_SCHEMA), keys, ["time"], **aggregates
    )
    for row, result in zip(
        rows, collect_dicts(aggregated_df.orderBy("time")), strict=True
    ):
        prior_rows = [
            other
            for other in rows[: row["time"]]
            if all(other[key] == row[key] for key in keys)
        ]
        prior_values = [
            other["value"] for other in prior_rows if other["value"] is not None
        ]
        assert result == {
            **row,
            "sum": sum(prior_values),
            "max": max(prior_values, default=None),
            "last": (prior_values or [None])[-1],
        }


@pytest.mark.parametrize(
    ("values", "count"),
    [([1, 2, None], 600), ([1] * 70 + [2], 600), ([1], 600), ([1, 2], 9)],
)
def test_collapse_runs_merges_across_partition_boundaries(spark, values, count):
    rows = generate_skewed_rows(values, count)
    expected = []
    for key in {row["key"] for row in rows}:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row["key"] == key), lambda row: row["value"]
            )
        ]
        run_starts = [
            dict.fromkeys(NUMERIC_SCHEMA),
            *(run[0] for run in runs),
            dict.fromkeys(NUMERIC_SCHEMA),
        ]
        for run_no, run in enumerate(runs, 1):
            previous, current, following = run_starts[run_no - 1 : run_no + 2]
            expected.append(
                (
                    key,
                    run_no,
                    current["value"],
                    previous["value"],
                    2 * len(run),
                    current["time"],
                    following["time"],
                )
            )
    runs_df = collapse_runs(
        make_df(spark, rows, NUMERIC_SCHEMA),
        ["key"],
        ["time"],
        ["value"],
        weight=lit(2),
    )
    runs_df = runs_df.select(
        "key",
        "run_no",
        "current.value",
        "previous.value",
        "weight",
        "valid_from",
        "valid_to",
    )
    assert sorted(map(tuple, runs_df.collect()), key=str) == sorted(expected, key=str)


def test_row_index_distributes_single_key_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(40_000).withColumn("key", lit(1)), ["key"], [desc("id")], "index"
    )
    assert indexed_df.filter("index <> 39999 - id").isEmpty()
    assert get_max_partition_fraction(indexed_df) < 0.2


def test_exact_median(spark):
    rows = generate_skewed_rows([None, *range(40)]) + [
        {"key": 20, "value": 1},
        {"key": 20, "value": 4},
        {"key": 21, "value": 7},
    ]
    non_null = [
        row for row in rows if row["key"] is not None and row["value"] is not None
    ]
    expected = {
        row["key"]: statistics.median(
            r["value"] for r in non_null if r["key"] == row["key"]
        )
        for row in non_null
    }
    assert (
        dict(
            exact_median(
                make_df(spark, rows, NUMERIC_SCHEMA), ["key"], "value"
            ).collect()
        )
        == expected
    )


def test_first_and_last_per_key_preserve_entire_row(spark):
    df = make_df(
        spark,
        [
            dict(zip(NUMERIC_SCHEMA, row))
            for row in [(1, 1, 5), (1, 2, None), (1, None, 9)]
        ],
        NUMERIC_SCHEMA,
    )
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["time"])) == [(1, 2, None)]
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["time"])) == [(1, None, 9)]


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = spark.range(100).toDF("key")
    assert "_salt" not in get_physical_plan(
        lookup_join(df, spark.range(1000).toDF("key"), ["key"])
    )
    assert "_salt" in get_physical_plan(
        lookup_join(df, spark.range(1_000_000).toDF("key"), ["key"])
    )


def test_salted_join_distributes_duplicates_and_preserves_all_rows(
    spark, static_shuffles
):
    skewed_key_expr = "CASE WHEN id % 10 = 0 THEN id WHEN id > 5 THEN 10 END AS key"
    df = spark.range(2_000_000, numPartitions=32).selectExpr(skewed_key_expr)
    joined_df = salted_join(
        df,
        spark.range(1_000_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    assert joined_df.selectExpr("count(*)", "count_if(value = -key)").first() == (
        2_000_000,
        1_899_995,
    )
    assert get_max_partition_fraction(joined_df) < 0.5


def test_hot_key_salt_count_is_proportional_to_row_share(spark):
    df = spark.range(800).selectExpr(
        "CASE WHEN id < 350 THEN -1 WHEN id < 450 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted_tuples(find_hot_keys(df, ["key"])) == [(-1, 4)]
    assert collect_sorted_tuples(find_hot_keys(df.limit(0), ["key"])) == []


def test_hot_keys_are_found_in_one_pass(spark):
    hot_keys_df = find_hot_keys(
        spark.range(800).selectExpr("greatest(id, 400) AS key"), ["key"]
    )
    assert hot_keys_df.collect() == [(400, 5)]
    assert (
        "ReusedExchange" in hot_keys_df._jdf.queryExecution().executedPlan().toString()
    )


def test_salted_join_does_not_checkpoint_unskewed_keys(spark):
    df = spark.range(200_000).toDF("key")
    shared_dir = get_shared_dir(spark)
    existing_checkpoints = set(Folder(spark, shared_dir).glob("*/rdd-*"))
    joined_df = salted_join(df, df, ["key"])
    (new_checkpoint,) = (
        set(Folder(spark, shared_dir).glob("*/rdd-*")) - existing_checkpoints
    )
    assert Folder(spark, f"{shared_dir}/{new_checkpoint}").size() < 10_000
    assert joined_df.count() == 200_000


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 90))]
    edges += [(1, 2), (2, -3), (-3, 1), (7, 7), (8, None)]
    components_df = connected_components(
        make_df(
            spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
        )
    )
    expected = {
        **dict.fromkeys(range(101, 400), 100),
        **dict.fromkeys([*range(51, 90), 99], 50),
        1: -3,
        2: -3,
    }
    assert collect_sorted_tuples(components_df) == sorted(expected.items())
