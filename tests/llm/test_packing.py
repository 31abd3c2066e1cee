from collections import Counter, defaultdict

import numpy as np
import pytest

from hirefunnel.llm import queries, recipes
from hirefunnel.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    cheapest_capacity,
    pack_sequences,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def run_packing(spark, doc_lengths, costs=COSTS, partitions=2, **options):
    lengths_df = with_conflicting_columns(
        spark.createDataFrame(doc_lengths, "doc_id bigint, n_tokens bigint")
    )
    return collect_dicts(
        pack_sequences(lengths_df.repartition(partitions), costs, **options)
    )


def assert_valid_packing(placements, doc_lengths, costs):
    """Assert that each token is placed once, chunks do not overlap, and each sequence uses the cheapest capacity that fits."""
    tokens_by_sequence = Counter()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk["position"]):
        assert chunk["position"] == tokens_by_sequence[chunk["sequence_id"]]
        tokens_by_sequence[chunk["sequence_id"]] += chunk["n_tokens"]
        chunks_by_doc[chunk["doc_id"], chunk["copy"]].append(
            (chunk["doc_offset"], chunk["n_tokens"])
        )
    for chunk in placements:
        assert chunk["filled"] == tokens_by_sequence[chunk["sequence_id"]]
        assert chunk["capacity"] == min(
            (capacity for capacity in costs if capacity >= chunk["filled"]),
            key=costs.get,
        )
    max_capacity = max(costs)
    assert {key: sorted(chunks) for key, chunks in chunks_by_doc.items()} == {
        (doc_id, copy): [
            (offset, min(max_capacity, length - offset))
            for offset in range(0, length, max_capacity)
        ]
        for (doc_id, length), copies in Counter(doc_lengths).items()
        for copy in range(copies)
        if (length or 0) > 0
    }


def get_sequence_capacities(placements):
    return list(
        {chunk["sequence_id"]: chunk["capacity"] for chunk in placements}.values()
    )


def test_query_packs_every_token_with_little_padding(spark, typical_dir):
    token_counts = collect_sorted_tuples(
        queries.document_token_counts(spark, typical_dir), "doc_id", "n_tokens"
    )
    doc_lengths = [(doc_id, count + 1) for doc_id, count in token_counts]
    placements = collect_dicts(queries.packed_sequences(spark, typical_dir))
    assert_valid_packing(placements, doc_lengths, recipes.SEQUENCE_COSTS)
    assert len(set(get_sequence_capacities(placements))) >= 3
    assert (
        sum(length for _, length in doc_lengths)
        / sum(get_sequence_capacities(placements))
        > 0.97
    )


def test_best_fit_picks_tightest_bin_then_opens_cheapest_and_downsizes():
    # 11 needs a bin of capacity 16. 7 and 6 each open a bin of 8, the cheapest per token. 5, 2 and 1 fill the remaining space.
    assert pack_best_fit([11, 7, 6, 5, 2, 1], COSTS) == (
        [(0, 0), (1, 0), (2, 0), (0, 11), (2, 6), (1, 7)],
        [16, 8, 8],
    )
    # The third chunk is the only one left, so it fits in a cheaper bin of capacity 4.
    assert pack_best_fit([3, 3, 3], COSTS) == ([(0, 0), (0, 3), (1, 0)], [6, 3])
    assert [cheapest_capacity(num_tokens, COSTS) for num_tokens in (3, 4, 5, 9)] == [
        4,
        4,
        8,
        16,
    ]
    assert cheapest_capacity(3, {4: 10.0, 8: 9.0}) == 8


def test_multiple_capacities_cost_less_than_max_capacity_only():
    sizes = sorted(
        np.random.default_rng(0)
        .lognormal(6, 1, 3000)
        .astype(int)
        .clip(1, 4096)
        .tolist(),
        reverse=True,
    )

    def total_cost(costs):
        return sum(
            costs[cheapest_capacity(num_tokens, costs)]
            for num_tokens in pack_best_fit(sizes, costs)[1]
        )

    assert total_cost(recipes.SEQUENCE_COSTS) < 0.97 * total_cost(
        {4096: recipes.SEQUENCE_COSTS[4096]}
    )


def test_handles_edge_case_long_and_duplicate_documents(spark):
    doc_lengths = [
        (1, None),
        (2, 0),
        (3, -5),
        (None, 3),
        (None, 3),
        (4, 16),
        (5, 17),
        (6, 50_001),
        *[(7, 5)] * 9000,
    ]
    placements = run_packing(spark, doc_lengths, shard_pieces=1000)
    assert_valid_packing(placements, doc_lengths, COSTS)
    assert (
        max(Counter(chunk["sequence_id"] >> 32 for chunk in placements).values()) < 1200
    )


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    doc_lengths = [(doc_id, 1 + doc_id % 7) for doc_id in range(500)]
    baseline = run_packing(spark, doc_lengths, shard_pieces=100)
    repartitioned = run_packing(
        spark, doc_lengths[::-1], partitions=7, shard_pieces=100
    )
    assert collect_sorted_tuples(baseline) == collect_sorted_tuples(repartitioned)


def test_assemble_sequences_concatenates_chunks_and_pads(spark):
    documents = [(1, list(range(100, 119))), (None, [7, 8, 9, 10]), (3, [])]
    tokens_df = spark.createDataFrame(documents, "doc_id bigint, token_ids array<int>")
    plan = pack_sequences(
        tokens_df.selectExpr("doc_id", "size(token_ids) AS n_tokens"), COSTS
    )
    assert collect_sorted_tuples(assemble_sequences(plan, tokens_df, pad_id=0)) == [
        (0, list(range(100, 116)), [0]),
        (1, [7, 8, 9, 10, 116, 117, 118, 0], [0, 4]),
    ]


def test_sequence_capacities_must_be_positive(spark):
    with pytest.raises(ValueError):
        run_packing(spark, [(1, 1)], {0: 1.0})
