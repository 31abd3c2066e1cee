import math

import numpy as np
import pytest

from hirefunnel.llm import queries
from hirefunnel.llm.vector_join import find_candidate_cells, find_near_duplicate_vectors
from tests.llm.corpus import (
    find_connected_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def make_embeddings_df(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def deduplicate_brute_force(vectors, min_cosine=0.95):
    unit_vectors = l2_normalize(np.array(vectors, np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_query_matches_brute_force(spark, typical_dir):
    rows = sorted(
        read_parquet_rows(typical_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.embedding_duplicates(spark, typical_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_sorted_tuples(result_df) == deduplicate_brute_force(
        [row["embedding"] for row in rows]
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(3, 0.995), (6, 0.95), (64, 0.95)]
)
def test_edges_across_cells_and_tiles_are_counted_once(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(500, dimensions))
    dense_cluster = random_vectors[0] + 0.23 * rng.normal(size=(300, dimensions))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                dense_cluster[[0] * 150],
                random_vectors[:20] * 3,
            ]
        )
    ).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()), "float"),
        min_cosine,
        tile_side=48,
    )
    assert collect_sorted_tuples(result_df) == deduplicate_brute_force(
        vectors, min_cosine
    )


def test_chain_spanning_multiple_tile_blocks_forms_one_component(spark):
    angles = np.random.default_rng(0).permutation(1300) * 0.004
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), math.cos(0.005)
    )
    assert collect_sorted_tuples(result_df) == deduplicate_brute_force(
        vectors, math.cos(0.005)
    )


def test_clustered_vectors_have_low_replication_factor():
    rng = np.random.default_rng(0)
    pivots = l2_normalize(rng.normal(size=(40, 32)))
    unit_vectors = l2_normalize(
        np.repeat(pivots, 25, axis=0) + 0.05 * rng.normal(size=(1000, 32))
    )
    home_cells, candidate_mask = find_candidate_cells(
        unit_vectors, pivots, math.sqrt(0.1)
    )
    assert home_cells.tolist() == np.repeat(range(40), 25).tolist()
    assert 1000 <= candidate_mask.sum() < 1100


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.0, 0.1]),
        (40, [-1.0, 1.0]),
        (40, [-1.0, 1.0]),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_embeddings_df(spark, rows)), tile_side=2
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)),
        *((30, 1, 30, True), (31, 1, 30, False)),
        *((40, 1, 40, True), (40, 1, 40, True)),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (3, [19.0, -6.0, -1.0, -1.0, -1.000001]),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        "vec_id",
        "n_links",
    ) == [(1, 1), (2, 1), (3, 0)]
