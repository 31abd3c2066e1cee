"""Find near-duplicate embeddings with an exact metric-space range join.

For unit vectors, cosine similarity >= c is equivalent to Euclidean distance <= r = sqrt(2 - 2c). Each vector's home
cell is the Voronoi cell of its nearest pivot. If x has a neighbor in the cell of pivot q, the triangle inequality gives
d(x, q) <= d(x, home) + 2r, so x is replicated only to cells that satisfy this bound and whose boundary with its home
cell is within r. Each pair of cells needs replication in only one direction. The cells are then joined independently.
See Das Sarma et al., "ClusterJoin" (2014).

Pivot selection affects only performance. Clustered vectors need little replication. For uniformly distributed
high-dimensional vectors the bounds prune little and the cost approaches an all-pairs comparison, although tile size
remains bounded.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    sha2,
    when,
    xxhash64,
)

from hirefunnel.llm.staging import stage_to_parquet
from hirefunnel.llm.tasks import map_batches, map_groups
from hirefunnel.llm.tiles import (
    compute_cell_sizes,
    replicate_to_tiles,
    reduce_to_star_edges,
)
from hirefunnel.operators.components import connected_components
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize, get_shuffle_partitions

_ROUNDING_MARGIN = 1e-6
_COSINE_TOLERANCE = 1e-12
_VECTOR_BATCH_SIZE = 128
_MIN_PIVOTS = 12


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    tile_side: int = 8192,
    max_pivots: int = 2048,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `min_cosine`.

    For each input row, returns `vec_id`, `n_links` (the number of other rows directly linked to it), `component_id`
    (the minimum vec_id in its connected component) and `kept` (whether vec_id equals component_id). Identical vectors
    are deduplicated before comparison.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Rows with a null
    vec_id are also never linked, and are kept. Vectors of different dimensions never match. Duplicate rows are linked
    to each other like any identical vectors; different vectors sharing an id may end up in the same component.
    Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    embedding = col("embedding")
    valid_embedding = when(
        col("vec_id").isNotNull() & _is_finite_nonzero(embedding), embedding
    )
    df = vectors.select("vec_id", valid_embedding.alias("embedding"))
    df = stage_to_parquet(
        df.withColumn("digest", sha2(embedding.cast("string"), 256)), "vectors"
    )
    distinct_df = stage_to_parquet(
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value(embedding).alias("embedding"),
        ),
        "distinct-vectors",
    )

    matches = materialize(
        _join_cells(distinct_df.drop("digest"), min_cosine, tile_side, max_pivots)
    )
    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked = (
        distinct_df.join(neighbor_counts, "node", "left")
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
        .filter("n_links > 0")
    )
    return lookup_join(
        df.drop("embedding"), materialize(linked), ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) <=> vec_id AS kept",
    )


def find_candidate_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a (vector, pivot) mask of cells that may hold a match within `radius`."""
    sq_dists = np.maximum(
        (vectors**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * vectors @ pivots.T,
        0,
    )
    home_cells = sq_dists.argmin(axis=1)
    home_sq_dists = sq_dists.min(axis=1, keepdims=True)
    triangle_mask = (
        np.sqrt(sq_dists) <= np.sqrt(home_sq_dists) + 2 * radius + _ROUNDING_MARGIN
    )
    pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    boundary_mask = (
        sq_dists - home_sq_dists <= 2 * radius * pivot_dists + _ROUNDING_MARGIN
    )
    return home_cells, triangle_mask & boundary_mask


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(embedding, lambda value: value != 0)


def _join_cells(
    distinct_df: DataFrame, min_cosine: float, tile_side: int, max_pivots: int
) -> DataFrame:
    """Return one row per tile and linked `node`, with its local neighbor count (`partners`) and component `root`."""
    spark = distinct_df.sparkSession
    pivots = _choose_pivots(
        distinct_df, min(max_pivots, distinct_df.count() // tile_side + _MIN_PIVOTS)
    )
    assigned = map_batches(
        distinct_df.repartition(get_shuffle_partitions(spark), "node"),
        partial(
            _assign_cells,
            spark.sparkContext.broadcast(pivots),
            math.sqrt(2 - 2 * min_cosine),
        ),
        f"{distinct_df.schema.toDDL()}, home bigint, cells array<bigint>",
    )
    members = materialize(assigned).selectExpr("*", "explode(cells) AS cell")
    members = members.selectExpr(
        *distinct_df.columns, "cell", "cell = home AS at_home", "cell <> home AS visits"
    )
    tiled = replicate_to_tiles(members, compute_cell_sizes(members), "node", tile_side)
    schema = "node bigint, partners bigint, root bigint"
    return map_groups(
        tiled, ["cell", "tile"], lambda tile: _join_tile(tile, min_cosine), schema
    )


def _choose_pivots(distinct_df: DataFrame, n_pivots: int) -> np.ndarray:
    """Sample up to `n_pivots` vectors by hash, so that dense regions get more cells."""
    sample = (
        distinct_df.orderBy(xxhash64("node"))
        .limit(n_pivots)
        .select("embedding")
        .toArrow()["embedding"]
    )
    matrices = [
        vectors for _, vectors in _matrices_by_dimension(sample.combine_chunks())
    ]
    return _l2_normalize(max(matrices, key=len, default=np.ones((1, 1))))


def _assign_cells(
    pivots: Broadcast, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_pivots, dim = pivots.value.shape
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch[start : start + _VECTOR_BATCH_SIZE]
            for indices, vectors in _matrices_by_dimension(chunk["embedding"]):
                # Truncating or zero-padding to the pivot dimension never increases distances, so the bounds still hold.
                resized = np.pad(
                    _l2_normalize(vectors)[:, :dim],
                    ((0, 0), (0, max(dim - vectors.shape[1], 0))),
                )
                home_cells, is_candidate = find_candidate_cells(
                    resized, pivots.value, radius
                )
                # Alternate the replication direction between cell pairs by parity to balance the load.
                cell_delta = np.arange(n_pivots) - home_cells[:, None]
                is_assigned = is_candidate & (
                    (cell_delta >= 0) == (cell_delta % 2 == 0)
                )
                offsets = np.append(0, np.cumsum(is_assigned.sum(axis=1))).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(offsets, np.nonzero(is_assigned)[1])
                yield chunk.take(indices).append_column(
                    "home", pa.array(home_cells)
                ).append_column("cells", cells)


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, copy_counts, is_home, is_member, is_replica = (
        tile[name].to_numpy()
        for name in ("node", "copies", "as_home", "as_member", "visits")
    )
    neighbor_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for indices, vectors in _matrices_by_dimension(tile["embedding"].combine_chunks()):
        home_idx = indices[is_home[indices]]
        member_idx = indices[is_member[indices]]
        for src, dst in _find_close_pairs(
            vectors[is_home[indices]], vectors[is_member[indices]], min_cosine
        ):
            edges = np.stack([home_idx[src], member_idx[dst]])
            src, dst = edges = edges[:, edges[0] != edges[1]]
            # Home-home pairs appear once in each direction. Home-replica pairs appear only here, so count both ends.
            np.add.at(neighbor_counts, src, copy_counts[dst])
            np.add.at(neighbor_counts, dst, copy_counts[src] * is_replica[dst])
            merged_roots, min_roots = reduce_to_star_edges(
                roots[edges[:, roots[src] != roots[dst]]]
            )
            roots[merged_roots] = min_roots
            roots = roots[roots]
    nodes = nodes.astype(np.int64)
    linked = (neighbor_counts > 0) | (roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": nodes[linked],
            "partners": neighbor_counts[linked],
            "root": nodes[roots[linked]],
        }
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) indices for pairs with cosine similarity of at least `min_cosine`.

    Matrix multiplication is not precise enough near the threshold, so borderline pairs are recomputed elementwise to
    get the same result in every tile.
    """
    left_normalized = _l2_normalize(left)
    right_normalized = _l2_normalize(right)
    for start in range(0, len(left), _VECTOR_BATCH_SIZE):
        cosines = (
            left_normalized[start : start + _VECTOR_BATCH_SIZE] @ right_normalized.T
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(cosines >= min_cosine - _COSINE_TOLERANCE),
            max(len(right), 1),
        )
        is_match = cosines[left_idx, right_idx] >= min_cosine + _COSINE_TOLERANCE
        borderline = np.flatnonzero(~is_match)
        for chunk in np.split(
            borderline, range(_VECTOR_BATCH_SIZE, len(borderline), _VECTOR_BATCH_SIZE)
        ):
            a = left[start + left_idx[chunk]]
            b = right[right_idx[chunk]]
            is_match[chunk] = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            ) >= min_cosine
        yield start + left_idx[is_match], right_idx[is_match]


def _matrices_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, vectors) per embedding dimension, scaled by powers of two to avoid overflow when squaring."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        vectors = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield indices, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
