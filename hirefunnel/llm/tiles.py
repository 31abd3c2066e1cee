"""Shared helpers for the similarity joins: splitting skewed cells and reducing the edges that a task emits.

Both joins assign each point a home cell, replicate it to nearby cells, and compare each cell's home points with all
its members. A cluster of near-duplicates can skew a cell, so the comparison is split into tiles of bounded size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize


def compute_cell_sizes(members: DataFrame, weight: int = 1) -> DataFrame:
    """Count the home points (`homes`) and `members` of each `cell`, with each row representing `weight` points."""
    return members.groupBy("cell").agg(
        (count_if("at_home") * weight).alias("homes"),
        (count("*") * weight).alias("members"),
    )


def replicate_to_tiles(
    members: DataFrame, cell_sizes: DataFrame, point_col: str, tile_side: int
) -> DataFrame:
    """Replicate the rows (`cell`, `at_home`, `point_col`, ...) to the tiles of their cell.

    A cell's home points and members are each hashed into slices of about `tile_side` points, and a `tile` pairs one
    home slice with one member slice. `as_home` and `as_member` flag a row's roles in the tile; both can be true. Each
    (home, member) pair of a cell occurs in exactly one tile, even if `cell_sizes` is only an estimate.
    """
    skewed_cells = cell_sizes.filter(col("members") > tile_side).selectExpr(
        "cell",
        f"ceil(homes / {tile_side}) AS home_slices",
        f"ceil(members / {tile_side}) AS slices",
    )
    home_slices, member_slices = (
        greatest(name, lit(1)) for name in ("home_slices", "slices")
    )
    first_home_tile = pmod(xxhash64(point_col), home_slices) * member_slices
    first_member_tile = pmod(xxhash64(point_col), member_slices)
    home_tiles = sequence(first_home_tile, first_home_tile + member_slices - 1)
    member_tiles = sequence(
        first_member_tile, home_slices * member_slices - 1, member_slices
    )
    return (
        lookup_join(members, materialize(skewed_cells), ["cell"], "left")
        .withColumn(
            "tile",
            explode(
                when(col("at_home"), array_union(home_tiles, member_tiles)).otherwise(
                    member_tiles
                )
            ),
        )
        .withColumns(
            {
                "as_home": col("at_home")
                & col("tile").between(
                    first_home_tile, first_home_tile + member_slices - 1
                ),
                "as_member": col("tile") % member_slices == first_member_tile,
            }
        )
        .drop("at_home", "home_slices", "slices")
    )


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to at most one edge per node: (node, smallest node in its connected component)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
