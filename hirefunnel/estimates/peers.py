"""Approximate nearest neighbour search over jobs, by cosine similarity of their per-publisher click counts.

An all-pairs comparison does not scale. Instead, jobs are sorted in several passes, each by their top publishers under
a different random weighting, so that similar jobs tend to sort close together. Each ordering is split into equal-sized
blocks, and each job keeps its top-k neighbours across all of its blocks. The cost is linear in the number of jobs, and
a large group of identical jobs just spans more blocks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, struct

from hirefunnel.operators.events import filter_identified_events
from hirefunnel.operators.grouping import top_n_per_key
from hirefunnel.operators.ordered import with_row_index
from hirefunnel.session import materialize

# Number of top publishers that make up a job's sort key.
_SORT_KEY_PUBLISHERS = 6


def find_similar_jobs(
    events: DataFrame,
    seed: int,
    k: int = 5,
    min_clicks: int = 20,
    num_passes: int = 6,
    block_size: int = 512,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours, with exact cosine similarity, of each job with enough clicks."""
    if block_size <= k:
        raise ValueError("A block must hold more jobs than there are peers to find")
    profiles = materialize(
        filter_identified_events(events, "click")
        .groupBy("job_id", "publisher_id")
        .agg(count("*").alias("clicks"))
        .groupBy("job_id")
        .agg(
            collect_list(struct("publisher_id", "clicks")).alias("profile"),
            F.sum("clicks").alias("clicks"),
        )
        .filter(col("clicks") >= min_clicks)
    )
    num_jobs = profiles.count()
    num_blocks = max(1, num_jobs // block_size)
    keyed = _with_sort_keys(profiles, seed, num_passes)
    indexed = with_row_index(keyed, ["order_no"], ["sort_key", "tie_break"], "position")
    candidates = (
        indexed.selectExpr(
            "job_id",
            "profile",
            "order_no",
            f"floor(position / {max(num_jobs, 1)} * {num_blocks}) AS block",
        )
        .groupBy("order_no", "block")
        .applyInArrow(
            _make_block_top_k(k), "job_id bigint, peer_id bigint, similarity double"
        )
        .groupBy("job_id", "peer_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_k = top_n_per_key(candidates, ["job_id"], [desc("similarity"), "peer_id"], k)
    return top_k.select("job_id", "peer_id", "place", "similarity")


def _with_sort_keys(profiles: DataFrame, seed: int, num_passes: int) -> DataFrame:
    """Build one sort key per job and pass. Each pass gives every publisher a random label and a weight in [1, 2)."""
    label = f"hash({seed}L, order_no, entry.publisher_id)"
    weighted = f"transform(profile, entry -> struct(entry.clicks * (1000 + pmod({label}, 1000)), {label} AS label))"
    return profiles.selectExpr(
        "*", f"explode(sequence(1, {num_passes})) AS order_no"
    ).selectExpr(
        "job_id",
        "profile",
        "order_no",
        f"slice(sort_array({weighted}, false).label, 1, {_SORT_KEY_PUBLISHERS}) AS sort_key",
        "struct(array_max(profile.clicks) / clicks, job_id) AS tie_break",
    )


def _make_block_top_k(k: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that finds each job's `k` nearest neighbours within a block, using one matrix product."""

    def find_top_k(block: pa.Table) -> pa.Table:
        job_ids = block["job_id"].to_numpy()
        profiles = block["profile"].combine_chunks()
        publishers, clicks = (
            field.to_numpy() for field in profiles.flatten().flatten()
        )
        publishers, column_indices = np.unique(publishers, return_inverse=True)
        vectors = np.zeros((len(job_ids), len(publishers)))
        vectors[profiles.value_parent_indices().to_numpy(), column_indices] = clicks
        sort_order = np.argsort(job_ids)
        job_ids = job_ids[sort_order]
        vectors = vectors[sort_order]

        products = vectors @ vectors.T
        similarities = np.minimum(
            products / np.sqrt(np.outer(products.diagonal(), products.diagonal())), 1
        )
        np.fill_diagonal(similarities, -1)
        nearest = np.argsort(-similarities, kind="stable")[
            :, : min(k, len(job_ids) - 1)
        ]
        return pa.table(
            {
                "job_id": np.repeat(job_ids, nearest.shape[1]),
                "peer_id": job_ids[nearest].ravel(),
                "similarity": np.take_along_axis(similarities, nearest, axis=1).ravel(),
            }
        )

    return find_top_k
