"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Each chunk is assigned to the open sequence, of any length, with the least remaining capacity that fits it. If none
fits, a new sequence is opened at the length with the lowest cost per token, counting only tokens still available to
fill it. Finally, each sequence is resized to the cheapest length that holds its contents. See Friesen and Langston,
"Variable Sized Bin Packing" (1986).

Chunks are hash-partitioned into shards that are packed independently. Each shard is a representative sample of the
corpus, so it has short chunks to fill the gaps left by long ones, and only its last few sequences are underfilled.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from hirefunnel.llm.tasks import map_groups
from hirefunnel.session import materialize

_COPIES_PER_ROW = 4096
_PLACEMENT_SCHEMA = (
    "sequence_id bigint, capacity bigint, filled bigint, position bigint, "
    "doc_id bigint, copy bigint, doc_offset bigint, n_tokens bigint"
)


def transformer_costs(
    lengths: Sequence[int], model_width: int = 4096, overhead: float = 64
) -> dict[int, float]:
    """Estimate the cost of each sequence length in token equivalents: fixed overhead, dense layers and attention."""
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def pack_sequences(
    lengths_df: DataFrame, costs: Mapping[int, float], shard_pieces: int = 20_000
) -> DataFrame:
    """Assign documents (`doc_id`, `n_tokens`) to sequences. `costs` maps each allowed sequence length to its cost.

    Only documents longer than the maximum sequence length are split, into chunks of that length plus a remainder. Each
    output row places `n_tokens` tokens of a document, starting at `doc_offset`, at `position` in sequence
    `sequence_id`. `capacity` is the length of that sequence and `filled` is the total number of tokens assigned to it.

    Every token is placed exactly once. Documents with a zero or null token count produce no chunks. Duplicate rows are
    all placed, with a zero-based index in `copy`, and a null `doc_id` is treated as a regular ID. Ties in length are
    broken by ID, so the result is independent of partitioning. Other columns are ignored.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("Expected positive sequence lengths with positive costs")
    max_length = max(costs)
    docs_df = materialize(
        lengths_df.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS length")
        .groupBy("doc_id", "length")
        .agg(count("*").alias("copies"))
    ).filter("length > 0")
    num_chunks = docs_df.selectExpr(
        f"coalesce(sum(copies * ceil(length / {max_length})), 0)"
    ).first()[0]
    num_shards = num_chunks // shard_pieces + 1
    chunks_df = (
        docs_df.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_ROW})) AS first_copy"
        )
        .repartition("doc_id", "length", "first_copy")
        .selectExpr(
            "*",
            f"explode(sequence(first_copy, least(first_copy + {_COPIES_PER_ROW}, copies) - 1)) AS copy",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_length})) AS doc_offset"
        )
        .selectExpr(
            f"pmod(xxhash64(doc_id, length, copy, doc_offset), {num_shards}) AS shard",
            *("doc_id", "copy", "doc_offset"),
            f"least(length - doc_offset, {max_length}) AS n_tokens",
        )
    )
    pack = partial(_pack_shard, dict(costs))
    return map_groups(
        chunks_df, ["shard"], lambda shard: pack(shard), _PLACEMENT_SCHEMA
    )


def assemble_sequences(
    placements_df: DataFrame, tokens_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build the planned sequences from `tokens_df`, which must have one row of `token_ids` per placed `doc_id`.

    Returns one row per `sequence_id` with its `token_ids`, padded to capacity, and its chunk offsets in `starts`.
    """
    chunk_token_ids = F.slice(
        "token_ids", (col("doc_offset") + 1).cast("int"), col("n_tokens").cast("int")
    ).alias("ids")
    docs_df = tokens_df.selectExpr("doc_id AS tokens_of", "token_ids")
    padding = array_repeat(lit(pad_id), expr("int(capacity - filled)"))
    return (
        placements_df.join(docs_df, expr("doc_id <=> tokens_of"))
        .groupBy("sequence_id", "capacity", "filled")
        .agg(
            sort_array(collect_list(struct("position", chunk_token_ids))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("token_ids"),
            col("pieces.position").alias("starts"),
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Pack `sizes` in order using best fit. Returns each chunk's (sequence, position) and the tokens per sequence."""
    placements, token_counts, remaining_tokens = [], [], sum(sizes)
    open_sequences: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_capacity, sequence_idx = open_sequences.pop(best_fit_idx)
        else:
            _, free_capacity = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            sequence_idx = len(token_counts)
            token_counts.append(0)
        placements.append((sequence_idx, token_counts[sequence_idx]))
        token_counts[sequence_idx] += size
        remaining_tokens -= size
        if free_capacity > size:
            insort(open_sequences, (free_capacity - size, sequence_idx))
    return placements, token_counts


def cheapest_capacity(n_tokens: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest allowed length that fits `n_tokens`, breaking ties by shortest length."""
    return min((cost, length) for length, cost in costs.items() if length >= n_tokens)[
        1
    ]


def _pack_shard(costs: dict[int, float], shard: pa.Table) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "copy", "doc_offset")]
    chunks = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
    placements, token_counts = pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    sequence_indices, positions = np.array(placements).T
    return pa.table(
        {
            "sequence_id": chunks["shard"].to_numpy() << 32 | sequence_indices,
            "capacity": np.array(
                [cheapest_capacity(n_tokens, costs) for n_tokens in token_counts]
            )[sequence_indices],
            "filled": np.array(token_counts)[sequence_indices],
            "position": positions,
            **{
                name: chunks[name]
                for name in ("doc_id", "copy", "doc_offset", "n_tokens")
            },
        }
    )
