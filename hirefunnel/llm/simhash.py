"""Near-duplicate detection with SimHash, using an exact anchor-point similarity join.

The anchors are the codewords of the length-31 Hamming code, a perfect covering code of radius 1: every 31-bit string
has exactly one anchor, its home anchor, at most one bit away. If two strings differ in t bits, each is within 1 + t
bits of the other's home anchor. Each fingerprint is therefore replicated to the anchors within the covering radius
plus the threshold, and compared with the fingerprints whose home is that anchor. See Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances" (2014).

A code over all 64 bits would need thousands of replicas per fingerprint, or assign a fixed fraction of the corpus to
every anchor. The code is therefore applied to 31 bits of each half, with the threshold split between them:
fingerprints within 4 bits differ by at most 2 in the low half or by at most 1 in the high half. Each pair only needs
to be compared at the larger of its two home anchors. This gives an average replication factor of 87 across 2^27
anchors, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hirefunnel.llm.staging import stage_to_parquet, row_struct
from hirefunnel.llm.tasks import map_texts, map_batches
from hirefunnel.llm.tiles import (
    compute_cell_sizes,
    replicate_to_tiles,
    reduce_to_star_edges,
)
from hirefunnel.operators.components import connected_components
from hirefunnel.operators.grouping import first_per_key
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
_SIZE_ESTIMATE_STRIDE = 32
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, A-Z are lowercased, and repeated shingles count once per occurrence. A text
    shorter than `shingle_words` forms a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest doc_id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; texts without words get no special
    handling. Duplicate rows are preserved. A row with a null doc_id is still matched but cannot supply the component
    ID, which is null if every doc_id in the component is null. Other columns are ignored.
    """
    fingerprints = stage_to_parquet(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    grouped = materialize(with_fingerprint_group(fingerprints, max_distance))
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), count("*").alias("size")
    )
    joined = lookup_join(
        grouped,
        materialize(group_stats.filter("size > 1").drop("size")),
        ["group"],
        "left",
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `find_near_duplicate_groups`, with all input columns.

    Null doc_ids sort last. Ties are broken by a hash of the text, and rows that tie on both are deduplicated. `docs`
    is scanned twice, so it should be persisted. Only the second scan passes the text column downstream.
    """
    sort_keys = {
        "unnamed": isnull("doc_id"),
        "id": coalesce("doc_id", lit(0)),
        "text_hash": xxhash64("text"),
    }
    key_cols = [column.alias(name) for name, column in sort_keys.items()]
    key_names = list(sort_keys)
    fingerprints = stage_to_parquet(
        docs.select(
            *key_cols, simhash(col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    retained_keys = first_per_key(
        with_fingerprint_group(fingerprints, max_distance), ["group"], key_names
    ).select(*key_names)
    return (
        docs.select(row_struct(), *key_cols)
        .dropDuplicates(key_names)
        .join(retained_keys, key_names, "left_semi")
        .select("row.*")
    )


def with_fingerprint_group(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = 1024
) -> DataFrame:
    """Add `group`, the smallest `fingerprint` in each row's connected component. `df` is scanned more than once."""
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "The distance must be from 0 to 7 bits; beyond that a fingerprint has too many anchors"
        )
    spark = df.sparkSession
    fingerprints = materialize(
        df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(spark), "fingerprint")
    )
    flip_masks = _build_anchor_flip_masks(spark, max_distance)
    # The size estimate only affects how an anchor's work is tiled, never which pairs are compared.
    sample = fingerprints.filter(
        pmod(F.hash("fingerprint", lit(1)), lit(_SIZE_ESTIMATE_STRIDE)) == 0
    )
    cell_sizes = compute_cell_sizes(
        _replicate_to_anchors(sample, flip_masks), _SIZE_ESTIMATE_STRIDE
    )
    tiled = replicate_to_tiles(
        _replicate_to_anchors(fingerprints, flip_masks),
        cell_sizes,
        "fingerprint",
        tile_side,
    )
    edges = map_batches(
        tiled.repartition("cell", "tile").sortWithinPartitions("cell", "tile"),
        partial(_link_in_tiles, max_distance),
        "fingerprint bigint, other bigint",
    )
    groups = connected_components(edges).toDF("fingerprint", "group")
    return lookup_join(df, groups, ["fingerprint"], "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _build_anchor_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup table of XOR masks (`flips`) that map a half with a given `syndrome` to each anchor in range.

    A bit string's syndrome is the XOR of the 1-based positions of its set bits; anchors have syndrome 0.
    The table has 5,489 rows for a distance of 4 and fewer than 75,000 for any supported distance.
    """
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    flip_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": sum(1 << pos - 1 for pos in positions),
        }
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for n_flips in range(_COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, _CODE_BITS + 1), n_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(flip_masks))


def _replicate_to_anchors(fingerprints: DataFrame, flip_masks: DataFrame) -> DataFrame:
    """Replicate each fingerprint to its anchors, with one `cell` per anchor."""
    parity_checks = [
        sum(1 << pos - 1 for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1)
        for bit in range(5)
    ]
    syndrome = " + ".join(
        f"bit_count(bits & {mask}L) % 2 * {1 << bit}L"
        for bit, mask in enumerate(parity_checks)
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0L, 1L)) AS half")
        .selectExpr(
            "*",
            f"shiftright(fingerprint, int(32 * half)) & {(1 << _CODE_BITS) - 1} AS bits",
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", "bits ^ shiftright(shiftleft(1L, int(syndrome)), 1) AS home")
        .join(broadcast(flip_masks), ["half", "syndrome"])
        .selectExpr("fingerprint", "half", "home", "bits ^ flips AS anchor")
        .filter("anchor >= home")
        .selectExpr(
            "2 * anchor + half AS cell", "anchor = home AS at_home", "fingerprint"
        )
    )


def _link_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield star edges with the same connectivity as all pairs within `max_distance`. Rows must be sorted by tile."""
    star_edges = np.empty((2, 0), np.int64)
    for batch in _align_batches_to_tiles(batches):
        for edges in _find_close_pairs(batch, max_distance):
            star_edges = reduce_to_star_edges(np.hstack([star_edges, edges]))
            if star_edges.shape[1] > _PAIR_BATCH_SIZE // 8:
                yield pa.record_batch(list(star_edges), ["fingerprint", "other"])
                star_edges = star_edges[:, :0]
    yield pa.record_batch(list(star_edges), ["fingerprint", "other"])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(combined)[-1]
        pending = [combined[last_start:]]
        if last_start:
            yield combined[:last_start]
    yield from pending


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    cells = batch["cell"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(tiles, prepend=-1))


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each tile's (home, member) pairs within `max_distance` on all 64 bits, in chunks of bounded size."""
    fingerprints = batch["fingerprint"].to_numpy()
    tile_offsets = np.append(_tile_starts(batch), len(batch))
    home_indices, member_indices = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in ("as_home", "as_member")
    )
    member_offsets = np.searchsorted(member_indices, tile_offsets)
    home_tiles = np.searchsorted(tile_offsets, home_indices, side="right") - 1
    member_starts = member_offsets[home_tiles]
    candidate_counts = np.diff(member_offsets)[home_tiles]
    for chunk in np.split(
        np.arange(len(home_indices)),
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _PAIR_BATCH_SIZE)) + 1,
    ):
        counts = candidate_counts[chunk]
        candidates = np.repeat(
            member_starts[chunk] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        left = np.repeat(fingerprints[home_indices[chunk]], counts)
        right = fingerprints[member_indices[candidates]]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        if is_match.any():
            yield np.stack([left[is_match], right[is_match]])
