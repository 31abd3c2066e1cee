import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, when
from xxhash import xxh64_intdigest

from hirefunnel.llm import queries
from hirefunnel.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprint_group,
)
from hirefunnel.llm.tables import read_table
from hirefunnel.llm.tiles import compute_cell_sizes, replicate_to_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    find_connected_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def compute_expected_groups(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def flip_random_bits(bits, count, rng):
    return to_signed_int64(
        bits ^ sum(1 << position for position in rng.sample(range(64), count))
    )


def run_fingerprint_grouping(spark, fingerprints, **options):
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint")
    return dict(
        collect_sorted_tuples(
            with_fingerprint_group(df, **options), "fingerprint", "group"
        )
    )


def test_query_matches_brute_force(spark, typical_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_parquet_rows(typical_dir, "documents")
    }
    expected = compute_expected_groups(fingerprints)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert collect_sorted_tuples(queries.simhash_duplicates(spark, typical_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize("max_distance", [0, 3, 4, 5])
def test_groups_pairs_at_max_hamming_distance_but_not_beyond(spark, max_distance):
    rng = random.Random(max_distance)
    base_fingerprints = [
        0,
        -1,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(600)),
    ]
    fingerprints = {
        *base_fingerprints,
        *(
            flip_random_bits(bits, max_distance + i % 2, rng)
            for i, bits in enumerate(base_fingerprints)
        ),
    }
    assert run_fingerprint_grouping(
        spark, fingerprints, max_distance=max_distance
    ) == compute_expected_groups({i: i for i in fingerprints}, max_distance)


def test_skewed_buckets_and_long_chains_lose_no_edges(spark):
    rng, chain = random.Random(0), [12345]
    while len(chain) < 60:
        chain.append(flip_random_bits(chain[-1], 4, rng))
    fingerprints = {
        *chain,
        *(
            flip_random_bits(-987654321987654321, rng.randint(2, 6), rng)
            for _ in range(1200)
        ),
    }
    assert run_fingerprint_grouping(
        spark, fingerprints, tile_side=40
    ) == compute_expected_groups({bits: bits for bits in fingerprints})


def test_each_home_member_pair_appears_in_exactly_one_bounded_tile(spark):
    members_df = spark.range(300).selectExpr(
        "IF(id < 290, 1, 2) AS cell", "id % 3 = 0 AS at_home", "id"
    )
    tiles = replicate_to_tiles(
        members_df, compute_cell_sizes(members_df), "id", 20
    ).groupBy("cell", "tile")
    tiles = tiles.agg(
        *(collect_list(when(col(role), col("id"))) for role in ("as_home", "as_member"))
    ).collect()
    assert (
        max(len(home_ids) + len(member_ids) for *_, home_ids, member_ids in tiles) < 70
    )
    pairs = sorted(
        (home_id, member_id)
        for *_, home_ids, member_ids in tiles
        for home_id in home_ids
        for member_id in member_ids
    )
    assert pairs == [
        (a, b) for a in range(0, 300, 3) for b in range(300) if (a < 290) == (b < 290)
    ]


def test_grouping_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three",
        "ONE  two\nThree",
        "a b c d e",
        generate_text(1, 70_000),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = compute_expected_groups(fingerprints)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert collect_sorted_tuples(groups_df) == [
        (doc_id, to_signed_int64(bits), expected[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    long_text = generate_text(1, 4000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, generate_text(2)),
        (7, generate_text(2)),
        (7, generate_text(3)),
        (None, generate_text(4)),
    ]
    rows += [(8, None), (9, ""), *((100 + i, generate_text(5)) for i in range(500))]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (None, 3, 7, 7, 8, 100)
    ]


def test_deduplication_shuffles_texts_only_once(spark, typical_dir, static_shuffles):
    deduplicated_df = drop_near_duplicates(read_table(spark, typical_dir, "documents"))
    assert (
        get_physical_plan(deduplicated_df).split("FileScan")[0].count("Exchange") == 1
    )
    assert (
        deduplicated_df.count()
        == queries.simhash_duplicates(spark, typical_dir)
        .select("component_id")
        .distinct()
        .count()
    )
