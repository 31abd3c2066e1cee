import io
import math
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirefunnel.llm import queries, recipes
from hirefunnel.llm.elias_fano import EliasFano
from hirefunnel.llm.files import FileSet
from hirefunnel.llm.pieces import load_tokenizer
from hirefunnel.llm.tables import get_tokenizer_path
from hirefunnel.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TOKENIZER_PATH = get_tokenizer_path(recipes.SHARD_TOKENIZER)


def compute_expected_layout(rows, tokenizer_path=TOKENIZER_PATH, eos_token_id=1):
    """Yield (start offset, doc_id, token IDs) for each of the already sorted (doc_id, text) rows."""
    tokenizer = load_tokenizer(tokenizer_path)
    start = 0
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield start, doc_id, token_ids
        start += len(token_ids)


def read_shard_rows(spark, shard_dir):
    return collect_sorted_tuples(
        read_token_shards(spark, shard_dir), "start", "doc_id", "token_ids"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)).map(sorted))
def test_elias_fano_round_trips_any_sorted_sequence(values):
    encoded = EliasFano.read(
        io.BytesIO(bytes(EliasFano.encode(np.array(values, np.uint64))))
    )
    assert encoded.between(0, len(values)).tolist() == list(encoded) == values


def test_elias_fano_supports_random_access_in_near_minimal_space():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 700, 20_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(bytes(encoded)) / len(values) < math.log2(700) + 2.2
    assert [encoded[i] for i in (0, 255, 256, 257, 19_999)] == values[
        [0, 255, 256, 257, 19_999]
    ].tolist()
    assert encoded.between(250, 1030).tolist() == values[250:1030].tolist()
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_query_digests_match_reference_tokenizer(spark, typical_dir):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(typical_dir, "documents")
    )
    digests_df = queries.token_shard_digests(spark, typical_dir)
    assert digests_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert collect_sorted_tuples(digests_df) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for start, doc_id, token_ids in compute_expected_layout(rows)
    ]


@pytest.mark.parametrize(
    ("name", "end_id"),
    [(recipes.SHARD_TOKENIZER, 1), (recipes.COUNTING_TOKENIZER, 70_000)],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (90, "twice"),
        (90, "twice"),
    ]
    rows += [(91, generate_text(1, 150_000)), (2**63 - 1, "greatest")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows[::-1]]
        )
    )
    write_token_shards(
        docs_df, tmp_path / "with space", get_tokenizer_path(name), end_id
    )
    assert read_shard_rows(spark, tmp_path / "with space") == list(
        compute_expected_layout(rows, get_tokenizer_path(name), end_id)
    )


def test_shards_roll_over_when_full_and_are_readable_without_spark(spark, tmp_path):
    texts = [generate_text(i, 30) for i in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        write_token_shards(
            make_documents_df(spark, texts),
            tmp_path,
            TOKENIZER_PATH,
            1,
            shard_tokens=200,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = list(compute_expected_layout(enumerate(texts)))
    assert read_shard_rows(spark, tmp_path) == expected

    files = sorted(tmp_path.glob("*.ids"))
    assert len(files) >= 12
    assert [i for file in files for i in np.fromfile(file, "<u2")] == [
        token_id for *_, token_ids in expected for token_id in token_ids
    ]
    assert (
        TokenShard(FileSet(str(tmp_path)), files[0].stem)[3].tolist() == expected[3][2]
    )


def test_uncommitted_files_are_ignored_and_overwrites_are_rejected(spark, tmp_path):
    (tmp_path / "0000000-00000-lost.ids").write_bytes(b"left by a lost executor")
    write_token_shards(make_documents_df(spark, ["one"]), tmp_path, TOKENIZER_PATH, 1)
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, ["two"]), tmp_path, TOKENIZER_PATH, 1
        )
    assert read_shard_rows(spark, tmp_path) == list(
        compute_expected_layout([(0, "one")])
    )
