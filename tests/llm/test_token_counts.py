from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from hirefunnel.llm import queries, recipes
from hirefunnel.llm.pieces import TextSplitter, PieceCache, load_tokenizer
from hirefunnel.llm.tables import get_tokenizer_path
from hirefunnel.llm.tasks import slice_by_size
from hirefunnel.llm.token_counts import (
    TokenCounter,
    token_count,
    find_single_token_strings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

TOKENIZER_PATH = get_tokenizer_path(recipes.COUNTING_TOKENIZER)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "the",
    "é",
    "7",
    ".",
    "<",
    "<|endoftext|>",
    "語",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = load_tokenizer(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(load_tokenizer(TOKENIZER_PATH))


def test_query_counts_match_reference_tokenizer(spark, typical_dir, library_count):
    counts_df = queries.document_token_counts(spark, typical_dir)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := library_count(row["text"]),
            count > 1024,
        )
        for row in read_parquet_rows(typical_dir, "documents")
    ]
    assert [dtype for _, dtype in counts_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_tuples(counts_df) == sorted(expected)


def test_token_count_handles_edge_case_long_and_duplicate_texts(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    counts_df = docs_df.union(docs_df).select(
        "doc_id", token_count(spark, col("text"), TOKENIZER_PATH)
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        2 * list(enumerate(map(library_count, texts)))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_texts(
    counter, library_count, texts
):
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(library_count, texts)
    )


def test_latin_pre_tokenization_matches_reference_tokenizer(counter):
    pre_tokenize = load_tokenizer(TOKENIZER_PATH).pre_tokenizer.pre_tokenize_str
    char_class_cases = (
        f" a{char}a{char}1{char}.{char} {char}\n{char}'{char}"
        for char in map(chr, range(0x300))
    )
    short_cases = (
        " " + "".join(parts)
        for parts in product([*" \n\t'sé7.", "re", "ll", "S", ""], repeat=4)
    )
    for piece in (*char_class_cases, *short_cases):
        assert counter.pre_tokens(piece) == [
            pre_token for pre_token, _ in pre_tokenize(piece)
        ], piece


def test_vocabulary_entry_unreachable_by_bpe_merges_is_not_a_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert TokenCounter(tokenizer).count([b"abc", b"ab"]).tolist() == [2, 1]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(load_tokenizer(get_tokenizer_path(recipes.SHARD_TOKENIZER)))
    no_split_tokenizer = load_tokenizer(TOKENIZER_PATH)
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    with pytest.raises(ValueError, match="space"):
        TextSplitter(no_split_tokenizer)


@pytest.mark.parametrize(
    ("max_bytes", "computed_twice"), [(1 << 20, False), (40, True)]
)
def test_cache_is_correct_with_and_without_eviction(max_bytes, computed_twice):
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or list(map(len, pieces)),
        pa.int32(),
        max_bytes,
    )
    pieces = [b"x" * (i % 9) for i in range(30)]
    for _ in range(3):
        assert cache.lookup(pa.array(pieces, pa.large_binary())).to_pylist() == list(
            map(len, pieces)
        )
    assert (len(cache_misses) > len(set(cache_misses))) == computed_twice


def test_large_batches_are_sliced_at_text_boundaries():
    texts = pa.array([b"x" * (3 << 20), b"x" * (20 << 20), b"", b"y"])
    assert list(slice_by_size(texts)) == [slice(0, 2), slice(2, 4)]
