"""Named queries: each applies one operator, with the production settings, to a full table in a data directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    to_json,
)

from hirefunnel.llm import recipes
from hirefunnel.llm.language import train_language_identifier
from hirefunnel.llm.licenses import LICENSE_NAMES, scan_licenses
from hirefunnel.llm.mixing import build_mixing_plan
from hirefunnel.llm.packing import pack_sequences
from hirefunnel.llm.quality import evaluate_quality
from hirefunnel.llm.simhash import find_near_duplicate_groups
from hirefunnel.llm.tables import read_table, get_tokenizer_path
from hirefunnel.llm.tasks import to_utf8_bytes
from hirefunnel.llm.token_shards import map_token_shards, write_token_shards
from hirefunnel.llm.vector_join import find_near_duplicate_vectors
from hirefunnel.session import new_work_dir


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = new_work_dir(spark, "token-shards")
    write_token_shards(
        docs,
        shard_dir,
        get_tokenizer_path(recipes.SHARD_TOKENIZER),
        recipes.END_OF_DOCUMENT_ID,
    )
    return map_token_shards(
        spark,
        shard_dir,
        _checksum_token_ids,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document. Base columns cover exact matches of the three main license names."""
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(license_names),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("bigint").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        _join_distinct_sorted(exact_matches["label"]).alias("base_labels"),
        _join_distinct_sorted(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
        to_json("notices").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and keep the first of each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 256 to 4,096 tokens."""
    return pack_sequences(
        recipes.training_lengths(read_table(spark, data_dir, "documents")),
        recipes.SEQUENCE_COSTS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        _join_distinct_sorted(col("failed_signals")).alias("failed_signals"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a sampling rate so that every domain gets its target share of the tokens."""
    docs = read_table(spark, data_dir, "documents")
    labels = recipes.domain_labels(docs, read_table(spark, data_dir, "labels"))
    plan = build_mixing_plan(
        docs, labels, recipes.text_token_count(spark), recipes.MIXTURE
    )
    share_cols = [
        coalesce(col("domains")[name], lit(0.0)).alias(f"p_{name}")
        for name in recipes.MIXTURE.weights
    ]
    return plan.select("doc_id", "n_tokens", "rate", "copies", *share_cols)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(to_utf8_bytes(col("doc_id"))) % 3 == 1
    prediction = train_language_identifier(docs.filter(~is_held_out)).identify(
        col("text")
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed the 1,024-token context length."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(to_utf8_bytes(col("text"))).cast("bigint").alias("n_bytes"),
        recipes.text_token_count(spark).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > recipes.CONTEXT_TOKENS)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash, using four-word shingles and a maximum Hamming distance of 4."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _checksum_token_ids(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each `token_ids` list with its length and its CRC-32, computed over little-endian uint32 values."""
    ids = documents["token_ids"].values.to_numpy().astype("<u4")
    offsets = documents["token_ids"].offsets.to_pylist()
    checksums = pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
    lengths = documents["token_ids"].value_lengths().cast(pa.int64())
    return (
        documents.drop_columns("token_ids")
        .append_column("n_tokens", lengths)
        .append_column("ids_crc32", checksums)
    )
