"""Read and write a tokenized corpus as binary shards with Elias-Fano encoded document boundaries.

Each shard consists of two files:

- NAME.ids contains only the concatenated token ids of its documents, so a trainer can memory-map it. Ids are unsigned
  little-endian integers: 16-bit if the vocabulary fits, otherwise 32-bit.
- NAME.idx contains a header (magic, bytes per id, number of null doc_ids, minimum doc_id) and two Elias-Fano
  sequences: the document boundaries in NAME.ids, and the doc_ids as offsets from the minimum.

The folder's manifest lists each shard with `n_docs`, `n_tokens` and `start`, its token offset in the corpus.
"""

import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from hirefunnel.llm.elias_fano import EliasFano
from hirefunnel.llm.files import FileSet, attempt_file_name
from hirefunnel.llm.pieces import TextSplitter, PieceCache, load_tokenizer, segment_sums
from hirefunnel.llm.tasks import map_batches, slice_by_size, to_utf8_bytes
from hirefunnel.operators.ordered import running_sum, with_preceding_aggregates
from hirefunnel.session import materialize

_MAGIC = b"EFTOKv1\n"
_HEADER = struct.Struct("<8sBIq")
_MAX_SHARD_DOCS = 1 << 20
_READ_BATCH_TOKENS = 2 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each row's full `text`, append `eos_id`, and write the token ids in ascending `doc_id` order.

    Null or empty text produces only the EOS token. Null doc_ids sort first. Duplicate rows are preserved, and ties on
    doc_id are broken by a hash of the text. Other columns are ignored, and empty input produces no shards.
    Each task rolls over to a new shard once the current one reaches `shard_tokens` tokens.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        DocumentEncoder(load_tokenizer(tokenizer_path), eos_id)
    )
    files = FileSet.new(spark, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes(col("text")).alias("text")
    )
    shards = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(_write_shards, files, encoder, shard_tokens),
        "name string, n_docs bigint, n_tokens bigint",
    )
    files.commit(
        with_preceding_aggregates(
            materialize(shards), [], ["name"], start=running_sum(col("n_tokens"))
        )
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its token offset in the corpus) and `token_ids`."""
    return map_token_shards(
        spark,
        folder,
        lambda batch: batch,
        "doc_id bigint, start bigint, token_ids array<int>",
    )


def map_token_shards(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each document batch in the worker that reads it, to avoid transferring the token ids."""
    files = FileSet.at(spark, folder)
    return map_batches(
        files.manifest(spark),
        lambda entries: map(transform, _read_shards(files, entries)),
        schema,
    )


class TokenShard:
    """Random-access reader for a shard's documents by position. Only the compact index is held in memory."""

    def __init__(self, files: FileSet, name: str):
        self._files, self._name = files, name
        with files.open(f"{name}.idx") as index_file:
            magic, id_bytes, self._unnamed, self._first_doc_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{name}.idx is not the index of a token shard")
            self.boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.ids(self.boundaries[position], self.boundaries[position + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids in the range [start, end), ignoring document boundaries."""
        width = self._id_type.itemsize
        with self._files.open(f"{self._name}.ids") as ids_file:
            return np.frombuffer(
                ids_file.read_at((end - start) * width, start * width),
                self._id_type,
                end - start,
            )

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.between(0, len(self._doc_ids)).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


class DocumentEncoder:
    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        self._tokenizer = tokenizer
        self._cutter = TextSplitter(tokenizer)
        self._end_id = eos_id
        self.id_type = np.dtype(
            "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and each text's token count including EOS."""
        pieces, offsets = self._cutter.cut(texts)
        encoded = self._memo.lookup(pieces)
        lengths = segment_sums(encoded.value_lengths().to_numpy(), offsets)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), self._end_id
        )
        return token_ids.astype(self.id_type, copy=False), lengths + 1

    @cached_property
    def _memo(self) -> PieceCache:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return PieceCache(
            self._encode_pieces, pa.list_(pa.from_numpy_dtype(self.id_type))
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]


class _EncodedBatch(NamedTuple):
    """A batch of consecutive tokenized documents."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def _write_shards(
    files: FileSet,
    encoder: Broadcast,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        _EncodedBatch(
            batch["doc_id"][row_slice],
            *encoder.value.encode(batch["text"][row_slice].to_pylist()),
        )
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    )
    for shard_idx, first_batch in enumerate(encoded_batches):
        entry = _write_shard(
            files,
            attempt_file_name(shard_idx),
            chain([first_batch], encoded_batches),
            shard_tokens,
        )
        yield pa.RecordBatch.from_pylist([entry])


def _write_shard(
    files: FileSet,
    name: str,
    encoded_batches: Iterator[_EncodedBatch],
    shard_tokens: int,
) -> dict:
    """Write batches until the shard is full or the input is exhausted, and return its manifest entry."""
    doc_id_chunks = []
    lengths = []
    n_docs = 0
    n_tokens = 0
    with files.create(f"{name}.ids") as ids_file:
        for batch in encoded_batches:
            ids_file.write(batch.ids)
            doc_id_chunks.append(batch.doc_ids.drop_null().to_numpy().copy())
            lengths.append(batch.lengths)
            n_docs, n_tokens = n_docs + len(batch.lengths), n_tokens + len(batch.ids)
            if n_tokens >= shard_tokens or n_docs >= _MAX_SHARD_DOCS:
                break

    doc_ids = np.concatenate(doc_id_chunks)
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    with files.create(f"{name}.idx") as index_file:
        index_file.write(
            _HEADER.pack(
                _MAGIC, batch.ids.itemsize, n_docs - len(doc_ids), first_doc_id
            )
        )
        index_file.write(
            bytes(EliasFano.encode(np.cumsum(np.concatenate([[0], *lengths]))))
        )
        index_file.write(
            bytes(EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)))
        )
    return {"name": name, "n_docs": n_docs, "n_tokens": n_tokens}


def _read_shards(
    files: FileSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(files, entry["name"])
        doc_ids = shard.doc_ids()
        boundaries = shard.boundaries.between(0, len(shard) + 1).astype(np.int64)
        batch_starts = np.flatnonzero(
            np.diff(boundaries[:-1] // _READ_BATCH_TOKENS, prepend=-1)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
            offsets = boundaries[start : stop + 1]
            token_ids = shard.ids(int(offsets[0]), int(offsets[-1])).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "token_ids": pa.ListArray.from_arrays(
                        (offsets - offsets[0]).astype(np.int32), token_ids
                    ),
                }
            )
