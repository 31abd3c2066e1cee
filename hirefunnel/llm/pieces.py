"""Text splitting and caching, so that each distinct piece of text is tokenized once.

Byte-level tokenizers start a new pre-token at every space that is followed by a word, and never merge across
pre-tokens. A text can therefore be split at those spaces and tokenized piece by piece. Most pieces recur, so each
worker caches its results.
"""

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Possible lead bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's one  two,\n three \n\n 45 6789 (x) 's été 語   end  "
_COMPUTE_BATCH_SIZE = 1024
_CHUNK_BYTES = 1 << 20


class TextSplitter:
    """Splits texts only at pre-token boundaries. Raises ValueError if the tokenizer can merge across spaces."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False

        pieces, _ = self.cut([_PROBE_TEXT.encode()])
        pre_tokens = [
            part
            for piece in pieces.to_pylist()
            for part in _pre_tokenize(tokenizer, piece.decode())
        ]
        if pre_tokens != _pre_tokenize(tokenizer, _PROBE_TEXT) or any(
            " " in token.content or token.rstrip for token in added_tokens
        ):
            raise ValueError(
                "The tokenizer does not begin a pre-token at every space before a word"
            )

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts in order, and the offsets that delimit each text in that array."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ), np.searchsorted(piece_offsets, text_offsets)


class PieceCache:
    """Caches `compute` results per piece in Arrow arrays. Evicts the most recently added half above `max_bytes`."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        value_type: pa.DataType,
        max_bytes: int = 96 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.chunked_array([], pa.large_binary())
        self._values = pa.array([], value_type)

    def lookup(self, pieces: pa.Array) -> pa.Array:
        while self._pieces.nbytes + self._values.nbytes > self._max_bytes and len(
            self._pieces
        ):
            n_retained = len(self._pieces) // 2
            self._pieces, self._values = (
                self._pieces[:n_retained],
                self._values[:n_retained],
            )

        encoded = pieces.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._pieces, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return self._values.take(cache_indices[encoded.indices.to_numpy()])

    def _learn(self, pieces: pa.Array) -> None:
        texts = (piece.decode(errors="replace") for piece in pieces.to_pylist())
        values = [
            pa.array(self._compute(list(batch)), self._values.type)
            for batch in batched(texts, _COMPUTE_BATCH_SIZE)
        ]
        self._values = pa.concat_arrays([self._values, *values])
        # Extend only the last chunk, so an insert never holds a second copy of all cached pieces.
        chunks = self._pieces.chunks
        if chunks and chunks[-1].nbytes < _CHUNK_BYTES:
            pieces = pa.concat_arrays([chunks.pop(), pieces])
        self._pieces = pa.chunked_array([*chunks, pieces])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )
