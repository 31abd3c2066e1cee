"""Exact token counts for byte-level BPE, with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the BPE merges may segment it differently. Each entry
is therefore encoded once up front to find those that do. When counting, a pre-token in that set counts as 1 directly,
and only the others go through the merges.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from hirefunnel.llm.pieces import TextSplitter, PieceCache, load_tokenizer, segment_sums
from hirefunnel.llm.tasks import map_texts

# The byte-level split pattern for Latin text, whose character classes are stable across Unicode versions.
_LETTERS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_LATIN_PIECE = re.compile(rf" [\t\n\r -~{_LETTERS}]*")
_LATIN_PRE_TOKEN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?\d+| ?[^\s\d{_LETTERS}]+|\s+(?!\S)|\s+"
)
_LATIN_CODES = range(0x250)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Count the tokens in each text, without truncation or added BOS/EOS tokens.

    Null and empty texts count as 0. A special token's string inside a text counts as one token. Rows are counted
    independently, with no shuffle. The tokenizer is broadcast, so only the driver needs the tokenizer file.
    """
    counter = spark.sparkContext.broadcast(TokenCounter(load_tokenizer(tokenizer_path)))
    return map_texts(text, lambda texts: pa.array(counter.value.count(texts)), "bigint")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token in isolation."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )


class TokenCounter:
    """Counts byte-level BPE tokens. Raises ValueError for tokenizers where the fast path could miscount."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and not tokenizer.normalizer
        )
        is_plain_bpe = (
            isinstance(tokenizer.model, models.BPE) and not tokenizer.model.dropout
        )
        if not (is_byte_level and is_plain_bpe) or any(
            token.lstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "Counting needs byte-level BPE without normalizer, dropout or conditions on added tokens"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._tokenizer = tokenizer
        self._cutter = TextSplitter(tokenizer)
        self._whole = find_single_token_strings(tokenizer)
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        self._spellings = [
            to_byte_level(chr(code_point))[0][0] for code_point in _LATIN_CODES
        ]

    def count(self, texts: list[bytes]) -> np.ndarray:
        pieces, offsets = self._cutter.cut(texts)
        return segment_sums(self._memo.lookup(pieces).to_numpy(), offsets)

    def pre_tokens(self, piece: str) -> list[str]:
        """Split a piece into byte-level pre-tokens. Latin text uses a regex to avoid the library's slow offset tracking."""
        if _LATIN_PIECE.fullmatch(piece):
            return [
                pre_token.translate(self._spellings)
                for pre_token in _LATIN_PRE_TOKEN.findall(piece)
            ]
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        ]

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._count_pieces, pa.int32())

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        counts = []
        for piece in pieces:
            segments = self._special.split(piece)
            count = len(segments) - 1
            for segment in segments:
                for pre_token in self.pre_tokens(segment):
                    count += 1 if pre_token in self._whole else len(tokenize(pre_token))
            counts.append(count)
        return counts
