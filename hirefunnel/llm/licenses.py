"""Fuzzy matching of short license notices, tolerant of typos, misspellings and OCR errors.

Texts and notices are normalized to words joined by single spaces, so case, punctuation and line breaks do not count as
edits. A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so by the pigeonhole
principle every occurrence contains an exact seed match. A single Aho-Corasick pass finds all seeds, and the regex
library's fuzzy matching then verifies the few candidate positions.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from hirefunnel.llm.tasks import map_texts
from hirefunnel.llm.words import WORD, split_normalized_words


class Notice(NamedTuple):
    phrase: str
    label: str
    max_edits: int


# The names of the three most common software licenses.
LICENSE_NAMES = (
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 1),
    Notice("general public license", "gpl", 2),
)

# LICENSE_NAMES plus other license names and boilerplate phrases. Longer phrases tolerate more edits.
NOTICES = (
    *LICENSE_NAMES,
    Notice("permission is hereby granted free of charge", "mit", 3),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 3),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("cc by 4.0", "cc-by", 0),
    Notice("cc by-sa", "cc-by-sa", 0),
    Notice("cc by-nc", "cc-by-nc", 0),
    Notice("cc by-nd", "cc-by-nd", 0),
    Notice("released into the public domain", "public-domain", 3),
    Notice("all rights reserved", "reserved", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "label": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
        "word": pa.int64(),
        "begin": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each row's full `text` and return its `doc_id`, `n_words` and matched `notices`, ordered by position.

    A match is a span of whole words within Levenshtein distance `max_edits` of a notice. It contains the `phrase`,
    `label`, `edits`, `similarity` (1 minus edits per character), the index of its first `word`, and its character
    offsets [`begin`, `end`) in the original text. All indices are zero-based. Overlapping matches of the same notice
    are resolved by fewest edits, then earliest start, then shortest length.

    Null or empty text yields no words and no notices. Rows are scanned independently without a shuffle, so duplicate
    rows and null IDs are preserved. Other columns are ignored.
    """
    finder = NoticeFinder(notices)
    scan_result = map_texts(
        col("text"),
        lambda texts: pa.array(map(finder.scan, texts), _SCAN_RESULT_TYPE),
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    return docs_df.select("doc_id", scan_result.alias("scan")).select(
        "doc_id", "scan.*"
    )


class _Match(NamedTuple):
    """A verified span in the normalized text. Matches sort best first."""

    edits: int
    begin: int
    end: int
    notice: int


class NoticeFinder:
    def __init__(self, notices: Sequence[Notice]):
        self._notices = tuple(notices)
        self._phrases = [
            b" ".join(split_normalized_words(notice.phrase.encode())).decode()
            for notice in notices
        ]
        if not notices or any(
            len(phrase) <= notice.max_edits
            for phrase, notice in zip(self._phrases, notices)
        ):
            raise ValueError(
                "Expected notices that each have more characters than edits"
            )
        self._within_edits = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for phrase, notice in zip(self._phrases, notices)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (phrase, notice) in enumerate(zip(self._phrases, notices)):
            num_seeds = notice.max_edits + 1
            for begin, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[begin:end]
                self._seeds.add_word(
                    seed, (*self._seeds.get(seed, ()), (notice_idx, end))
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = split_normalized_words(text)
        normalized_text = b" ".join(words).decode(errors="replace")
        candidates = {
            (notice_idx, last_idx + 1 - seed_end)
            for last_idx, seed_entries in self._seeds.iter(normalized_text)
            for notice_idx, seed_end in seed_entries
        }
        matches = _remove_overlaps(
            {
                match
                for candidate in candidates
                for match in self._verify(normalized_text, *candidate)
            }
        )
        return {
            "n_words": len(words),
            "notices": self._report(text, matches) if matches else [],
        }

    def _verify(
        self, normalized_text: str, notice_idx: int, expected_begin: int
    ) -> Iterator[_Match]:
        """Yield matching whole-word spans whose start and length are within `max_edits` of the candidate's."""
        length = len(self._phrases[notice_idx])
        max_edits = self._notices[notice_idx].max_edits
        for begin in range(
            max(expected_begin - max_edits, 0),
            min(expected_begin + max_edits + 1, len(normalized_text)),
        ):
            if begin and normalized_text[begin - 1] != " ":
                continue
            for end in range(
                begin + length - max_edits,
                min(begin + length + max_edits, len(normalized_text)) + 1,
            ):
                if end < len(normalized_text) and normalized_text[end] != " ":
                    continue
                for edits, pattern in enumerate(self._within_edits[notice_idx]):
                    if pattern.fullmatch(normalized_text[begin:end]):
                        yield _Match(edits, begin, end, notice_idx)
                        break

    def _report(self, text: bytes, matches: list[_Match]) -> list[dict]:
        word_spans = [
            word.span() for word in WORD.finditer(text.decode(errors="replace"))
        ]
        normalized_offsets = list(
            accumulate((end - begin + 1 for begin, end in word_spans), initial=0)
        )
        records = []
        for match in sorted(matches, key=lambda match: (match.begin, match.notice)):
            start_word, stop_word = (
                bisect_left(normalized_offsets, offset)
                for offset in (match.begin, match.end)
            )
            records.append(
                {
                    "phrase": self._notices[match.notice].phrase,
                    "label": self._notices[match.notice].label,
                    "edits": match.edits,
                    "similarity": 1 - match.edits / len(self._phrases[match.notice]),
                    "word": start_word,
                    "begin": word_spans[start_word][0],
                    "end": word_spans[stop_word - 1][1],
                }
            )
        return records


def _remove_overlaps(matches: set[_Match]) -> list[_Match]:
    selected_matches, covered_positions = [], set()
    for match in sorted(matches):
        positions = {(match.notice, offset) for offset in range(match.begin, match.end)}
        if covered_positions.isdisjoint(positions):
            selected_matches.append(match)
            covered_positions |= positions
    return selected_matches
