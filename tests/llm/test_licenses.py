import random
import re

import pytest

from hirefunnel.llm import queries
from hirefunnel.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BASELINE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
FINDER = NoticeFinder(NOTICES)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def scan_notices(text):
    return [
        (m["label"], m["edits"], text[m["begin"] : m["end"]])
        for m in FINDER.scan(text.encode())["notices"]
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_query_finds_all_exact_matches(spark, typical_dir):
    results = collect_by_id(queries.license_notices(spark, typical_dir))
    for row in read_parquet_rows(typical_dir, "documents"):
        words, result = split_words(row["text"]), results[row["doc_id"]]
        exact_matches = {
            start: label
            for start in range(len(words))
            for phrase, label in BASELINE_PHRASES.items()
            if tuple(words[start : start + len(phrase)]) == phrase
        }
        assert (result["n_words"], result["n_base"]) == (len(words), len(exact_matches))
        assert (result["first_word"], result["last_word"]) == (
            min(exact_matches, default=None),
            max(exact_matches, default=None),
        )
        assert result["base_labels"] == ",".join(sorted(set(exact_matches.values())))
        assert set(exact_matches.values()) <= set(result["labels"].split(","))
        assert (0 < result["score"] <= 1) if result["labels"] else result["score"] == 0
    assert {"mit", "apache", "gpl", "reserved", "cc-by-nc"} <= {
        result["labels"] for result in results.values()
    }


# The misspelled notices are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 (MIT\n  License)", [("mit", 0, "MIT\n  License")]),
        ("mit license mit license", [("mit", 0, "mit license")] * 2),
        ("the Apache Licence, v2", [("apache", 1, "Apache Licence")]),
        ("GNU Genral Pub1ic License.", [("gpl", 2, "Genral Pub1ic License")]),
        ("MITLicense", [("mit", 1, "MITLicense")]),
        ("Al rights re served", [("reserved", 2, "Al rights re served")]),
        ("Genral Pub1ic Licence", []),
        ("to submit licenses or permit license plates", []),
    ],
)
def test_match_spans_and_edit_distances(text, expected):
    assert scan_notices(text) == expected


def test_seed_based_search_matches_brute_force():
    rng = random.Random(0)
    phrase = "general public license"
    finder = NoticeFinder([Notice(phrase, "gpl", 3)])
    for _ in range(300):
        mutated_chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(mutated_chars))
            mutated_chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "elc é", k=rng.randint(0, 1)
            )
        text = (
            rng.choice(["", "a ", "general "])
            + "".join(mutated_chars)
            + rng.choice(["", " e", " public"])
        )
        words = split_words(text)
        ngrams = (
            " ".join(words[start:stop])
            for start in range(len(words))
            for stop in range(start + 1, len(words) + 1)
        )
        min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)
        assert [match["edits"] for match in finder.scan(text.encode())["notices"]] == [
            min_distance
        ] * (min_distance <= 3), text


def test_handles_edge_case_long_and_duplicate_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200_000)} MIT License",
        "apache license " * 3000,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    scanned_df = scan_licenses(docs.union(docs)).selectExpr(
        "doc_id", "n_words", "size(notices) AS n"
    )
    notice_counts = [0] * len(EDGE_CASE_TEXTS) + [1, 3000]
    assert collect_sorted_tuples(scanned_df) == sorted(
        2
        * [
            (doc_id, len(split_words(text)), notice_counts[doc_id])
            for doc_id, text in enumerate(texts)
        ]
    )
