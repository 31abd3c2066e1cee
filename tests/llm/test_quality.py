import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from hirefunnel.llm import queries
from hirefunnel.llm.quality import (
    filter_by_quality,
    evaluate_quality,
    sketch_signals,
    text_metrics,
    compute_thresholds,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def insert_pipes(text):
    return text.replace(" ", "| ")


def test_query_matches_reference_metrics_and_labels(spark, typical_dir):
    results = collect_by_id(queries.quality_verdicts(spark, typical_dir))
    for row in read_parquet_rows(typical_dir, "documents"):
        assert tuple(
            results[row["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(row["text"])
    assert not any(
        result["kept"] and result["base_failed"] for result in results.values()
    )

    labeled_results = [
        (row["quality"], results[row["doc_id"]])
        for row in read_parquet_rows(typical_dir, "labels")
    ]
    assert (
        np.mean(
            [
                result["kept"]
                for is_good, result in labeled_results
                if is_good and not result["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([result["kept"] for is_good, result in labeled_results if not is_good])
        < 0.05
    )


def test_metrics_handle_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \nx \nx",
        generate_text(1, 150_000),
        "ha " * 150_000,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(100)]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert collect_sorted_tuples(quality_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rule_boundary_values(spark):
    repeated_text = f"{make_numbered_words(0, 15)} {make_numbered_words(0, 15)}"
    texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        f"{repeated_text} {make_numbered_words(15, 85)}",
        f"{repeated_text} {make_numbered_words(15, 84)}",
    ]
    quality_df = evaluate_quality(make_documents_df(spark, texts))
    assert collect_sorted_tuples(quality_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [{"text": generate_text(seed)} for seed in range(400)]
    rows += [
        {"text": insert_pipes(generate_text(seed)), "lang": None, "source": "tables"}
        for seed in range(60)
    ]
    group_keys = [
        ("en", "web"),
        (None, "tables"),
        (None, None),
        ("en", "new"),
        ("xx", "new"),
    ]
    rows += [
        {"text": insert_pipes(generate_text(0)), "lang": lang, "source": source}
        for lang, source in group_keys
    ]
    results = collect_sorted_tuples(
        evaluate_quality(make_documents_df(spark, rows)),
        "doc_id",
        "kept",
        "failed_signals",
    )
    assert all(kept for _, kept, _ in results[:460])
    assert [kept for _, kept, _ in results[460:]] == [False, True, True, False, False]
    assert results[460][2] == ["symbols"]


def test_merged_partial_sketches_give_accurate_quartiles(spark):
    lengths = np.random.default_rng(0).integers(3, 90, 400)
    texts = [" ".join(f"{word:0{length}d}" for word in range(25)) for length in lengths]
    metrics_df = (
        make_documents_df(spark, texts)
        .select("*", text_metrics(col("text")).alias("m"))
        .select("*", "m.*")
    )
    partial_sketches = [
        sketch_signals(metrics_df.where(condition))
        for condition in ("doc_id < 90", "doc_id >= 90")
    ]
    merged_thresholds = compute_thresholds(
        partial_sketches[0].union(partial_sketches[1]), 0, 50
    ).first()
    assert (
        merged_thresholds
        == compute_thresholds(sketch_signals(metrics_df), 0, 50).first()
    )
    exact_quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert np.allclose(
        [merged_thresholds.word_length_low, merged_thresholds.word_length_high],
        exact_quartiles,
        rtol=0.006,
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(partial_sketches[0]))


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    texts = [
        *(generate_text(seed) for seed in range(30)),
        None,
        generate_text(1).upper(),
        insert_pipes(generate_text(2)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, {"doc_id": None, "text": generate_text(3), "source": None}]
        )
    )
    filtered_df = filter_by_quality(docs_df.union(docs_df))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, *range(30)) for _ in range(2)
    ]
