import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hirefunnel.llm import queries
from hirefunnel.llm.byte_network import PAD_ID, ByteNetwork, split_into_windows
from hirefunnel.llm.language import filter_by_language, train_language_identifier
from hirefunnel.llm.learning import draw_balanced_sample, count_labels, hash_uniform
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

LABELLED_DOCS = [
    {"text": generate_text(seed, 60, lang), "lang": lang}
    for seed in range(30)
    for lang in SYLLABLES
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_docs = [
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "yy"},
        {"text": "words", "lang": None},
    ]
    return train_language_identifier(
        with_conflicting_columns(
            make_documents_df(spark, LABELLED_DOCS + invalid_docs)
        ),
        steps=200,
    )


def identify_languages(spark, identifier, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", identifier.identify(col("text")).alias("found")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df.select("doc_id", "found.*"))
    ]


def test_query_is_accurate_on_held_out_documents(spark, typical_dir):
    results = collect_by_id(queries.predicted_languages(spark, typical_dir))
    rows = read_parquet_rows(typical_dir, "documents")
    assert all(
        results[row["doc_id"]]["held_out"] == is_held_out(row["doc_id"]) for row in rows
    )
    assert all(0 <= result["score"] <= 1 for result in results.values())
    is_correct = [
        results[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in rows
        if is_held_out(row["doc_id"])
    ]
    assert np.mean(is_correct) > 0.97


def test_predictions_are_independent_of_held_out_labels_source_and_row_order(
    spark, tmp_path_factory
):
    rows = [{**row, "doc_id": doc_id} for doc_id, row in enumerate(LABELLED_DOCS)]
    modified_rows = [
        {
            **row,
            "source": None,
            **({"lang": "zz"} if is_held_out(row["doc_id"]) else {}),
        }
        for row in rows[::-1]
    ]
    results = []
    for input_rows in (rows, modified_rows):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(
            make_document_table(input_rows), corpus_dir / "documents.parquet"
        )
        results.append(
            collect_sorted_tuples(queries.predicted_languages(spark, corpus_dir))
        )
    assert results[0] == results[1]


def test_identifier_uses_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    assert identifier.languages == ("de", "en", "es", "fr")
    mostly_french = f"{generate_text(99, 500, 'de')} {generate_text(99, 100_000, 'fr')}"
    predictions = identify_languages(
        spark,
        identifier,
        [None, "", " 12 + 3 € 😀", mostly_french, generate_text(99, 6, "es"), "語"],
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [language for language, _ in predictions[3:5]] == ["fr", "es"]
    assert predictions[5][0] in identifier.languages


def test_filter_preserves_columns_and_duplicate_rows(spark, identifier):
    bilingual_text = f"{generate_text(99, 300, 'de')} {generate_text(99, 300, 'fr')}"
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [None, "42", {"text": generate_text(99), "lang": None}, bilingual_text],
        )
    )
    filtered_df = filter_by_language(docs.union(docs), identifier)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(2,), (2,), (3,), (3,)]
    assert collect_sorted_tuples(
        filter_by_language(docs, identifier, min_score=0.8), "doc_id", "score"
    ) == [(2, "extra")]
    assert collect_sorted_tuples(
        filter_by_language(docs, identifier, wanted=["de", "fr"]), "doc_id"
    ) == [(3,)]
    assert (
        get_physical_plan(filter_by_language(docs, identifier)).count("in_slices(") == 1
    )


@pytest.mark.parametrize(("label", "expected"), [(None, "und"), ("en", "en")])
def test_corpus_with_zero_or_one_language(spark, label, expected):
    model = train_language_identifier(
        make_documents_df(spark, [{"text": "words", "lang": label}])
    )
    assert identify_languages(spark, model, ["text", ""]) == [
        (expected, 1.0),
        ("und", 0.0),
    ]


def test_windows_cover_all_byte_5grams_without_crossing_text_boundaries():
    texts = [bytes(range(256)) + b"tail", b"", b"x" * 128]
    windows, counts = split_into_windows(texts)
    assert counts.tolist() == [3, 1, 1]
    contents = [bytes(window[window != PAD_ID].tolist()) for window in windows]
    assert all(
        any(texts[0][offset : offset + 5] in content for content in contents[:3])
        for offset in range(256)
    )
    assert contents[3:] == texts[1:]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    labels = np.array([0, 1, 2])
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    windows, _ = split_into_windows([rng.bytes(length) for length in (128, 40, 9)])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(3), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        if name == "kernel":
            perturbation *= network.weights[name] != 0
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    labelled_df = spark.range(20_000).selectExpr(
        "id", "IF(id < 30, 'rare', 'common') AS label"
    )
    sample_counts = count_labels(
        draw_balanced_sample(
            labelled_df, count_labels(labelled_df), 200, hash_uniform(col("id"))
        )
    )
    assert sample_counts["rare"] == 30 and 60 < sample_counts["common"] <= 170


def test_duplicates_do_not_displace_distinct_rows_in_sample(spark):
    labelled_df = spark.range(3000).selectExpr(
        "IF(id < 1000, 0, id - 1000) / 2000 AS draw", "'only' AS label"
    )
    assert (
        draw_balanced_sample(labelled_df, count_labels(labelled_df), 150, col("draw"))
        .distinct()
        .count()
        == 100
    )
