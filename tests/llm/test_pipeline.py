import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hirefunnel.llm import queries
from hirefunnel.llm.staging import stage_to_parquet
from hirefunnel.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

QUERIES = [
    queries.token_shard_digests,
    queries.license_notices,
    queries.embedding_duplicates,
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.mixture_rates,
    queries.predicted_languages,
    queries.document_token_counts,
    queries.simhash_duplicates,
    corpus_pipeline.run,
]


def collect_ids_per_stage(spark, docs, data_dir):
    input_dtypes, ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_to_parquet(stage(spark, docs, data_dir), name)
        doc_level_df = docs.filter("doc_offset = 0") if name == "packing" else docs
        ids_per_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(doc_level_df.select("doc_id"))
            ]
        )
    return ids_per_stage


def test_each_stage_transforms_previous_stage_output(spark, typical_dir):
    docs = read_table(spark, typical_dir, "documents")
    (
        language_filtered_ids,
        quality_filtered_ids,
        deduplicated_ids,
        mixed_ids,
        packed_ids,
    ) = collect_ids_per_stage(spark, docs, typical_dir)
    assert len(language_filtered_ids) > 0.99 * docs.count()
    assert (
        set(language_filtered_ids)
        > set(quality_filtered_ids)
        > set(deduplicated_ids)
        > set(mixed_ids)
    )
    assert len(mixed_ids) > len(set(mixed_ids))
    assert packed_ids == mixed_ids
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, typical_dir).filter("doc_offset = 0"), "doc_id"
    ) == [(doc_id,) for doc_id in mixed_ids]


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, typical_dir):
    rows = [
        {"text": generate_text(seed, lang=lang), "lang": lang}
        for seed, lang in enumerate(["en", "de"] * 20)
    ]
    rows += [
        {"text": generate_text(40, 60_000), "lang": None, "source": None},
        rows[0],
        {"doc_id": 1, **rows[1]},
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, {"doc_id": None, "text": generate_text(41)}])
    )
    (
        language_filtered_ids,
        quality_filtered_ids,
        deduplicated_ids,
        mixed_ids,
        packed_ids,
    ) = collect_ids_per_stage(spark, docs, typical_dir)
    assert set(language_filtered_ids).isdisjoint({43, 44, 45, 46, 48})
    assert quality_filtered_ids == [None, 0, 1, *range(1, 42)]
    assert deduplicated_ids == [None, *range(41)]
    assert packed_ids == mixed_ids


def test_failed_run_resumes_after_last_completed_stage(
    spark, typical_dir, large_dir, tmp_path, monkeypatch
):
    def make_stage(name, condition):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    started_stages = []
    first_stage = make_stage("first", "doc_id < 10")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "assert_true(doc_id < 5) IS NULL")],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, typical_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 7")]
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            corpus_pipeline.run(spark, typical_dir, str(tmp_path)), "doc_id"
        ) == [(8,), (9,)]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds rows from"):
        corpus_pipeline.run(spark, large_dir, str(tmp_path))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, typical_dir, tmp_path, query):
    for table_name in ("documents", "embeddings", "labels"):
        pq.write_table(
            pq.read_schema(f"{typical_dir}/{table_name}.parquet").empty_table(),
            tmp_path / f"{table_name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
