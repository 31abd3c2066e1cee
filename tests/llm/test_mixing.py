import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hirefunnel.llm import queries, recipes
from hirefunnel.llm.domains import train_domain_classifier
from hirefunnel.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_documents,
    build_mixing_plan,
)
from hirefunnel.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def fit_sampling_rates(spark, token_counts, posteriors, config):
    rows = [
        (i, int(count), list(map(float, probs)))
        for i, (count, probs) in enumerate(zip(token_counts, posteriors))
    ]
    scored_df = (
        spark.createDataFrame(rows, "at int, n_tokens bigint, posteriors array<double>")
        .coalesce(2)
        .cache()
    )
    fit = fit_rates(scored_df, "abc"[: len(posteriors[0])], config)
    rates = [
        rate
        for _, rate in collect_sorted_tuples(
            scored_df.select("at", fit.rate(col("posteriors")).alias("rate"))
        )
    ]
    scored_df.unpersist()
    return fit, np.array(rates)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, domain string")


def test_query_matches_target_mixture_weights(spark, typical_dir):
    plan = queries.mixture_rates(spark, typical_dir).toPandas()
    assert (
        len(plan)
        == plan.doc_id.nunique()
        == read_table(spark, typical_dir, "documents").count()
    )
    assert plan.rate.between(0, 4).all() and ((plan.copies - plan.rate).abs() < 1).all()
    assert plan.copies.sum() == pytest.approx(plan.rate.sum(), rel=0.05)
    for domain, weight in recipes.MIXTURE.weights.items():
        token_share = (
            plan.rate * plan.n_tokens * plan[f"p_{domain}"]
        ).sum() / plan.n_tokens.sum()
        assert token_share == pytest.approx(weight, abs=0.002)


def test_classifier_is_accurate_on_held_out_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = recipes.domain_labels(docs, read_table(spark, large_dir, "labels"))
    classifier = train_domain_classifier(docs, labels.where("doc_id % 4 > 0"))
    held_out = collect_dicts(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"))
    posteriors = np.array(
        classifier.predict([row["text"].encode() for row in held_out]).to_pylist()
    )
    y_true = np.array([row["domain"] for row in held_out])
    y_pred = np.array(classifier.domains)[posteriors.argmax(axis=1)]
    assert np.allclose(posteriors.sum(axis=1), 1)
    assert (y_pred == y_true).mean() > 0.9
    assert (y_pred == y_true)[y_true == recipes.FLAGGED].mean() > 0.7


def test_rates_are_fitted_on_soft_domain_assignments(spark):
    # 100 * (0.8 x + 0.4 y) = 140 and 100 * (0.2 x + 0.6 y) = 60 give x = 1.5 and y = 0.5.
    _, rates = fit_sampling_rates(
        spark,
        [100, 100],
        [[0.8, 0.2], [0.4, 0.6]],
        MixtureConfig({"a": 7, "b": 3}, tolerance=1e-4),
    )
    assert rates == pytest.approx([1.5, 0.5], abs=1e-3)


def test_targets_are_met_when_some_rates_are_clipped(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 2000, 400)
    posteriors = rng.dirichlet([0.9, 0.3, 0.15], 400)
    fit, rates = fit_sampling_rates(
        spark,
        token_counts,
        posteriors,
        MixtureConfig({"a": 0.3, "b": 0.35, "c": 0.35}, 0.8),
    )
    tokens_per_domain = (rates * token_counts) @ posteriors
    assert tokens_per_domain == pytest.approx(list(fit.expected.values()))
    assert tokens_per_domain / (0.8 * token_counts.sum()) == pytest.approx(
        [0.3, 0.35, 0.35], abs=1e-3
    )
    assert (rates.min(), rates.max()) == (0, 4)


def test_infeasible_target_is_approximated_within_rate_bounds(spark):
    fit, rates = fit_sampling_rates(
        spark,
        [990, 10],
        [[1, 0], [0, 1]],
        MixtureConfig({"a": 1, "b": 1, "unknown": 5}),
    )
    assert rates == pytest.approx([500 / 990, 4], rel=1e-3)
    assert fit.targets == {"a": 500, "b": 500}


def test_warns_when_not_converged_after_max_steps(spark):
    with pytest.warns(UserWarning, match="after 2 steps"):
        fit_sampling_rates(
            spark,
            [100, 100],
            [[0.6, 0.4], [0.4, 0.6]],
            MixtureConfig({"a": 58, "b": 42}, max_steps=2),
        )


def test_mixing_follows_plan_and_preserves_columns_for_edge_case_rows(spark):
    texts = [
        *(generate_text(seed, lang="de" if seed < 15 else "en") for seed in range(90)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*texts, {"doc_id": None, "text": "x"}, {"doc_id": 1, "text": texts[1]}],
        )
    )
    labels = make_labels_df(
        spark,
        [
            *((doc_id, "de" if doc_id < 15 else "en") for doc_id in range(90)),
            (3, "de"),
            (91, None),
            (999, "x"),
        ],
    )
    mixing_args = (
        labels,
        when(col("doc_id") < 90, 100),
        MixtureConfig({"en": 1, "de": 1}),
    )
    plan = collect_sorted_tuples(
        build_mixing_plan(docs, *mixing_args), "doc_id", "copies"
    )
    mixed_df = mix_documents(docs.repartition(5), *mixing_args)
    assert len(plan) == len(texts) + 2
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(mixed_df, "doc_id", "rate") == [
        (doc_id, "extra") for doc_id, copies in plan for _ in range(copies)
    ]
    assert sum(
        copies for doc_id, copies in plan if doc_id in range(15)
    ) == pytest.approx(45, abs=8)


def test_mixing_without_labels_keeps_each_document_once(spark):
    mixed_df = mix_documents(
        make_documents_df(spark, ["a", None]),
        make_labels_df(spark, []),
        lit(1),
        MixtureConfig({"en": 1}),
    )
    assert collect_sorted_tuples(mixed_df, "doc_id") == [(0,), (1,)]
