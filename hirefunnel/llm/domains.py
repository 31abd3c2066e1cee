"""Domain classifier using softmax regression over hashed bag-of-words and text shape features."""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from hirefunnel.llm.learning import (
    draw_balanced_sample,
    count_labels,
    softmax,
    hash_uniform,
)
from hirefunnel.llm.tasks import map_texts
from hirefunnel.llm.words import split_normalized_words

_HASH_BUCKETS = 1 << 18
_MAX_DOMAINS = 64
_EPOCHS = 4
_LEARNING_RATE = 5.0
_DAMPING = 0.05
_NUM_SHAPE_FEATURES = 4
_SHAPE_FEATURE_VALUE = 0.25


@dataclass(frozen=True)
class DomainClassifier:
    """A trained domain classifier. The weights use 1 MB per domain, regardless of corpus size."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, spark: SparkSession, text: Column) -> Column:
        """Return the domain probabilities for each full text, in `domains` order. Null is treated as empty text."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value.predict(texts), "array<double>"
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        logits = (
            np.array(
                [
                    _compute_logits(self.weights, _extract_features(text))
                    for text in texts
                ],
                np.float64,
            )
            + self.bias
        )
        return pa.array(
            list(softmax(logits) if self.domains else logits), pa.list_(pa.float64())
        )


def train_domain_classifier(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 6000, seed: int = 0
) -> DomainClassifier:
    """Train on at most `max_examples` documents (`doc_id`, `text`) joined to their labels (`doc_id`, `domain`).

    Training uses a class-balanced sample, then corrects the bias to match the true domain frequencies in the labels.
    Null domains and labels with no matching document are ignored. Without training data, the model has no domains.
    """
    labelled_df = labels_df.select(
        "doc_id", col("domain").cast("string").alias("label")
    ).distinct()
    labelled_df = labelled_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    label_counts = count_labels(labelled_df)
    if len(label_counts) > _MAX_DOMAINS:
        raise ValueError(f"Expected at most {_MAX_DOMAINS} domains")
    examples = (
        _sample_examples(docs_df, labelled_df, label_counts, max_examples, seed)
        if label_counts
        else []
    )
    domains = tuple(sorted({domain for domain, _ in examples}))
    class_ids = np.array([domains.index(domain) for domain, _ in examples], int)
    weights = _fit(
        [features for _, features in examples],
        class_ids,
        len(domains),
        np.random.default_rng(seed),
    )
    sample_counts = np.bincount(class_ids, minlength=len(domains))
    return DomainClassifier(
        domains,
        weights,
        np.log(np.array([label_counts[domain] for domain in domains]) / sample_counts),
    )


def _sample_examples(
    docs_df: DataFrame,
    labelled_df: DataFrame,
    label_counts: dict[str, int],
    max_examples: int,
    seed: int,
) -> list[tuple[str, np.ndarray]]:
    def extract_batch_features(texts: list[bytes]) -> pa.Array:
        return pa.array(map(_extract_features, texts), pa.list_(pa.int32()))

    sample_df = draw_balanced_sample(
        labelled_df,
        label_counts,
        max_examples,
        hash_uniform(lit(seed), lit("example"), col("doc_id")),
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    table = deduplicated_df.select(
        "doc_id",
        "label",
        map_texts(col("text"), extract_batch_features, "array<int>").alias("features"),
    )
    table = table.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return [
        (label.as_py(), features.values.to_numpy())
        for label, features in zip(table["label"], table["features"])
    ]


def _extract_features(text: bytes) -> np.ndarray:
    """Return hash buckets for the shape features, then the distinct words. The empty word is always included."""
    word_buckets = np.sort(
        np.fromiter(map(zlib.crc32, [b"", *split_normalized_words(text)]), np.uint32)
        % _HASH_BUCKETS
    )
    distinct_buckets = word_buckets[
        np.append(True, word_buckets[1:] != word_buckets[:-1])
    ]
    shape_features = {
        "length": math.log2(len(word_buckets)),
        "variety": 8 * len(distinct_buckets) / len(word_buckets),
        "punctuation": 16 * _char_ratio(text, string.punctuation),
        "capitals": 16 * _char_ratio(text, string.ascii_uppercase),
    }
    shape_buckets = [
        zlib.crc32(f"{name} {int(level)}".encode()) % _HASH_BUCKETS
        for name, level in shape_features.items()
    ]
    return np.concatenate([shape_buckets, distinct_buckets]).astype(np.int32)


def _char_ratio(text: bytes, characters: str) -> float:
    return (len(text) - len(text.translate(None, characters.encode()))) / (
        len(text) + 1
    )


def _values(features: np.ndarray) -> np.ndarray:
    """Return the feature values, with word features normalized to unit L2 norm."""
    values = np.full(
        len(features), (len(features) - _NUM_SHAPE_FEATURES) ** -0.5, np.float32
    )
    values[:_NUM_SHAPE_FEATURES] = _SHAPE_FEATURE_VALUE
    return values


def _compute_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return _values(features) @ weights.take(features, axis=0)


def _fit(
    examples: list[np.ndarray],
    class_ids: np.ndarray,
    num_classes: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit weights with AdaGrad, which takes larger steps for rare words. Damping avoids overfitting words seen once."""
    weights = np.zeros((_HASH_BUCKETS, num_classes), np.float32)
    squared_grad_sums = np.full_like(weights, _DAMPING)
    for _ in range(_EPOCHS):
        for example_idx in rng.permutation(len(examples)):
            features = examples[example_idx]
            errors = softmax(_compute_logits(weights, features))
            errors[class_ids[example_idx]] -= 1
            gradient = np.outer(_values(features), errors)
            squared_grad_sums[features] = updated_sums = (
                squared_grad_sums.take(features, axis=0) + gradient**2
            )
            weights[features] -= _LEARNING_RATE * gradient / np.sqrt(updated_sums)
    return weights
