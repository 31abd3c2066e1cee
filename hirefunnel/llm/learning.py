"""Shared classifier utilities: bounded sampling of training data, and softmax."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

MAX_LABELS = 1000


def hash_uniform(*cols: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def count_labels(labelled_df: DataFrame) -> dict[str, int]:
    """Count rows per non-null `label`. Raises ValueError if there are more than 1,000 distinct labels."""
    label_counts = (
        labelled_df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {MAX_LABELS} labels apart")
    return dict(sorted(label_counts))


def draw_balanced_sample(
    labelled_df: DataFrame,
    label_counts: dict[str, int],
    max_rows: int,
    random_value: Column,
) -> DataFrame:
    """Sample at most `max_rows` distinct rows, roughly balanced across the labels in `label_counts` where possible."""
    label_count = create_map(
        *(lit(item) for entry in label_counts.items() for item in entry)
    )[col("label")]
    approx_rank = random_value * label_count
    return (
        labelled_df.filter(approx_rank < max_rows / len(label_counts))
        .distinct()
        .orderBy(approx_rank)
        .limit(max_rows)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
