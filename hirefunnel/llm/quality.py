"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Typical values depend on where a text comes from: German has long words, and code has many symbols. Each signal's
distribution is therefore summarised per language and source in a quantile sketch, and a document is rejected if it
falls outside its own group's Tukey fences. Unlike a fixed percentile cutoff, this drops nothing from a clean source.

The sketch counts values in logarithmic buckets, as in Masson et al., "DDSketch" (2019). It is an ordinary table,
merges by adding counts, and gives the same quantiles regardless of partitioning.
"""

import math
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expm1,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hirefunnel.functions.binding import let
from hirefunnel.llm.staging import stage_to_parquet, row_struct
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize

_WHITESPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30

# A sketch approximates a value v to within about 0.5% of v + 0.01, and has at most a few thousand buckets.
_RESOLUTION = 0.01
_BUCKET_WIDTH = math.log(1.01)


class Signal(NamedTuple):
    """A ratio of two text metrics. `min_spread` is a floor on the interquartile range, e.g. for groups of duplicates."""

    numerator: str
    denominator: str
    min_spread: float
    bad_if_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.8, bad_if_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "non_letters": Signal("n_non_letters", "word_chars", 0.11),
    "capitals": Signal("n_capitals", "word_chars", 0.1),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "echoed_words": Signal("n_echoes", "n_words", 0.08),
}

_THRESHOLD_COLUMNS = [f"{name}_{side}" for name in SIGNALS for side in ("low", "high")]


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `text_metrics`, `base_failed`, `failed_signals` and `kept` for each row.

    A document fails the base rule if its text is null or empty, has under 20 words, or has over 30% of its words in
    repeated windows. Thresholds are computed from the remaining documents, which are kept if every signal is within
    `iqr_multiplier` interquartile ranges of their group's quartiles, bounds included. A group with fewer than
    `min_docs` such documents falls back to language-level thresholds, then to corpus-level ones. A null language or
    source forms its own group. Duplicate rows are each counted and evaluated. Other columns are ignored.
    """
    metrics = _stage_text_metrics(docs, col("doc_id"))
    return apply_thresholds(
        metrics, compute_thresholds(sketch_signals(metrics), iqr_multiplier, min_docs)
    )


def filter_by_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all input columns."""
    metrics = _stage_text_metrics(docs, row_struct())
    evaluated = apply_thresholds(
        metrics, compute_thresholds(sketch_signals(metrics), iqr_multiplier, min_docs)
    )
    return evaluated.filter("kept").select("row.*")


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for the full text. Words are split on ASCII whitespace; null is treated as empty.

    The fields are `n_words` and `word_chars`; the character counts `n_symbols` (#*$%&|<>), `n_non_letters` and
    `n_capitals`; `n_lines` (non-blank lines) and `n_dup_lines` (those that repeat an earlier line); `n_echoes` (words
    equal to the next word); and `n_repeat_words` (words in eight-word windows that occur more than once).
    """
    text = coalesce(text, lit(""))
    all_words = regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )

    def build_metrics(words: Column, hashes: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_non_letters": regexp_count(
                text, lit(rf"[^{_WHITESPACE}\p{{L}}\p{{M}}]")
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_echoes": size(
                F.filter(hashes, lambda word_hash, i: word_hash == get(hashes, i + 1))
            ),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(hashes)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    def metrics_from_words(words: Column) -> Column:
        word_hashes = transform(words, lambda word: xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                non_blank_lines, lambda lines: build_metrics(words, hashes, lines)
            ),
        )

    return let(all_words, metrics_from_words)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches as rows (`lang`, `source`, `signal`, `bucket`, `docs`). Union results to merge them."""
    buckets = [
        struct(lit(name).alias("signal"), _bucket(_ratio(signal)).alias("bucket"))
        for name, signal in SIGNALS.items()
    ]
    bucketed = metrics.filter(~_fails_base_rule()).select(
        "lang", "source", inline(array(*buckets))
    )
    return bucketed.groupBy("lang", "source", "signal", "bucket").agg(
        F.count("*").alias("docs")
    )


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float, min_docs: int
) -> DataFrame:
    """Return one row per language and source `group`, with SIGNAL_low and SIGNAL_high thresholds for every signal."""
    level_keys = array(
        _null_safe_join_key("lang", "source"),
        _null_safe_join_key("lang"),
        _null_safe_join_key(),
    )
    merged = (
        sketches.select(posexplode(level_keys).alias("level", "group"), "*")
        .withColumn("language", when(col("level") < 2, _null_safe_join_key("lang")))
        .groupBy("level", "group", "language", "signal", "bucket")
        .agg(F.sum("docs").alias("docs"))
    )
    thresholds = materialize(
        _compute_iqr_thresholds(merged, ["level", "group", "language"], iqr_multiplier)
    )
    has_min_docs = col("docs") >= min_docs
    corpus_thresholds = thresholds.filter("level = 2").first() or dict.fromkeys(
        _THRESHOLD_COLUMNS
    )
    language_thresholds = thresholds.filter((col("level") == 1) & has_min_docs).select(
        "language",
        *(col(name).alias(f"language_{name}") for name in _THRESHOLD_COLUMNS),
    )
    resolved_cols = [
        coalesce(
            when(has_min_docs, col(name)),
            f"language_{name}",
            lit(corpus_thresholds[name]),
        ).alias(name)
        for name in _THRESHOLD_COLUMNS
    ]
    group_thresholds = lookup_join(
        thresholds.filter("level = 0"), language_thresholds, ["language"], "left"
    )
    return materialize(group_thresholds.select("group", *resolved_cols))


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Check each document against its group's thresholds. If the group has none, only the base rule applies."""
    failures = [
        when(
            ~_ratio(signal).between(col(f"{name}_low"), col(f"{name}_high")), lit(name)
        )
        for name, signal in SIGNALS.items()
    ]
    failed_signals = array_compact(array(*failures))
    return lookup_join(
        metrics.withColumn("group", _null_safe_join_key("lang", "source")),
        thresholds,
        ["group"],
        "left",
    ).select(
        *metrics.columns,
        _fails_base_rule().alias("base_failed"),
        failed_signals.alias("failed_signals"),
        (~_fails_base_rule() & (size(failed_signals) == 0)).alias("kept"),
    )


def _stage_text_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = docs.select(
        passthrough_col, "lang", "source", text_metrics(col("text")).alias("measures")
    )
    return stage_to_parquet(metrics, "quality").select(
        *metrics.columns[:-1], "measures.*"
    )


def _fails_base_rule() -> Column:
    return expr(
        f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEATED_PERCENT} * n_words"
    )


def _ratio(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _bucket(value: Column) -> Column:
    return floor(log1p(value / _RESOLUTION) / _BUCKET_WIDTH + 0.5)


def _null_safe_join_key(*columns: str) -> Column:
    """Serialize the columns into a single JSON join key, so that nulls match each other."""
    return (
        to_json(array(*(col(name).cast("string") for name in columns)))
        if columns
        else lit("[]")
    )


def _compute_iqr_thresholds(
    sketches: DataFrame, keys: list[str], iqr_multiplier: float
) -> DataFrame:
    window = Window.partitionBy(*keys, "signal")
    cdf = sketches.withColumn(
        "share",
        F.sum("docs").over(window.orderBy("bucket")) / F.sum("docs").over(window),
    )
    bucket_value = expm1(col("bucket") * _BUCKET_WIDTH) * _RESOLUTION
    quartiles = cdf.groupBy(*keys, "signal").agg(
        F.sum("docs").alias("docs"),
        F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
        F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
    )
    threshold_cols = []
    for name, signal in SIGNALS.items():
        margin = iqr_multiplier * greatest(
            col("upper") - col("lower"), lit(signal.min_spread)
        )
        lower_bound = col("lower") - margin if signal.bad_if_low else lit(0.0)
        for side, bound in (("low", lower_bound), ("high", col("upper") + margin)):
            threshold_cols.append(
                F.max(when(col("signal") == name, bound)).alias(f"{name}_{side}")
            )
    return quartiles.groupBy(*keys).agg(F.max("docs").alias("docs"), *threshold_cols)


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words in repeated windows by sorting 64-bit window hashes, in O(n log n) time for n words."""
    window_hashes = reduce(_double_window_hashes, (1, 2, 4), word_hashes)

    def count_from_windows(windows: Column) -> Column:
        by_hash = sort_array(
            transform(
                windows, lambda window, i: struct(window.alias("hash"), i.alias("at"))
            )
        )
        starts = sort_array(let(by_hash, _filter_repeated_windows)["at"])
        return when(
            size(array_distinct(windows)) < size(windows),
            let(starts, _count_covered_words),
        ).otherwise(0)

    return let(window_hashes, count_from_windows)


def _double_window_hashes(windows: Column, words: int) -> Column:
    """Combine the hashes of all windows of length `words` into hashes of all windows twice as long."""

    def hash_pairs(hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(hashes, start, size(hashes) - words) for start in (1, 1 + words)
        )
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return let(windows, hash_pairs)


def _filter_repeated_windows(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            get(windows, i - 1)["hash"], get(windows, i + 1)["hash"]
        )

    return F.filter(windows, is_repeated)


def _count_covered_words(starts: Column) -> Column:
    span_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))
    )
    return aggregate(span_lengths, lit(0), add)
