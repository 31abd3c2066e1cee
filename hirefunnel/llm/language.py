"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

The network is trained on a bounded sample and has a few thousand parameters. Inference runs on every window of every
text without a shuffle. A text's probabilities are the average over its windows, weighted by letter count.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring, when

from hirefunnel.llm.byte_network import PAD_ID, ByteNetwork, split_into_windows
from hirefunnel.llm.learning import draw_balanced_sample, count_labels, hash_uniform
from hirefunnel.llm.tasks import map_texts, to_utf8_bytes

UNDETERMINED = "und"

_EXCERPT_CHARS = 512
_IS_LETTER_BYTE = np.array(
    [
        symbol < PAD_ID and (symbol > 127 or chr(symbol).isalpha())
        for symbol in range(257)
    ]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, text: Column) -> Column:
        """Return a struct with the most likely language (`lang_pred`) of each full text and its probability (`score`).

        Null text and text without letters return `und` with score 0. Ties between languages are broken
        alphabetically.
        """
        return map_texts(
            when(_has_letter(text), text),
            self._identify,
            "struct<lang_pred: string, score: double>",
        )

    def _identify(self, texts: list[bytes]) -> pa.Array:
        windows, window_counts = split_into_windows(texts)
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        weighted_probs = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts,
            np.cumsum(window_counts) - window_counts,
        )
        totals = weighted_probs.sum(axis=1)
        predictions = np.where(
            totals > 0,
            np.array(self.languages)[weighted_probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = weighted_probs.max(axis=1) / np.where(totals > 0, totals, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_identifier(
    docs_df: DataFrame, max_examples: int = 8000, steps: int = 600, seed: int = 0
) -> LanguageIdentifier:
    """Train on rows with a non-null `lang` and at least one letter in `text`. Other columns are ignored.

    Uses at most `max_examples` rows, roughly balanced across languages, taking a 512-character excerpt from each at a
    random offset. Texts are deduplicated, and the result is independent of row order and partitioning. Without
    training data, the only language is `und`, with score 1 for any text that contains a letter.
    """
    labelled_df = docs_df.select(
        col("lang").cast("string").alias("label"), "text"
    ).filter(_has_letter(col("text")))
    examples = _sample_excerpts(labelled_df, max_examples, seed)
    languages = tuple(sorted({language for language, _ in examples})) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), rng)
    if len(languages) > 1:
        class_ids = np.array([languages.index(language) for language, _ in examples])
        network.fit([excerpt for _, excerpt in examples], class_ids, steps, rng)
    return LanguageIdentifier(languages, network)


def filter_by_language(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    wanted: Collection[str] | None = None,
    min_score: float = 0.35,
) -> DataFrame:
    """Keep rows whose `text` contains a letter and whose predicted language scores at least `min_score`.

    The language must be in `wanted`, which defaults to all trained languages. The default threshold accepts bilingual
    text but rejects text where no language stands out. All columns are preserved.
    """
    prediction = identifier.identify(col("text"))
    is_target_language = prediction["lang_pred"].isin(
        list(identifier.languages if wanted is None else wanted)
    )
    return docs_df.filter(
        _has_letter(col("text"))
        & is_target_language
        & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> list[tuple[str, bytes]]:
    label_counts = count_labels(labelled_df)
    if not label_counts:
        return []
    text = col("text")
    start = hash_uniform(lit(seed + 1), text) * greatest(
        length(text) - _EXCERPT_CHARS, lit(0)
    )
    excerpt = to_utf8_bytes(substring(text, start.cast("int") + 1, _EXCERPT_CHARS))
    candidates_df = labelled_df.select(
        "label", excerpt.alias("excerpt"), hash_uniform(lit(seed), text).alias("draw")
    )
    sample_df = draw_balanced_sample(
        candidates_df, label_counts, max_examples, col("draw")
    )
    return sorted({(row.label, bytes(row.excerpt)) for row in sample_df.collect()})
