"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from hirefunnel.llm.mixing import MixtureConfig
from hirefunnel.llm.packing import transformer_costs
from hirefunnel.llm.tables import get_tokenizer_path
from hirefunnel.llm.token_counts import token_count

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 1024

SEQUENCE_COSTS = transformer_costs((256, 512, 1024, 2048, 4096))

# Clean text uses its language as its domain. A small share of low-quality or toxic text is kept for model exposure.
FLAGGED = "flagged"
MIXTURE = MixtureConfig({"en": 0.42, "de": 0.18, "fr": 0.18, "es": 0.17, FLAGGED: 0.05})


def text_token_count(spark: SparkSession) -> Column:
    return token_count(spark, col("text"), get_tokenizer_path(COUNTING_TOKENIZER))


def training_lengths(docs: DataFrame) -> DataFrame:
    """Return each document's length for sequence packing: its token count plus one end-of-document token."""
    return docs.select(
        "doc_id", (text_token_count(docs.sparkSession) + 1).alias("n_tokens")
    )


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mixture `domain` of each labeled document, or null if `quality` and `toxic` are inconclusive."""
    is_flagged = expr("quality = 0 OR toxic = 1")
    domain = when(is_flagged, FLAGGED).when(~is_flagged, col("lang"))
    distinct_labels = labels.select("doc_id", "quality", "toxic").distinct()
    return (
        docs.select("doc_id", "lang")
        .distinct()
        .join(distinct_labels, "doc_id")
        .select("doc_id", domain.alias("domain"))
    )
