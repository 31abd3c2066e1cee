"""From raw documents to packed training sequences, in five stages.

    spark-submit --py-files hirefunnel.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--stages FOLDER]

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Handling of nulls, ties and duplicate rows is documented on the operator each stage
calls. Every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.llm import recipes
from hirefunnel.llm.language import filter_by_language, train_language_identifier
from hirefunnel.llm.mixing import mix_documents
from hirefunnel.llm.packing import pack_sequences
from hirefunnel.llm.quality import filter_by_quality
from hirefunnel.llm.simhash import drop_near_duplicates
from hirefunnel.llm.staging import load_or_stage
from hirefunnel.llm.tables import read_table
from hirefunnel.session import build_session, new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or whose language cannot be identified."""
    return filter_by_language(docs, train_language_identifier(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample documents so that each domain reaches its target token share."""
    labels = recipes.domain_labels(docs, read_table(spark, sf_dir, "labels"))
    return mix_documents(docs, labels, recipes.text_token_count(spark), recipes.MIXTURE)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document, including upsampled copies, into training sequences."""
    return pack_sequences(recipes.training_lengths(docs), recipes.SEQUENCE_COSTS)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, stage_folder: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage writes Parquet to `stage_folder` for the next to read.

    `stage_folder` defaults to a new directory under the shared work directory. Pass that of an interrupted run to
    resume it and skip its completed stages; the data and configuration must not have changed in the meantime.
    """
    stage_folder = stage_folder or new_work_dir(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = load_or_stage(
            spark,
            f"{stage_folder}/{name}",
            str(sf_dir),
            partial(stage, spark, df, sf_dir),
        )
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the placements")
    parser.add_argument(
        "--stages",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.stages).write.parquet(args.output)


if __name__ == "__main__":
    main()
