"""Store evaluation metrics comparing a model with its baseline on held-out data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirefunnel.sources.stored import StoredTable

EVALUATION_SCHEMA = {
    "metric": "string",
    "cases": "bigint",
    "model": "double",
    "baseline": "double",
}


def evaluation_table(spark: SparkSession, model_dir: str) -> StoredTable:
    return StoredTable(spark, f"{model_dir}/evaluation", EVALUATION_SCHEMA)


def record_evaluation(
    scored: DataFrame,
    model_dir: str,
    metric: str,
    cases: Column,
    model: Column,
    baseline: Column,
) -> None:
    """Compute the `cases`, `model` and `baseline` aggregates on held-out rows and overwrite the evaluation table."""
    metrics_df = scored.agg(lit(metric), cases, model, baseline).toDF(
        *EVALUATION_SCHEMA
    )
    evaluation_table(scored.sparkSession, model_dir).replace(metrics_df)
