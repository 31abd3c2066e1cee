"""The six input datasets in a data directory, each read from NAME.parquet with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.schemas import (
    API_RESPONSE_SCHEMA,
    EVENT_SCHEMA,
    FACT_SCHEMA,
    JOB_SCHEMA,
    MESSAGE_SCHEMA,
    to_ddl,
)

DATASET_SCHEMAS = {
    "tracking": EVENT_SCHEMA,
    "tracking_live": EVENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "job": JOB_SCHEMA,
    "warehouse_facts": FACT_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(DATASET_SCHEMAS[name])).parquet(
        dataset_path(data_dir, name)
    )


def as_job_dimension(job_table: DataFrame) -> DataFrame:
    """Rename the job table's `id` to `job_id`, the join key that all operators expect."""
    return job_table.withColumnRenamed("id", "job_id")


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_job_dimension(read_dataset(spark, data_dir, "job"))
