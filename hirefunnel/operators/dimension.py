"""Enrich rows from the job dimension, which may contain duplicate ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Callback that a long-running job uses to read the current snapshot of the dimension.
ReadJobs = Callable[[], DataFrame]


def get_job_owners(jobs: DataFrame) -> DataFrame:
    """Return one row per job_id with its minimum company_id, or null if it has none."""
    return jobs.groupBy("job_id").agg(F.min("company_id").alias("company_id"))


def with_owner(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add a single company_id per job, null for unknown jobs. The join never fans out.

    Aggregate by job before calling this. Spark then broadcasts the dimension if it is small and shuffles it otherwise.
    """
    return df.join(get_job_owners(jobs), "job_id", "left")


def with_listed_companies(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add company_id as the warehouse loads do, producing one output row per matching dimension row.

    The dimension's campaign and group are omitted because the event's values take precedence. Spark broadcasts the
    dimension if it is small; otherwise both sides are shuffled, and adaptive execution splits skewed partitions.
    """
    return df.join(jobs.select("job_id", "company_id"), "job_id", "left")
