"""Multiplicative rate model: rate = base rate * job factor * publisher factor.

The input has one row per job and publisher, with `trials` and `successes`. Job and publisher factors are fitted
alternately as (prior + observed) / (prior + expected), which shrinks the factors of low-volume ids towards 1. There is
one factor per job, so the model stays distributed as a table and never has to fit on one machine.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirefunnel.operators.joins import lookup_join, measure_size_bytes
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

FACTOR_SCHEMA = {"term": "string", "id": "bigint", "factor": "double"}

_JOB_WINDOW = "OVER (PARTITION BY job_id)"


class FactorUpdate(NamedTuple):
    """SQL expressions for a row's contribution to a factor, where `rate` is the prediction excluding that factor."""

    observed: str
    expected: str


# Count outcomes: `rate` is the expected number of successes per trial.
COUNT_UPDATE = FactorUpdate("successes", "trials * rate")

# Binary outcomes: `rate` is the odds of success. This is the Mantel-Haenszel odds ratio estimator.
ODDS_UPDATE = FactorUpdate(
    "successes / (1 + rate)", "(trials - successes) * rate / (1 + rate)"
)


class Factors(NamedTuple):
    """Fitted factors as lazily evaluated DataFrames of (job_id, factor) and (publisher_id, factor)."""

    jobs: DataFrame
    publishers: DataFrame


def collect_totals(counts: DataFrame) -> tuple[int, int]:
    """Collect the total successes and trials to the driver."""
    return tuple(
        counts.selectExpr(
            "coalesce(sum(successes), 0)", "coalesce(sum(trials), 0)"
        ).first()
    )


def fit_factors(
    counts: DataFrame,
    base_rate: float,
    update_rule: FactorUpdate,
    prior: float,
    sweeps: int,
) -> Factors:
    """Alternately fit job and publisher factors for `sweeps` iterations. `counts` should already be materialized.

    The input is shuffled by job once, and Spark reuses that shuffle in every iteration. Each job has one row per
    publisher, so window partitions are small.
    """

    def estimate(over_clause: str = "") -> Column:
        observed, expected = (
            f"({prior}D + sum({expr}) {over_clause})" for expr in update_rule
        )
        return F.expr(f"{observed} / {expected}")

    rate = col("factor") * base_rate
    by_job = counts.select("job_id", "publisher_id", "trials", "successes").repartition(
        "job_id"
    )
    publishers = counts.select("publisher_id", lit(1.0).alias("factor")).distinct()
    max_bytes = measure_size_bytes(publishers)
    for _ in range(sweeps):
        with_publisher_factor = lookup_join(
            by_job, publishers, ["publisher_id"], max_bytes=max_bytes
        )
        with_job_factor = with_publisher_factor.withColumn("rate", rate).withColumn(
            "factor", estimate(_JOB_WINDOW)
        )
        publishers = (
            with_job_factor.withColumn("rate", rate)
            .groupBy("publisher_id")
            .agg(estimate().alias("factor"))
        )
    return Factors(with_job_factor.select("job_id", "factor").distinct(), publishers)


class FactorModel:
    """Rate model backed by a single table of job and publisher factors."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.table = StoredTable(spark, f"{model_dir}/factors", FACTOR_SCHEMA)

    @property
    def base(self) -> float:
        return self.table.progress["base"]

    def train(
        self,
        counts: DataFrame,
        update_rule: FactorUpdate,
        prior: float = 3,
        sweeps: int = 3,
    ) -> None:
        """Fit and store the model. Totals are floored at 0.5 so that no rate is zero or infinite."""
        counts = materialize(counts)
        successes, trials = collect_totals(counts)
        base_rate = max(successes, 0.5) / max(
            trials - successes if update_rule is ODDS_UPDATE else trials, 0.5
        )
        factors = fit_factors(
            counts.filter("trials > 0"), base_rate, update_rule, prior, sweeps
        )
        jobs = factors.jobs.selectExpr("'job' AS term", "job_id AS id", "factor")
        publishers = factors.publishers.selectExpr(
            "'publisher' AS term", "publisher_id AS id", "factor"
        )
        self.table.replace(jobs.unionByName(publishers), base=base_rate)

    def with_rate(self, df: DataFrame) -> DataFrame:
        """Add the predicted `rate` for each row's job and publisher. Unseen ids default to a factor of 1."""
        scored, all_factors = df, self.table.read()
        for term in ("job", "publisher"):
            factors = all_factors.filter(col("term") == term).selectExpr(
                f"id AS {term}_id", f"factor AS {term}_factor"
            )
            scored = lookup_join(scored, factors, [f"{term}_id"], "left")
        rate = (
            F.expr("coalesce(job_factor, 1) * coalesce(publisher_factor, 1)")
            * self.base
        )
        return scored.select(*df.columns, rate.alias("rate"))
