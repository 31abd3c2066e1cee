"""Models of click-to-application conversion rate, application quality and publisher lift."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from hirefunnel.functions.clock import utc_date
from hirefunnel.models.evaluation import record_evaluation
from hirefunnel.models.factors import (
    COUNT_UPDATE,
    ODDS_UPDATE,
    FactorModel,
    fit_factors,
    collect_totals,
)
from hirefunnel.operators.events import (
    get_clicked_placements,
    filter_dated_events,
    is_kind,
    kind_counts,
    count_by_placement,
)
from hirefunnel.session import materialize

_TRIAL_COLUMN_RENAMES = {"clicks": "trials", "conversions": "successes"}


def compute_adjusted_lift(events: DataFrame, n_iter: int = 10) -> DataFrame:
    """Compute each publisher's conversion lift, adjusted for its job mix. A lift of 1 is average."""
    df = materialize(
        get_clicked_placements(events).withColumnsRenamed(_TRIAL_COLUMN_RENAMES)
    )
    conversions, clicks = collect_totals(df)
    lifts = fit_factors(
        df, conversions / max(clicks, 1), COUNT_UPDATE, prior=1, sweeps=n_iter
    ).publishers
    totals = df.groupBy("publisher_id").agg(
        F.sum("trials").alias("clicks"), F.sum("successes").alias("conversions")
    )
    return totals.join(lifts.withColumnRenamed("factor", "lift"), "publisher_id")


def train_conversion_model(events: DataFrame, model: FactorModel) -> None:
    """Train the model to predict applications per click."""
    model.train(
        count_by_placement(events).withColumnsRenamed(_TRIAL_COLUMN_RENAMES),
        COUNT_UPDATE,
    )


def backtest_conversion_model(
    events: DataFrame, cut: datetime, model_dir: str
) -> DataFrame:
    """Train on events before `cut` and predict applications for each held-out job, publisher and day with clicks.

    Records the Poisson deviance of the model and of a global-rate baseline.
    """
    model = FactorModel(events.sparkSession, model_dir)
    train_conversion_model(events.filter(col("ts") < cut), model)
    held_out = (
        filter_dated_events(events.filter(col("ts") >= cut), "click", "conversion")
        .groupBy("job_id", "publisher_id", utc_date("ts").alias("dates"))
        .agg(*kind_counts("click", "conversion"))
        .filter("clicks > 0")
    )
    scored = materialize(
        model.with_rate(held_out).selectExpr(
            "*", "clicks * rate AS expected_conversions"
        )
    )
    record_evaluation(
        scored,
        model_dir,
        "poisson_deviance",
        cases=count("*"),
        model=expr(_poisson_deviance("expected_conversions")),
        baseline=expr(_poisson_deviance(f"(clicks * {model.base!r}D)")),
    )
    return scored.drop("conversions", "rate")


def train_quality_model(events: DataFrame, model: FactorModel) -> None:
    """Train the model to predict the odds that a reviewed application is 'qualified'."""
    model.train(_count_quality_outcomes(events), ODDS_UPDATE)


def backtest_quality_model(
    events: DataFrame, cut: datetime, model_dir: str
) -> DataFrame:
    """Train on events before `cut` and predict P(qualified) for each job and publisher with held-out outcomes.

    Records the mean log loss of the model and of a global-rate baseline.
    """
    model = FactorModel(events.sparkSession, model_dir)
    train_quality_model(events.filter(col("ts") < cut), model)
    scored = materialize(
        model.with_rate(_count_quality_outcomes(events.filter(col("ts") >= cut)))
    )
    record_evaluation(
        scored,
        model_dir,
        "log_loss",
        cases=F.sum("trials"),
        model=expr(_log_loss("rate")),
        baseline=expr(_log_loss(f"{model.base!r}D")),
    )
    return scored.selectExpr(
        "job_id",
        "publisher_id",
        "trials AS verdicts",
        "rate / (1 + rate) AS p_qualified",
    )


def _count_quality_outcomes(events: DataFrame) -> DataFrame:
    return (
        filter_dated_events(events, "qualified", "unqualified")
        .groupBy("job_id", "publisher_id")
        .agg(
            count("*").alias("trials"),
            count_if(is_kind("qualified")).alias("successes"),
        )
    )


def _poisson_deviance(expected: str) -> str:
    return f"2 * sum(IF(conversions > 0, conversions * ln(conversions / {expected}), 0) - conversions + {expected})"


def _log_loss(odds: str) -> str:
    return f"sum(trials * log1p({odds}) - successes * ln({odds})) / sum(trials)"
