"""Reallocate each campaign's budget across jobs and publishers to maximize qualified applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from hirefunnel.models.factors import COUNT_UPDATE, FactorModel
from hirefunnel.operators.events import (
    click_spend,
    fill_unknown,
    filter_job_events,
    kind_counts,
)
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize


def allocate_budgets(
    events: DataFrame,
    jobs: DataFrame,
    model: FactorModel,
    elasticity: float = 0.5,
    movable_share: float = 0.5,
) -> DataFrame:
    """Propose a new spend for every paid placement, keeping each campaign's total spend unchanged.

    A placement's yield is its clicks times a smoothed qualified-application rate, so that a single chance application
    does not skew the allocation. Yield is assumed to scale as spend ** `elasticity` (diminishing returns). The optimal
    allocation equalizes marginal yield and is proportional to spend * (yield / spend) ** (1 / (1 - elasticity)). Only
    `movable_share` of the budget is reallocated, so no placement is starved and expected yield never decreases.

    A placement is `adjustable` if its publisher is known and the jobs dimension still lists its job in that campaign.
    All other placements keep their current spend.
    """
    if not (0 < elasticity < 1 and 0 <= movable_share <= 1):
        raise ValueError(
            "returns must lie strictly between 0 and 1, and movable_share between 0 and 1"
        )
    placements = materialize(
        fill_unknown(filter_job_events(events, "click", "qualified"))
        .groupBy("campaign_id", "job_id", "publisher_id")
        .agg(*kind_counts("click", "qualified"), click_spend())
    )
    counts = placements.groupBy("job_id", "publisher_id").agg(
        F.sum("clicks").alias("trials"), F.sum("qualified").alias("successes")
    )
    model.train(counts, COUNT_UPDATE)
    listed_jobs = jobs.select(
        "job_id", "campaign_id", lit(True).alias("listed")
    ).distinct()
    paid = materialize(
        model.with_rate(placements.filter("campaign_id <> 0 AND spend > 0"))
        .join(listed_jobs, ["job_id", "campaign_id"], "left")
        .selectExpr("*", "listed IS NOT NULL AND publisher_id <> 0 AS adjustable")
        .selectExpr("*", "clicks * rate AS expected_qualified")
        .selectExpr(
            "*",
            f"spend * pow(expected_qualified / spend, {1 / (1 - elasticity)}D) AS claim",
        )
    )
    scales = (
        paid.filter("adjustable")
        .groupBy("campaign_id")
        .agg(expr("sum(spend) / sum(claim) AS spend_per_claim"))
    )
    proposed_spend_sql = f"IF(adjustable, spend + {movable_share}D * (claim * spend_per_claim - spend), spend)"
    return lookup_join(paid, scales, ["campaign_id"], "left").selectExpr(
        *placements.columns,
        "adjustable",
        "expected_qualified",
        f"{proposed_spend_sql} AS proposed_spend",
        f"expected_qualified * pow({proposed_spend_sql} / spend, {elasticity}D) AS proposed_qualified",
    )
