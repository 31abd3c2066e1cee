"""Collaborative filtering that recommends unused publishers to a job, based on where similar jobs get their clicks.

Jobs are similar when they rely on the same publishers. A job's anchors are its top publishers by click share. An
anchor's audience is the average publisher mix of the jobs anchored on it. A job's score for a publisher is the
maximum, over its anchors, of the publisher's audience share times the anchor's weight.
Every job also gets publisher 0 as a very low-weight anchor. Its audience is therefore the whole market, which serves
as a fallback when the real anchors yield too few recommendations.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    sort_array,
    struct,
    transform,
)

from hirefunnel.models.evaluation import record_evaluation
from hirefunnel.operators.events import filter_identified_events
from hirefunnel.operators.grouping import top_n_per_key
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import with_row_index
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

RECOMMENDATION_SCHEMA = {
    "job_id": "bigint",
    "place": "int",
    "publisher_id": "bigint",
    "score": "double",
}

_MARKET_WEIGHT = 0.001


def recommend(placements: DataFrame, places: int, anchors: int = 3) -> DataFrame:
    """Return the top `places` unused publishers for each job, given `clicks` per job and publisher.

    Each job uses its `anchors` most clicked publishers; more anchors broaden the candidate set at a linear cost.
    Jobs are not scored against all publishers. If a job uses n publishers, the top n + `places` of an audience
    include at least `places` unused ones, and no lower-ranked publisher can outscore them through that anchor.
    """
    job_anchors = _with_anchors(placements, anchors)
    candidates = job_anchors.selectExpr(
        "job_id",
        "anchor",
        "weight",
        "mix.publisher_id AS used",
        f"explode(sequence(1, size(mix) + {places})) AS rank",
    )
    scores = (
        lookup_join(
            candidates,
            materialize(_compute_audience_shares(job_anchors)),
            ["anchor", "rank"],
        )
        .filter("NOT array_contains(used, publisher_id)")
        .groupBy("job_id", "publisher_id")
        .agg(expr("max(weight * share) AS score"))
    )
    return top_n_per_key(
        scores, ["job_id"], [desc("score"), "publisher_id"], places
    ).select(*RECOMMENDATION_SCHEMA)


def backtest_recommendations(
    events: DataFrame, cut: datetime, model_dir: str, places: int = 3, anchors: int = 3
) -> DataFrame:
    """Store and return recommendations trained on the clicks before `cut`.

    Records the number of hits among job-publisher pairs first clicked in the holdout period, both for the model and
    for a baseline that recommends the most widely used publishers.
    """
    placements = materialize(
        filter_identified_events(events, "click")
        .filter("ts IS NOT NULL")
        .groupBy("job_id", "publisher_id")
        .agg(count_if(col("ts") < cut).alias("clicks"))
    )
    table = StoredTable(
        events.sparkSession, f"{model_dir}/recommendations", RECOMMENDATION_SCHEMA
    )
    table.replace(recommend(placements.filter("clicks > 0"), places, anchors))
    record_evaluation(
        _find_new_pairs(placements).join(
            table.read(), ["job_id", "publisher_id"], "left"
        ),
        model_dir,
        "hits",
        cases=count("*"),
        model=count("place"),
        baseline=count_if(col("popular_unused_ahead") < places),
    )
    return table.read()


def _with_anchors(placements: DataFrame, num_anchors: int) -> DataFrame:
    """Return one row per job and `anchor`, with its `weight`, the job's publisher `mix` and its `total` clicks."""
    publisher_mixes = placements.groupBy("job_id").agg(
        sort_array(collect_list(struct("clicks", "publisher_id")), asc=False).alias(
            "mix"
        ),
        F.sum("clicks").alias("total"),
    )
    anchors = transform(
        F.slice("mix", 1, num_anchors),
        lambda entry: struct(
            entry.publisher_id.alias("anchor"),
            (entry.clicks / col("total")).alias("weight"),
        ),
    )
    market_anchor = expr(f"struct(0L AS anchor, {_MARKET_WEIGHT}D AS weight)")
    return publisher_mixes.select("*", inline(array_append(anchors, market_anchor)))


def _compute_audience_shares(job_anchors: DataFrame) -> DataFrame:
    """Compute each publisher's `share` and `rank` per anchor. Rounding stops floating-point error breaking ties."""
    return (
        job_anchors.selectExpr("anchor", "weight", "total", "inline(mix)")
        .groupBy("anchor", "publisher_id")
        .agg(expr("sum(weight * clicks / total) AS mass"))
        .selectExpr(
            "anchor",
            "publisher_id",
            "round(mass / sum(mass) OVER (PARTITION BY anchor), 12) AS share",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY anchor ORDER BY share DESC, publisher_id) AS rank",
        )
    )


def _find_new_pairs(placements: DataFrame) -> DataFrame:
    """Find holdout-only pairs of known jobs and publishers, with the job's count of more popular unused publishers."""
    popularity = placements.filter("clicks > 0").groupBy("publisher_id").count()
    ranks = with_row_index(
        popularity, [], [desc("count"), "publisher_id"], "ahead"
    ).drop("count")
    return (
        lookup_join(placements, ranks, ["publisher_id"])
        .selectExpr(
            "*",
            "ahead - count_if(clicks > 0) OVER (PARTITION BY job_id ORDER BY ahead) AS popular_unused_ahead",
            "max(clicks) OVER (PARTITION BY job_id) > 0 AS is_known",
        )
        .filter("clicks = 0 AND is_known")
    )
