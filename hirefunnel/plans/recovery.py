"""Recover missing campaign and group ids so that loads do not attribute those events to id 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import running_last, with_preceding_aggregates
from hirefunnel.schemas import EVENT_SCHEMA
from hirefunnel.session import materialize

RECOVERED_EVENT_SCHEMA = {
    **EVENT_SCHEMA,
    "campaign_source": "string",
    "group_source": "string",
}


def recover_ids(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return all events, filling missing (null or 0) campaign and group ids where the job is known.

    The campaign comes from the job's latest event at or before the same timestamp, falling back to the job dimension.
    Ties resolve to the lowest id. The group is recovered the same way within that campaign. Recovered ids are never
    propagated to other events. `campaign_source` and `group_source` are `own`, `event`, `dimension` or `none`, or null
    if recovery was not attempted.
    """
    is_incomplete = _is_known("job_id") & ~(
        _is_known("campaign_id") & _is_known("group_id")
    )
    with_campaign = materialize(
        _fill_missing_attribute(
            "campaign", events.filter(is_incomplete), events, jobs, ["job_id"]
        )
    )
    with_group = _fill_missing_attribute(
        "group", with_campaign, events, jobs, ["job_id", "campaign_id"]
    )
    return with_group.unionByName(
        events.filter(~is_incomplete), allowMissingColumns=True
    ).select(*RECOVERED_EVENT_SCHEMA)


def list_id_recoveries(recovered: DataFrame) -> DataFrame:
    """Return the events for which recovery was attempted, with their resulting ids (null if unresolved)."""
    return recovered.filter("campaign_source IS NOT NULL").selectExpr(
        *("create_time", "ts", "job_id", "custom_track", "bid"),
        *("nullif(campaign_id, 0) AS campaign_id", "campaign_source"),
        *("nullif(group_id, 0) AS group_id", "group_source"),
    )


def _is_known(id_col: str) -> Column:
    return expr(f"coalesce({id_col}, 0) <> 0")


def _fill_missing_attribute(
    attribute: str,
    incomplete_events: DataFrame,
    events: DataFrame,
    jobs: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Forward-fill missing ids per key, unioning incomplete events with observed ids to avoid a many-to-many join."""
    id_col = f"{attribute}_id"
    all_known = " AND ".join(f"{column} <> 0" for column in (*keys, id_col))
    observed_ids = (
        events.filter(f"{all_known} AND ts IS NOT NULL")
        .groupBy(*keys, "ts")
        .agg(F.min(id_col).alias("offered"))
    )
    dimension_ids = (
        jobs.filter(all_known).groupBy(*keys).agg(F.min(id_col).alias("listed"))
    )

    # Nulls sort first, so rows with a null `ts` are not forward-filled and observed ids precede incomplete events on ties.
    timeline = incomplete_events.withColumn("is_needy", lit(True)).unionByName(
        observed_ids, allowMissingColumns=True
    )
    forward_filled = with_preceding_aggregates(
        timeline,
        keys,
        ["ts", "is_needy", "create_time"],
        seen=running_last(col("offered")),
    )
    source = (
        when(_is_known(id_col), "own")
        .when(isnotnull("seen"), "event")
        .when(isnotnull("listed"), "dimension")
    )
    fill_exprs = {
        id_col: expr(f"coalesce(nullif({id_col}, 0), seen, listed, {id_col})"),
        "source": source.otherwise("none"),
    }
    return (
        lookup_join(forward_filled.filter("is_needy"), dimension_ids, keys, "left")
        .withColumns(fill_exprs)
        .select(*incomplete_events.columns, col("source").alias(f"{attribute}_source"))
    )
