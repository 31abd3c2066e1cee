"""Click fraud scoring per job, publisher and day.

There are no labels, so the baseline is learned from the bulk of the traffic. Three signals are computed as
differences of square roots, a transform that stabilizes the variance of counts across volumes:

- surge: more clicks than the placement's typical day, excluding clicks explained by its applications;
- burst: more clicks in the peak minute than the daily volume explains;
- barren: fewer applications than the job's conversion rate predicts for these clicks.

Baselines are leave-one-out: a day never contributes to its own. A job or placement with little other history is
shrunk towards its publisher's baseline, and the publisher towards the global one. This keeps bot traffic from looking
normal when it is the only traffic a new job has. The centre and spread of each signal are estimated from percentiles,
which are robust to the fraud itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from hirefunnel.functions.clock import SECONDS_PER_MINUTE, floor_time, utc_date
from hirefunnel.operators.events import click_spend, filter_dated_events, kind_counts
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

SIGNALS = ("surge", "burst", "barren")
TRAFFIC_BASELINE_SCHEMA = {
    f"{signal}_{stat}": "double" for signal in SIGNALS for stat in ("centre", "spread")
}

# The 97.5th percentile of a normal distribution lies this many standard deviations above its median.
_UPPER_PERCENTILE, _UPPER_DEVIATIONS = 0.975, 1.96

# The square root of a Poisson count has a standard deviation of about 0.5, so use that as the minimum spread.
_MIN_SPREAD = 0.5

# Approximate share of a normal day's clicks that falls in its peak minute.
_BUSY_MINUTE_SHARE = 1 / 480

# Prior weights: the amount of history that carries the same weight as the parent baseline.
_PRIOR_CLICKS, _PRIOR_DAYS = 50, 1


def compute_traffic_signals(events: DataFrame) -> DataFrame:
    """Compute counts and the three signals for every job, publisher and UTC date with at least one click."""
    daily_counts = materialize(
        filter_dated_events(events, "click", "conversion")
        .groupBy(
            "job_id",
            "publisher_id",
            floor_time("ts", SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(*kind_counts("click", "conversion"), click_spend())
        .groupBy("job_id", "publisher_id", utc_date("minute").alias("dates"))
        .agg(
            *sum_columns("clicks", "conversions", "spend"),
            F.max("clicks").alias("peak_minute_clicks"),
        )
        .filter("clicks > 0")
    )
    unexplained_clicks = (
        "greatest(clicks - coalesce(try_divide(conversions, job_rate), 0), 0)"
    )
    return _with_baselines(daily_counts).selectExpr(
        *daily_counts.columns,
        f"sqrt({unexplained_clicks}) - sqrt(usual_clicks) AS surge",
        f"sqrt(peak_minute_clicks) - sqrt(1 + clicks * {_BUSY_MINUTE_SHARE}D) AS burst",
        "sqrt(clicks * job_rate) - sqrt(conversions) AS barren",
    )


def fit_traffic_baseline(signals: DataFrame) -> DataFrame:
    """Return a single row with the centre and spread of each signal."""
    agg_exprs = []
    for name in SIGNALS:
        percentiles = percentile_approx(name, [0.5, _UPPER_PERCENTILE])
        spread = greatest(
            (percentiles[1] - percentiles[0]) / _UPPER_DEVIATIONS, lit(_MIN_SPREAD)
        )
        agg_exprs += [
            percentiles[0].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    return signals.agg(*agg_exprs)


def score_traffic(
    events: DataFrame, baseline_table: StoredTable, threshold: float = 5
) -> DataFrame:
    """Fit and store the traffic baseline, then score every day.

    Each signal is converted to a robust z-score, floored at 0. `score` is the Euclidean norm of the three z-scores,
    and `main_signal` names the largest.
    """
    signals = materialize(compute_traffic_signals(events))
    baseline_table.replace(fit_traffic_baseline(signals))
    baseline = baseline_table.read().first()
    z_scores = {
        name: greatest(
            (col(name) - lit(baseline[f"{name}_centre"])) / baseline[f"{name}_spread"],
            lit(0.0),
        )
        for name in SIGNALS
    }
    top_signal = greatest(
        *(
            struct(col(name).alias("excess"), lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    return (
        signals.withColumns(z_scores)
        .withColumn("score", sqrt(sum(col(name) ** 2 for name in SIGNALS)))
        .withColumn("suspicious", col("score") >= threshold)
        .withColumn("main_signal", when(col("score") > 0, top_signal["signal"]))
    )


def _with_baselines(daily_counts: DataFrame) -> DataFrame:
    """Add the conversion rate `job_rate` and `usual_clicks`, a geometric mean that is robust to outlier days."""
    metrics = {
        "conversions": "conversions",
        "clicks": "clicks",
        "log_clicks": "ln(clicks)",
        "days": "1",
    }
    daily = daily_counts.withColumns(
        {name: F.expr(expr) for name, expr in metrics.items()}
    )
    publishers = materialize(
        daily.groupBy("publisher_id").agg(
            *(F.sum(n).alias(f"publisher_{n}") for n in metrics)
        )
    )
    totals = publishers.agg(
        *(F.sum(f"publisher_{name}").alias(name) for name in metrics)
    ).first()

    def leave_one_out_mean(
        value: str, weight: str, partition_by: str, prior: int
    ) -> str:
        def shrink_mean(value_total: str, weight_total: str, prior_mean: str) -> str:
            return f"({value_total} - {value} + {prior} * {prior_mean}) / ({weight_total} - {weight} + {prior})"

        global_mean = f"coalesce(try_divide({totals[value] or 0}D - {value}, {totals[weight] or 0}D - {weight}), 0)"
        publisher_mean = shrink_mean(
            f"publisher_{value}", f"publisher_{weight}", global_mean
        )
        return shrink_mean(
            *(
                f"sum({name}) OVER (PARTITION BY {partition_by})"
                for name in (value, weight)
            ),
            publisher_mean,
        )

    return lookup_join(daily, publishers, ["publisher_id"]).selectExpr(
        *daily_counts.columns,
        f"{leave_one_out_mean('conversions', 'clicks', 'job_id', _PRIOR_CLICKS)} AS job_rate",
        f"exp({leave_one_out_mean('log_clicks', 'days', 'job_id, publisher_id', _PRIOR_DAYS)}) AS usual_clicks",
    )
