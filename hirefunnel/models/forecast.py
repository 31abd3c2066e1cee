"""Forecast hourly clicks per publisher for the coming week.

The forecast starts as a constant and applies multiplicative corrections for the publisher's level, global daily and
weekly seasonality, and then publisher-specific seasonality. Each correction is shrunk towards 1, so small publishers
follow the global pattern and large ones follow their own history. Recent weeks are weighted more heavily, and a final
correction moves the level towards that of the latest week to track growth.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_seconds, unix_seconds

from hirefunnel.functions.clock import SECONDS_PER_HOUR, whole_periods_between
from hirefunnel.models.evaluation import record_evaluation
from hirefunnel.operators.events import filter_dated_events
from hirefunnel.session import materialize

HOURS_PER_WEEK = 168

# (window partition keys, prior) pairs. The prior is the click count at which the correction gets 50% weight.
_CORRECTIONS = (
    ("publisher_id", 0.01),
    ("hour % 24", 10),
    ("hour DIV 24", 10),
    ("publisher_id, hour % 24", 30),
    ("publisher_id, hour DIV 24", 300),
    ("publisher_id, hour", 300),
)

# Weekly click count at which the latest week gets 50% weight in estimating a publisher's current level.
_LAST_WEEK_PRIOR = 1000


def count_hourly_clicks(events: DataFrame, start: datetime) -> DataFrame:
    """Count clicks per publisher and `elapsed` hour since `start`. Hours before `start` are negative."""
    elapsed = whole_periods_between(lit(start), "ts", SECONDS_PER_HOUR).alias("elapsed")
    return (
        filter_dated_events(events, "click")
        .groupBy("publisher_id", elapsed)
        .agg(count("*").alias("clicks"))
    )


def forecast_week(history: DataFrame, weekly_decay: float = 0.5) -> DataFrame:
    """Return `forecast_clicks` per publisher and `hour` (0-167), given `count_hourly_clicks` rows before the start."""
    weeks_back = f"(-1 - elapsed) DIV {HOURS_PER_WEEK}"
    observed = history.groupBy(
        "publisher_id", expr(f"pmod(elapsed, {HOURS_PER_WEEK}) AS hour")
    ).agg(
        expr(f"sum(clicks * pow({weekly_decay}, {weeks_back})) AS clicks"),
        expr(f"sum(IF({weeks_back} = 0, clicks, 0)) AS last_week"),
    )
    weeks_observed = f"(hour - first_hour) DIV {HOURS_PER_WEEK}"
    forecast = (
        history.groupBy("publisher_id")
        .agg(F.min("elapsed").alias("first_hour"))
        .selectExpr("*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS hour")
        .join(observed, ["publisher_id", "hour"], "left")
        .selectExpr(
            "publisher_id",
            "hour",
            "coalesce(clicks, 0) AS clicks",
            "coalesce(last_week, 0) AS last_week",
            f"(1 - pow({weekly_decay}, {weeks_observed})) / (1 - {weekly_decay}) AS weeks",
            "1D AS forecast_clicks",
        )
    )
    for partition_by, prior in _CORRECTIONS:
        forecast = _apply_correction(
            forecast, partition_by, prior, seen="clicks", weeks="weeks"
        )
    forecast = _apply_correction(
        forecast,
        "publisher_id",
        _LAST_WEEK_PRIOR,
        seen="last_week",
        weeks="least(weeks, 1)",
    )
    return forecast.select("publisher_id", "hour", "forecast_clicks")


def backtest_click_forecast(
    events: DataFrame, start: datetime, model_dir: str
) -> DataFrame:
    """Forecast the week beginning at `start` from earlier clicks, and return forecast and actual clicks.

    Records the total squared error of the forecast and of a seasonal naive baseline that repeats the previous week.
    """
    hourly = materialize(
        count_hourly_clicks(
            events.filter(col("ts") < start + timedelta(weeks=1)), start
        )
    )
    actual = (
        hourly.filter(f"elapsed >= -{HOURS_PER_WEEK}")
        .groupBy("publisher_id", expr(f"pmod(elapsed, {HOURS_PER_WEEK}) AS hour"))
        .agg(
            expr("sum(IF(elapsed >= 0, clicks, 0)) AS actual_clicks"),
            expr("sum(IF(elapsed < 0, clicks, 0)) AS last_week"),
        )
    )
    predicted = forecast_week(hourly.filter("elapsed < 0"))
    scored = materialize(
        predicted.join(actual, ["publisher_id", "hour"], "left").fillna(0)
    )
    record_evaluation(
        scored,
        model_dir,
        "squared_error",
        cases=count("*"),
        model=expr("sum(pow(forecast_clicks - actual_clicks, 2))"),
        baseline=expr("sum(pow(last_week - actual_clicks, 2))"),
    )
    hour_start = timestamp_seconds(
        unix_seconds(lit(start)) + col("hour") * SECONDS_PER_HOUR
    )
    return scored.select(
        "publisher_id",
        hour_start.alias("hour_start"),
        "forecast_clicks",
        "actual_clicks",
    )


def _apply_correction(
    forecast: DataFrame, partition_by: str, prior: float, seen: str, weeks: str
) -> DataFrame:
    """Scale the forecast in each window partition towards the observed clicks (`seen`) over `weeks` of history."""
    over_clause = f"OVER (PARTITION BY {partition_by})"
    correction = f"({prior} + sum({seen}) {over_clause}) / ({prior} + sum({weeks} * forecast_clicks) {over_clause})"
    return forecast.withColumn(
        "forecast_clicks", expr(f"forecast_clicks * {correction}")
    )
