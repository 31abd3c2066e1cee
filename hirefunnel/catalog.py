"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.estimates import queries as estimates
from hirefunnel.models import queries as models
from hirefunnel.plans import queries as plans
from hirefunnel.quality import queries as quality
from hirefunnel.reports import queries as reports
from hirefunnel.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, quality, reports, estimates, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
