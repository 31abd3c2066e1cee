"""Per-key reductions. These are aggregations, so hot keys are reduced map-side before the shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def last_per_key(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Nulls sort first; the remaining columns break ties."""
    return _select_row_per_key(df, list(keys), list(order_by), "max")


def first_per_key(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Nulls sort first; the remaining columns break ties."""
    return _select_row_per_key(df, list(keys), list(order_by), "min")


def top_n_per_key(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `place`.

    Spark applies a rank limit of up to 1,000 within each task before the shuffle, so no task gets all of a key's rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _select_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    sort_fields = ", ".join(
        f"`{name}`"
        for name in order_by + [name for name in columns if name not in keys + order_by]
    )
    selected = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({sort_fields})) AS _picked")
    )
    return selected.selectExpr(
        *(f"`{name}`" if name in keys else f"_picked.`{name}`" for name in columns)
    )
