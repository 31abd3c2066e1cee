"""Exact arithmetic for monetary values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def mean_to_cents(total: str, count: str) -> Column:
    """Return `total / count` rounded to two decimals, half away from zero, or null if the count is 0.

    Cents are computed with integer division. Event types share a fact row when their means are equal, so rounding a
    tie such as 41 / 40 must not depend on floating-point error.
    """
    divisor = f"nullif({count}, 0)"
    cents = f"(200 * ({total} % {divisor}) + IF({total} < 0, -{count}, {count})) DIV (2 * {divisor})"
    return expr(f"(({total} DIV {divisor}) * 100D + {cents}) / 100D")
