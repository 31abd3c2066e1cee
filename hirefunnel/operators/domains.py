"""Value domains of the six event attribute columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hirefunnel.schemas import EVENT_ATTRIBUTE_COLUMNS


def value_counts(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences of each `column_value` per `column_name`. Values are cast to string and nulls are included.

    All six columns are counted in one scan. Counts are also grouped by `group_cols`, if given.
    """
    string_df = events.selectExpr(
        *group_cols, *(f"string({name}) AS {name}" for name in EVENT_ATTRIBUTE_COLUMNS)
    )
    return (
        string_df.unpivot(
            list(group_cols),
            list(EVENT_ATTRIBUTE_COLUMNS),
            "column_name",
            "column_value",
        )
        .groupBy(*group_cols, "column_name", "column_value")
        .agg(count("*").alias("events"))
    )
