"""Column names and Spark SQL types of the tables that the jobs read and write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

EVENT_SCHEMA = {
    "create_time": "string",
    "ts": "timestamp",
    "job_id": "bigint",
    "custom_track": "string",
    "bid": "int",
    "campaign_id": "bigint",
    "group_id": "bigint",
    "publisher_id": "bigint",
}
EVENT_VALUE_COLUMNS = tuple(name for name in EVENT_SCHEMA if name != "create_time")
EVENT_ATTRIBUTE_COLUMNS = tuple(name for name in EVENT_VALUE_COLUMNS if name != "ts")

# A message's position in the topic. Sorting by these columns, in this order, gives arrival order.
POSITION_SCHEMA = {
    "arrived_at": "timestamp",
    "partition_id": "bigint",
    "msg_offset": "bigint",
}
MESSAGE_SCHEMA = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
    "value": "binary",
}
API_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}
JOB_SCHEMA = {
    "id": "bigint",
    "company_id": "bigint",
    "group_id": "bigint",
    "campaign_id": "bigint",
}

# Maps each funnel event type to the fact column that counts it.
FUNNEL_COUNTS = {
    "click": "clicks",
    "conversion": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}
FUNNEL_EVENT_TYPES = tuple(FUNNEL_COUNTS)

GRAIN_SCHEMA = {
    "job_id": "bigint",
    "dates": "date",
    "hours": "int",
    "publisher_id": "bigint",
    "campaign_id": "bigint",
    "group_id": "bigint",
}
FACT_COUNTS = dict.fromkeys(FUNNEL_COUNTS.values(), "bigint")
FACT_SCHEMA = {
    **GRAIN_SCHEMA,
    "bid_set": "double",
    "spend_hour": "bigint",
    **FACT_COUNTS,
    "sources": "string",
    "latest_modified_time": "timestamp",
    "company_id": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )
