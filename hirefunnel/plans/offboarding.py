"""Export an offboarded company's data and erase it from the event tables, the warehouse and the job dimension."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    isnull,
    lit,
)

from hirefunnel.functions.clock import utc_date
from hirefunnel.operators.dimension import get_job_owners
from hirefunnel.operators.joins import lookup_join, measure_size_bytes
from hirefunnel.schemas import EVENT_SCHEMA
from hirefunnel.sources.fact_tables import FactTable
from hirefunnel.sources.stored import KeyedTable, StoredTable, collect_partition_dates

TablesByName = Mapping[str, StoredTable]

# Adds a boolean `leaves` column that flags the rows to erase.
RowFlagger = Callable[[DataFrame], DataFrame]


def event_history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of raw events, including duplicates, partitioned by the UTC date of `ts`."""
    return StoredTable(spark, path, {**EVENT_SCHEMA, "dates": "date"}, by="dates")


def find_largest_company(jobs: DataFrame) -> int | None:
    """Return the company with the most jobs, breaking ties by lowest id, or None if no job has an owner."""
    job_counts = (
        get_job_owners(jobs)
        .filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .count()
    )
    largest = job_counts.orderBy(desc("count"), "company_id").first()
    return largest and largest.company_id


def offboard_company(
    company_id: int | None, tables: TablesByName, export_dir: str
) -> list[str]:
    """Export and erase rows with the company's id, plus rows for its jobs that are not attributed to another company.

    `tables` maps names to tables, with the job dimension under "job". The company's job list and each table's export
    are written once, before the rows are erased, so an interrupted run is safe to retry. The warehouse watermark is
    preserved.

    Superseded files still contain the erased rows. Files written by the given table instances are deleted. The paths
    of any others are returned, and erasure is complete only after the tables' retention job has removed them.
    """
    if missing_paths := [table.path for table in tables.values() if not table.version]:
        raise ValueError(
            f"There is no table to erase from at {', '.join(missing_paths)}"
        )
    spark = tables["job"].spark
    job_snapshot = StoredTable(
        spark, f"{export_dir}/leaving_jobs", {"job_id": "bigint"}
    )
    if not job_snapshot.version:
        owners = get_job_owners(tables["job"].read().withColumnRenamed("id", "job_id"))
        job_snapshot.append(
            owners.filter(col("company_id") == company_id), company_id=company_id
        )
    if job_snapshot.progress["company_id"] != company_id:
        raise ValueError(
            f"{export_dir} holds the export of company {job_snapshot.progress['company_id']}"
        )

    its_jobs = job_snapshot.read().withColumn("is_its_job", lit(True))
    flag_rows = partial(
        _flag_for_erasure,
        its_jobs=its_jobs,
        jobs_bytes=measure_size_bytes(its_jobs),
        company_id=company_id,
    )
    for name, table in tables.items():
        export = _export_table(table, export_dir, name)
        if export.version:
            dates = _find_dates_to_erase(table, table.days(), flag_rows)
        else:
            dates = _export_flagged_rows(table, export, flag_rows)
            # The export does not scan superseded row versions, which exist only in partitions with unmerged writes.
            unmerged_dates = (
                table.days_by_state()[1] if isinstance(table, KeyedTable) else []
            )
            dates += _find_dates_to_erase(
                table, [day for day in unmerged_dates if day not in dates], flag_rows
            )
        _erase_flagged_rows(table, dates, flag_rows)
        table.discard_own_replaced_writes()
    return [
        path
        for table in tables.values()
        for path in table.unused_paths()
        if "write=" in path.rpartition("/")[2]
    ]


def build_erasure_receipt(
    company_id: int | None, tables: TablesByName, export_dir: str
) -> DataFrame:
    """Return row counts and bid or spend totals for the exported and retained data, per table and date."""
    labeled_dfs = [
        rows.select(
            lit(name).alias("store"),
            *_date_and_amount_columns(rows),
            lit(is_erased).alias("is_erased"),
        )
        for name, table in tables.items()
        for rows, is_erased in (
            (_export_table(table, export_dir, name).read(), True),
            (table.read(), False),
        )
    ]
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("store", "dates")
        .agg(
            lit(company_id).cast("bigint").alias("company_id"),
            expr("count_if(is_erased) AS erased_rows"),
            expr("count_if(NOT is_erased) AS kept_rows"),
            expr("sum(IF(is_erased, amount, 0)) AS erased_amount"),
            expr("sum(IF(is_erased, 0, amount)) AS kept_amount"),
        )
    )


def _export_table(table: StoredTable, export_dir: str, name: str) -> StoredTable:
    """Return the export table for `table`, whose schema omits internal storage columns."""
    return StoredTable(
        table.spark,
        f"{export_dir}/{name}",
        EVENT_SCHEMA if "ts" in table.schema else table.schema,
    )


def _flag_for_erasure(
    rows: DataFrame, its_jobs: DataFrame, jobs_bytes: int, company_id: int | None
) -> DataFrame:
    """Add a boolean `leaves` column that flags the dimension, fact or event rows to erase."""
    join_key = "id" if "id" in rows.columns else "job_id"
    joined = lookup_join(
        rows,
        its_jobs.withColumnRenamed("job_id", join_key),
        [join_key],
        "left",
        max_bytes=jobs_bytes,
    )
    should_erase = col("is_its_job")
    if "spend_hour" in rows.columns:
        should_erase &= isnull("company_id")
    if "company_id" in rows.columns:
        should_erase |= col("company_id") == company_id
    return joined.withColumn("leaves", should_erase.eqNullSafe(True))


def _export_flagged_rows(
    table: StoredTable, export: StoredTable, flag_rows: RowFlagger
) -> list[str | None]:
    """Export the flagged rows and return their source partition dates, collected in the same pass."""
    observation = Observation()
    # collect_set ignores nulls, so count rows with a null date separately.
    dates = collect_set(_partition_date(table)).alias("days")
    null_count = count_if(_partition_date(table).isNull()).alias("undated")
    export.append(
        flag_rows(table.read()).filter("leaves").observe(observation, dates, null_count)
    )
    return [*observation.get["days"], *([None] if observation.get["undated"] else [])]


def _find_dates_to_erase(
    table: StoredTable, dates: list[str | None], flag_rows: RowFlagger
) -> list[str | None]:
    """Return the subset of `dates` whose partitions contain rows to erase, including superseded row versions."""
    if not dates:
        return []
    return collect_partition_dates(
        flag_rows(table.versions(dates))
        .filter("leaves")
        .withColumn("day", _partition_date(table)),
        "day",
    )


def _partition_date(table: StoredTable) -> Column:
    return (col(table.by) if table.by else lit(None)).cast("string")


def _erase_flagged_rows(
    table: StoredTable, dates: list[str | None], flag_rows: RowFlagger
) -> None:
    """Rewrite the given date partitions without the flagged rows."""
    if dates:
        watermark = table.mark() if isinstance(table, FactTable) else None
        retained_rows = flag_rows(table.read(dates)).filter("NOT leaves")
        table.replace(
            retained_rows,
            dates,
            **({"mark": watermark.isoformat()} if watermark else {}),
        )


def _date_and_amount_columns(rows: DataFrame) -> tuple[Column, Column]:
    date_col, amount_col = lit(None), lit(0)
    if "ts" in rows.columns:
        date_col = utc_date("ts")
        amount_col = col("bid")
    elif "spend_hour" in rows.columns:
        date_col = col("dates")
        amount_col = col("spend_hour")
    return date_col.cast("date").alias("dates"), coalesce(amount_col, lit(0)).cast(
        "bigint"
    ).alias("amount")
