"""Build net monthly invoices from raw clicks, with an audit trail for every credit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, trunc

from hirefunnel.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE, utc_date
from hirefunnel.operators.dimension import with_owner
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.quantiles import exact_median
from hirefunnel.operators.slots import with_overlapping_buckets, rolling_sum
from hirefunnel.quality.billing import get_billable_clicks
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

CREDIT_REASONS = ("double", "burst", "overpriced")
_CREDIT_COLUMNS = tuple(f"{reason}_credit" for reason in CREDIT_REASONS)

CREDITED_CLICK_SCHEMA = {
    "create_time": "string",
    "ts": "timestamp",
    "job_id": "bigint",
    "publisher_id": "bigint",
    "bid": "int",
    "reason": "string",
    "month_start": "date",
}
INVOICE_LINE_SCHEMA = {
    "company_id": "bigint",
    "month_start": "date",
    **dict.fromkeys(
        ("publisher_id", "clicks", "gross", *_CREDIT_COLUMNS, "net_due"), "bigint"
    ),
}


class Settlement:
    """Manages the `credits` and `invoices` tables under `folder`, both partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.credits = StoredTable(
            spark, f"{folder}/credits", CREDITED_CLICK_SCHEMA, by="month_start"
        )
        self.invoices = StoredTable(
            spark, f"{folder}/invoices", INVOICE_LINE_SCHEMA, by="month_start"
        )

    def settle(self, events: DataFrame, jobs: DataFrame) -> None:
        """Overwrite both tables so that reruns are idempotent. Invoices are written only if their credits reconcile."""
        clicks = materialize(classify_billable_clicks(events))
        invoice_lines = materialize(_build_invoice_lines(clicks, jobs))
        self.credits.replace(clicks.filter("reason IS NOT NULL"))
        click_credits = self.credits.read().agg(*_credit_sums()).first()
        invoice_credits = invoice_lines.agg(
            *(expr(f"coalesce(sum({name}), 0)") for name in _CREDIT_COLUMNS)
        ).first()
        if tuple(click_credits) != tuple(invoice_credits):
            raise RuntimeError(
                f"The invoices credit {tuple(invoice_credits)}, but the clicks account for {tuple(click_credits)}"
            )
        self.invoices.replace(invoice_lines)


def classify_billable_clicks(
    events: DataFrame,
    double_fire_seconds: int = 1,
    burst_seconds: int = SECONDS_PER_MINUTE,
    min_burst_clicks: int = 10,
    median_multiplier: int = 20,
) -> DataFrame:
    """Return every billable click with its first matching credit `reason`, or null. Only positive bids are credited.

    A click is `double` if it follows one with the same job, publisher and bid within `double_fire_seconds`; `burst` if
    its trailing window has at least `min_burst_clicks` for its job and publisher; and `overpriced` if its bid is at
    least `median_multiplier` times the job's median. Credited clicks still count toward these checks.
    """
    partition_cols = ["job_id", "publisher_id", "slot"]
    bid_window = Window.partitionBy(*partition_cols, "bid").orderBy(
        "micros", "create_time"
    )
    clicks = get_billable_clicks(events).select(
        "create_time", "ts", "job_id", "publisher_id", "bid"
    )
    flagged_clicks = materialize(
        with_overlapping_buckets(clicks, max(double_fire_seconds, burst_seconds))
        .withColumns(
            {
                "is_double": col("micros") - lag("micros").over(bid_window)
                <= double_fire_seconds * MICROS_PER_SECOND,
                "in_burst": rolling_sum(lit(1), partition_cols, burst_seconds)
                >= min_burst_clicks,
            }
        )
        .filter("slot = own_slot")
        .select(*clicks.columns, "is_double", "in_burst")
    )
    median_bids = materialize(
        exact_median(flagged_clicks.filter("bid > 0"), ["job_id"], "bid")
    )
    reason = expr(
        "CASE WHEN bid <= 0 THEN NULL WHEN is_double THEN 'double' WHEN in_burst THEN 'burst'"
        f" WHEN bid >= {median_multiplier} * median THEN 'overpriced' END"
    )
    classified_clicks = lookup_join(
        flagged_clicks, median_bids, ["job_id"], "left"
    ).withColumn("reason", reason)
    return classified_clicks.withColumn(
        "month_start", trunc(utc_date("ts"), "month")
    ).select(*CREDITED_CLICK_SCHEMA)


def _credit_sums() -> list[Column]:
    return [
        expr(f"coalesce(sum(IF(reason = '{reason}', bid, 0)), 0) AS {reason}_credit")
        for reason in CREDIT_REASONS
    ]


def _build_invoice_lines(clicks: DataFrame, jobs: DataFrame) -> DataFrame:
    job_totals = clicks.groupBy("job_id", "month_start", "publisher_id").agg(
        count("*").alias("clicks"), F.sum("bid").alias("gross"), *_credit_sums()
    )
    return (
        with_owner(job_totals, jobs)
        .groupBy("company_id", "month_start", "publisher_id")
        .agg(*sum_columns("clicks", "gross", *_CREDIT_COLUMNS))
        .withColumn("net_due", expr(" - ".join(["gross", *_CREDIT_COLUMNS])))
    )
