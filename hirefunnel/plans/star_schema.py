"""Model the flat warehouse as a star schema that supports reporting by historical or current job owner."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, weekday

from hirefunnel.operators.dimension import get_job_owners
from hirefunnel.operators.facts import billed_spend, deduplicate_facts
from hirefunnel.operators.grouping import sum_columns
from hirefunnel.operators.joins import lookup_join
from hirefunnel.operators.ordered import with_row_index
from hirefunnel.schemas import FACT_SCHEMA, FACT_COUNTS, Schema
from hirefunnel.session import materialize
from hirefunnel.sources.stored import StoredTable

MEASURES = {**FACT_COUNTS, "spend": "bigint"}
STAR_KEYS = dict.fromkeys(("job_key", "channel_key", "time_key"), "bigint")


class Dimension:
    """A dimension table with one row and a stable surrogate key per natural key (`identity`), including nulls."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        natural_key: tuple[str, ...],
        attributes: Schema,
    ):
        self.key = f"{name}_key"
        self.identity = natural_key
        schema = {
            self.key: "bigint",
            **{column: FACT_SCHEMA[column] for column in natural_key},
            **attributes,
        }
        self.stored = StoredTable(spark, f"{folder}/dim_{name}", schema)

    def extended_by(self, df: DataFrame) -> DataFrame:
        """Return the keys of existing members plus new ones from `df`, continuing the surrogate key sequence."""
        existing_members = self.stored.read().select(self.key, *self.identity)
        max_key = existing_members.agg(F.max(self.key)).first()[0] or 0
        new_members = materialize(
            df.select(*self.identity)
            .distinct()
            .subtract(existing_members.drop(self.key))
        )
        indexed = with_row_index(new_members, [], self.identity, self.key)
        return existing_members.unionByName(
            indexed.withColumn(self.key, col(self.key) + max_key + 1)
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Replace the natural key columns with the surrogate key."""
        members = self.stored.read().select(self._member(), self.key)
        with_join_key = df.select("*", self._member()).drop(*self.identity)
        return lookup_join(with_join_key, members, ["member"], "left").drop("member")

    def described(self, facts: DataFrame) -> DataFrame:
        return lookup_join(facts, self.stored.read(), [self.key])

    def check(self, facts: DataFrame) -> None:
        """Raise unless every key among the facts has exactly one member."""
        fact_keys = facts.selectExpr(self.key, "0 AS members")
        dimension_keys = self.stored.read().selectExpr(self.key, "1")
        if (
            invalid_count := fact_keys.union(dimension_keys)
            .groupBy(self.key)
            .agg(*sum_columns("members"))
            .filter("members <> 1")
            .count()
        ):
            raise RuntimeError(
                f"{invalid_count} values of {self.key} do not have exactly one member in {self.stored.path}"
            )

    def _member(self) -> Column:
        """Concatenate the natural key columns into a null-safe join key."""
        parts = (coalesce(col(name).cast("string"), lit("")) for name in self.identity)
        return concat_ws("/", *parts).alias("member")


class StarSchema:
    """Manages the `dim_job`, `dim_channel`, `dim_time` and `facts` tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        job_attributes = {"current_company_id": "bigint", "inferred": "boolean"}
        self.job = Dimension(
            spark, folder, "job", ("job_id", "company_id"), job_attributes
        )
        self.channel = Dimension(
            spark, folder, "channel", ("publisher_id", "campaign_id", "group_id"), {}
        )
        self.time = Dimension(
            spark, folder, "time", ("dates", "hours"), {"weekday": "int"}
        )
        self.facts = StoredTable(spark, f"{folder}/facts", {**STAR_KEYS, **MEASURES})
        self._dimensions = (self.job, self.channel, self.time)

    def load(self, facts: DataFrame, jobs: DataFrame) -> None:
        """Upsert the dimension members and overwrite the fact table from the warehouse facts.

        A job missing from `jobs` gets a member flagged as `inferred`. Members are never deleted and are written before
        the facts, so an interrupted run preserves referential integrity. The load is idempotent.
        """
        grain_cols = [
            column for dimension in self._dimensions for column in dimension.identity
        ]
        totals = (
            deduplicate_facts(facts)
            .groupBy(*grain_cols)
            .agg(*sum_columns(*FACT_COUNTS), billed_spend().alias("spend"))
        )
        totals = materialize(totals)

        owners = get_job_owners(jobs).selectExpr(
            "job_id", "company_id AS current_company_id", "false AS inferred"
        )
        job_members = self.job.extended_by(
            totals.select(*self.job.identity).union(jobs.select(*self.job.identity))
        )
        self.job.stored.replace(
            job_members.join(owners, "job_id", "left").fillna({"inferred": True})
        )
        self.channel.stored.replace(self.channel.extended_by(totals))
        self.time.stored.replace(
            self.time.extended_by(totals).withColumn("weekday", weekday("dates") + 1)
        )

        for dimension in self._dimensions:
            totals = materialize(dimension.keyed(totals))
            dimension.check(totals)
        self.facts.replace(totals)

    def read(self) -> DataFrame:
        """Return the facts joined to all three dimensions."""
        joined = self.time.described(
            self.channel.described(materialize(self.job.described(self.facts.read())))
        )
        dimension_cols = [
            name
            for dimension in self._dimensions
            for name in dimension.stored.schema
            if name not in STAR_KEYS
        ]
        return joined.select(*STAR_KEYS, *dimension_cols, *MEASURES)
