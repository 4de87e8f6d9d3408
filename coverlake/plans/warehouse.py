"""Builds the facts and the employer dimension, tests them and publishes them together.

Behind the facts, the warehouse keeps the current claims, people and plan
periods. A run reads only feed rows of loads it has not seen, merges them into
these tables and derives the facts, whose ages and tenures move with every
load. What was read so far is published in the same step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import utc_date
from coverlake.functions.text import empty_to_null
from coverlake.operators import cleaning
from coverlake.operators.intervals import valid_plans
from coverlake.operators.versions import latest_per_key
from coverlake.plans.claims import claim_fact
from coverlake.plans.coverage import PERIOD, plan_fact
from coverlake.plans.history import CLAIM_ORDER
from coverlake.plans.roster import FILE_ORDER, employee_fact, employer_dimension
from coverlake.session import scratch_path
from coverlake.sources.releases import ReleasedTables
from coverlake.sources.tables import read_table

PEOPLE = ["full_name", "title", "email", "company_ein", "start_date"]
KEYS = {"fct_claims": ["claim_id", "claim_sk"], "fct_plans": ["plan_sk"], "fct_employees": ["person_id"], "employer_dimension": ["company_ein"]}
FEEDS = {"fct_claims": "claims", "fct_plans": "plans", "fct_employees": "employees"}


class BuildRejected(ValueError):
    """A built table has an empty or repeated key; nothing was published."""


class Warehouse:
    """Facts and employer dimension under ``root``; read them with ``tables.read(NAME)``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = ReleasedTables(spark, root)

    def build(self, folder: str) -> DataFrame:
        """Add the new loads of ``folder``, publish, and return where the rows of each feed went, one row per fact.

        Loads of a feed must come with ascending ``batch_id``. Raises
        :class:`BuildRejected`, and leaves all published tables, if a key is
        empty or repeated.
        """
        seen = {r["feed"]: r for r in self.tables.read("loads").collect()} if self.tables.exists("loads") else {}
        new, loads = {}, []
        for feed in FEEDS.values():
            rows = read_table(self.spark, folder, feed)
            before = seen.get(feed)
            new[feed] = rows.filter(F.col("batch_id") > before["batch_id"]) if before else rows
            valid = valid_plans(new[feed]) if feed == "plans" else new[feed]
            counts = new[feed].agg(F.max("batch_id"), F.max(F.unix_micros("loaded_at")), F.count(F.lit(1))).first()
            known = (before["batch_id"], before["loaded_at"], before["rows_in"], before["rejected_rows"]) if before else (None, None, 0, 0)
            latest = [max((x for x in pair if x is not None), default=None) for pair in zip(counts[:2], known[:2], strict=True)]
            loads.append((feed, *latest, known[2] + counts[2], known[3] + (counts[2] - valid.count() if feed == "plans" else 0)))
        as_of = {feed: utc_date(F.timestamp_micros(F.lit(loaded).cast("bigint"))) for feed, _, loaded, _, _ in loads}

        claims = latest_per_key(self._merged("current_claims", new["claims"]), "claim_id", CLAIM_ORDER)
        people = latest_per_key(self._merged("current_people", new["employees"].select("person_id", *FILE_ORDER, *PEOPLE)), "person_id", FILE_ORDER)
        periods = self._merged("plan_periods", valid_plans(new["plans"]).select(*PERIOD, "batch_id", F.col("loaded_at").alias("first_loaded_at")))
        periods = periods.groupBy(*PERIOD).agg(F.min("batch_id").alias("batch_id"), F.min("first_loaded_at").alias("first_loaded_at"))
        staged = {name: self.tables.stage(name, df) for name, df in (
            ("current_claims", claims), ("current_people", people), ("plan_periods", periods))}
        claims, people, periods = (self.spark.read.parquet(path) for path in staged.values())

        employed = cleaning.infer_from_domain(people.withColumn("company_ein", empty_to_null("company_ein")), read_table(self.spark, folder, "domain_lookup"))
        facts = {
            "fct_claims": claim_fact(claims, as_of["claims"]),
            "fct_plans": plan_fact(periods).join(periods.select(*PERIOD, "batch_id"), PERIOD),
            "fct_employees": employee_fact(employed, read_table(self.spark, folder, "enrich_responses"), as_of["employees"]).join(
                people.select("person_id", "batch_id"), "person_id"),
            "employer_dimension": employer_dimension(self.spark, folder)}
        for name, df in facts.items():
            partition = {"fct_claims": "service_month", "fct_plans": "start_year"}.get(name)
            df = df.withColumn("start_year", F.year("start_date")) if partition == "start_year" else df
            staged[name] = self.tables.stage(name, df.withColumn("ingested_at", F.current_timestamp()), [partition] if partition else [])
        staged["loads"] = self.tables.stage("loads", self.spark.createDataFrame(
            loads, "feed string, batch_id bigint, loaded_at bigint, rows_in bigint, rejected_rows bigint").coalesce(1))
        for name, keys in KEYS.items():
            self._test(name, self.spark.read.parquet(staged[name]), keys)
        self.tables.publish(staged)
        return self.summary()

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        return self.tables.read(name).unionByName(rows) if self.tables.exists(name) else rows

    def _test(self, name: str, table: DataFrame, keys: list[str]) -> None:
        for key in keys:
            # Keys with different hashes differ, so long keys are only compared themselves if two hashes are equal.
            hashed = table.groupBy(F.when(F.col(key).isNotNull(), F.xxhash64(key)).alias("hash")).count()
            if hashed.filter(F.col("hash").isNull() | (F.col("count") > 1)).isEmpty():
                continue
            if not table.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
                raise BuildRejected(f"{name}: {key} is empty or repeated")

    def summary(self) -> DataFrame:
        """Per fact: rows read, kept, rejected and merged, and rows without an employer or with an unknown one."""
        known = self.tables.read("employer_dimension").select("company_ein", F.lit(True).alias("known"))
        parts = []
        for name, feed in FEEDS.items():
            per_company = self.tables.read(name).groupBy("company_ein").agg(F.count(F.lit(1)).alias("n")).join(known, "company_ein", "left")
            parts.append(per_company.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows_out"),
                F.coalesce(F.sum(F.when(F.col("company_ein").isNull(), F.col("n"))), F.lit(0)).alias("no_employer"),
                F.coalesce(F.sum(F.when(F.col("company_ein").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0))
                .alias("unknown_employer")
            ).select(F.lit(name).alias("table_name"), F.lit(feed).alias("feed"), "*"))
        return reduce(DataFrame.unionByName, parts).join(self.tables.read("loads").drop("batch_id", "loaded_at"), "feed").select(
            "table_name", "rows_in", "rows_out", "rejected_rows", (F.col("rows_in") - F.col("rejected_rows") - F.col("rows_out")).alias("merged_rows"),
            "no_employer", "unknown_employer")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and dimension built, tested and published in a new warehouse, with where the rows of each feed went."""
    return Warehouse(spark, scratch_path(spark, "warehouse")).build(folder)
