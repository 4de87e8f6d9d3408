"""Stored tables merged load by load instead of rebuilt.

* ``ClaimStore`` keeps the distinct claim deliveries and the current version
  per claim. A new load adds only deliveries not seen before and recomputes
  the current row of the claims it touches, so ``versions`` stays exact.
* ``merge_claim_fact`` rewrites only the service-month partitions of the claim
  fact that a load touches (including months a corrected claim moved out of).
* ``PeopleStore`` upserts one current row per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import month_start, utc_date
from coverlake.operators.first_cover import first_cover, gaps_ever
from coverlake.operators.intervals import PLAN_KEYS, valid_plans
from coverlake.operators.versions import current_claims, not_stored, upsert
from coverlake.session import cut_lineage
from coverlake.sources.releases import ReleasedTables
from coverlake.sources.sinks import VersionedTable, path_exists
from coverlake.sources.tables import SCHEMAS
from coverlake.streaming.claims import CURRENT_SCHEMA


class ClaimStore:
    """Distinct deliveries and current versions of claims under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deliveries = VersionedTable(spark, f"{root}/deliveries", SCHEMAS["claims"])
        self.current = VersionedTable(spark, f"{root}/current", CURRENT_SCHEMA)

    def merge(self, load: DataFrame) -> DataFrame:
        """Merge one load; returns the recomputed current rows of the claims it touched."""
        seen = self.deliveries.read()
        fresh = cut_lineage(not_stored(load.select(*SCHEMAS["claims"].fieldNames()).distinct(), seen))
        touched = fresh.select("claim_id").distinct()
        history = seen.join(touched, "claim_id", "left_semi").unionByName(fresh)
        changed = cut_lineage(current_claims(history))
        # Deliveries are recorded last: after a stop in between, the load counts as new and is merged again.
        merged = upsert(self.current.read(), changed, "claim_id")
        self.current.replace(cut_lineage(merged))
        self.deliveries.append(fresh)
        return changed


def claim_fact_rows(current: DataFrame) -> DataFrame:
    """Stored fact columns for current claim rows, with load audit columns."""
    return current.select(
        F.sha2(F.concat(F.lit("claim:"), F.col("claim_id").cast("string")), 256).alias("claim_sk"),
        "claim_id", "company_ein", "service_date", month_start("service_date").alias("service_month"),
        "amount", "claim_type", "batch_id", "loaded_at", (F.col("amount") < 0).alias("is_reversal"),
        F.col("batch_id").alias("source_batch_id"), F.current_timestamp().alias("ingested_at"),
        F.lit(False).alias("is_placeholder"))


def merge_claim_fact(spark: SparkSession, path: str, changed: DataFrame) -> None:
    """Replace the changed claims in the fact stored at ``path``, partitioned by service month.

    Only the partitions holding a changed claim, before or after the change,
    are rewritten (dynamic partition overwrite). The new partition content is
    materialised first, because a plan must not overwrite files it reads. A
    month that loses its last claim is overwritten with one placeholder row,
    which ``read_claim_fact`` leaves out.
    """
    new_rows = claim_fact_rows(changed)
    if not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        new_rows.write.mode("overwrite").partitionBy("service_month").parquet(path)
        return
    stored = spark.read.parquet(path).filter(~F.col("is_placeholder"))
    ids = changed.select("claim_id").distinct()
    old_months = stored.join(ids, "claim_id", "left_semi").select("service_month")
    months = cut_lineage(old_months.unionByName(new_rows.select("service_month")).distinct().withColumnRenamed(
        "service_month", "_month"))
    # NULL service dates share one partition, so months match NULL-safely.
    in_months = stored.join(months, stored["service_month"].eqNullSafe(months["_month"]), "left_semi")
    kept = in_months.join(ids, "claim_id", "left_anti")
    content = cut_lineage(kept.unionByName(new_rows.select(*kept.columns)))
    filled = content.select("service_month").distinct()
    emptied = months.join(filled, filled["service_month"].eqNullSafe(months["_month"]), "left_anti").select(
        F.col("_month").alias("service_month"), F.lit(True).alias("is_placeholder"))
    (content.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("service_month").parquet(path))


def read_claim_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored claim fact, with claim ages as of the latest load of any claim in it."""
    rows = spark.read.parquet(path).filter(~F.col("is_placeholder")).drop("is_placeholder")
    as_of = utc_date(rows.select(F.max("loaded_at")).scalar())
    return rows.withColumn("claim_age_days", F.datediff(as_of, F.col("service_date")))


class PeopleStore:
    """One current row per person, upserted from each new roster load."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.table = VersionedTable(spark, root, schema)

    def merge(self, current_rows: DataFrame) -> None:
        self.table.replace(cut_lineage(upsert(self.table.read(), current_rows, "person_id")))

    def read(self) -> DataFrame:
        return self.table.read()


class GapHistoryStore:
    """Every coverage gap the plan loads have shown, updated load by load.

    Stored are the gaps and, per company and plan type, which load first
    covered each run of days. A new load is compared with those runs, not with
    earlier plans, and only the companies in it are computed again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.tables = ReleasedTables(spark, root)

    def merge(self, load: DataFrame) -> None:
        """Add one load of plans; it must have a higher ``batch_id`` than those before."""
        keys = list(PLAN_KEYS)
        rows = valid_plans(load).select(*keys, "start_date", "end_date", "batch_id")
        touched = cut_lineage(rows.select(*keys).distinct())
        known = self.tables.exists("gaps")
        if known:
            rows = rows.unionByName(self.tables.read("covered").join(touched, keys, "left_semi"))
        covered = cut_lineage(first_cover(rows, keys, "batch_id"))
        new = {"covered": covered, "gaps": gaps_ever(covered, keys, "batch_id")}
        if known:
            new = {name: self.tables.read(name).join(touched, keys, "left_anti").unionByName(df) for name, df in new.items()}
        self.tables.publish({name: self.tables.stage(name, df) for name, df in new.items()})

    def read(self) -> DataFrame:
        return self.tables.read("gaps")
