"""Feed checks: missing values, exact repeats, unknown employer IDs, freshness,
and the per-employer overview that joins roster, coverage and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators import intervals as iv
from coverlake.operators.quality import duplicate_profile, null_profile
from coverlake.operators.timeseries import MONEY_SUM
from coverlake.operators.versions import current_claims
from coverlake.sources.tables import read_table

MAIN_FEEDS = ("plans", "claims", "employees")
# Hours after which a feed counts as overdue: two load intervals (daily, weekly, monthly feeds).
STALE_AFTER_HOURS = {"claims": 48.0, "plans": 336.0, "employees": 1488.0}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and blank strings for every column of the three main feeds."""
    return _union([null_profile(read_table(spark, folder, t), t) for t in MAIN_FEEDS])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each main feed."""
    return _union([duplicate_profile(read_table(spark, folder, t), t) for t in MAIN_FEEDS])


def orphan_eins(spark: SparkSession, folder: str) -> DataFrame:
    """Employer IDs used in a feed that neither the domain lookup nor the targets know."""
    known = (read_table(spark, folder, "domain_lookup").select("company_ein")
             .unionByName(read_table(spark, folder, "headcount_targets").select("company_ein")).distinct())
    frames = []
    for t in MAIN_FEEDS:
        counts = (read_table(spark, folder, t).filter(F.col("company_ein").isNotNull())
                  .groupBy("company_ein").agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(counts.join(known, "company_ein", "left_anti").select(
            F.lit(t).alias("table_name"), "company_ein", "row_count"))
    return _union(frames)


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Last load per feed, hours behind the newest load of any feed, and whether it is overdue."""
    last = _union([read_table(spark, folder, t).agg(F.max("loaded_at").alias("last_loaded_at"))
                   .select(F.lit(t).alias("source"), "last_loaded_at") for t in MAIN_FEEDS])
    as_of = last.select(F.max("last_loaded_at")).scalar()
    lag = (F.unix_micros(as_of) - F.unix_micros(F.col("last_loaded_at"))) / F.lit(3_600_000_000.0)
    limit = F.create_map(*[x for k, v in STALE_AFTER_HOURS.items() for x in (F.lit(k), F.lit(v))])
    return last.select("source", "last_loaded_at", lag.cast("double").alias("lag_hours")).withColumn(
        "is_stale", F.col("lag_hours") > limit[F.col("source")])


def company_benefits_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per employer: people, covered plan types, current claims and their cost, and coverage gaps.

    The four per-employer aggregates are stacked and combined with one more
    aggregation instead of three outer joins: one shuffle on the employer key.
    """
    emp = read_table(spark, folder, "employees").filter(F.col("company_ein").isNotNull())
    plans = read_table(spark, folder, "plans")
    claims = current_claims(read_table(spark, folder, "claims")).filter(F.col("company_ein").isNotNull())
    people = emp.select("company_ein", "person_id").distinct().groupBy("company_ein").agg(
        F.count(F.lit(1)).alias("people"))
    types = iv.valid_plans(plans).select("company_ein", "plan_type").distinct().groupBy("company_ein").agg(
        F.count(F.lit(1)).alias("plan_types"))
    cost = claims.groupBy("company_ein").agg(F.count(F.lit(1)).alias("claim_count"),
                                             F.sum("amount").alias("claim_cost"))
    gaps = iv.find_gaps(plans).groupBy("company_ein").agg(F.count(F.lit(1)).alias("gap_count"))
    keys = (plans.select("company_ein").unionByName(read_table(spark, folder, "claims").select("company_ein"))
            .unionByName(emp.select("company_ein")).filter(F.col("company_ein").isNotNull()).distinct()
            .select("company_ein"))
    measures = ["people", "plan_types", "claim_count", "claim_cost", "gap_count"]

    def widen(df):
        return df.select("company_ein", *[F.col(m) if m in df.columns else F.lit(None).alias(m) for m in measures])

    stacked = _union([widen(keys), widen(people), widen(types), widen(cost), widen(gaps)])
    out = stacked.groupBy("company_ein").agg(*[F.max(m).alias(m) for m in measures])
    return out.select(
        "company_ein",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ["people", "plan_types", "claim_count"]],
        F.col("claim_cost").cast(MONEY_SUM).alias("claim_cost"),
        F.coalesce(F.col("gap_count"), F.lit(0)).cast("bigint").alias("gap_count"))
