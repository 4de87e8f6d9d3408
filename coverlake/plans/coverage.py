"""Coverage queries over the plans feed: gaps, stitched periods, segments,
overlaps, invalid rows, per-company summaries, carrier shares and switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import utc_date
from coverlake.operators import intervals as iv
from coverlake.sources.tables import read_table


def interval_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage gaps longer than 7 days per company and plan type."""
    gaps = iv.find_gaps(read_table(spark, folder, "plans"))
    return gaps.select("company_ein", "plan_type", "gap_start", "gap_end",
                       F.col("gap_length_days").cast("int").alias("gap_length_days"),
                       "previous_carrier", "next_carrier")


def plan_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The gap report: interval gaps without the plan type column."""
    return interval_gaps(spark, folder).drop("plan_type")


def plan_stitch(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous coverage periods per company, plan type and carrier."""
    return iv.stitch(read_table(spark, folder, "plans"))


def plan_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Elementary segments of each company timeline with the carriers covering them."""
    return iv.segments(read_table(spark, folder, "plans"))


def plan_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days with two or more carriers of one plan type at once."""
    return iv.overlaps(read_table(spark, folder, "plans")).withColumn("days", F.col("days").cast("int"))


def invalid_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows that cannot count as coverage, with the first reason that applies."""
    plans = read_table(spark, folder, "plans")
    return plans.withColumn("reason", iv.invalid_plan_reason()).filter(F.col("reason").isNotNull())


def plan_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Span, covered and uncovered days, gap count and carrier count per company and plan type."""
    return iv.coverage_summary(read_table(spark, folder, "plans"))


def carrier_coverage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's share of covered company-days per plan type and year."""
    return iv.coverage_share(read_table(spark, folder, "plans"))


def carrier_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of carrier between consecutive stitched periods of one company and plan type."""
    stitched = iv.stitch(read_table(spark, folder, "plans"))
    return iv.label_switches(stitched).withColumn("gap_days", F.col("gap_days").cast("int"))


PERIOD = ["company_ein", "plan_type", "carrier_name", "start_date", "end_date"]


def plan_fact(periods: DataFrame) -> DataFrame:
    """The plan fact over distinct valid periods with their ``first_loaded_at``."""
    sk = F.sha2(F.concat_ws("\u001f", *[F.col(c).cast("string") for c in PERIOD]), 256)
    return periods.select(sk.alias("plan_sk"), *PERIOD, (F.datediff("end_date", "start_date") + 1).alias("duration_days"), "first_loaded_at")


def fct_plans(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct valid coverage period, with a stable surrogate key and duration."""
    valid = iv.valid_plans(read_table(spark, folder, "plans"))
    return plan_fact(valid.groupBy(*PERIOD).agg(F.min("loaded_at").alias("first_loaded_at")))


def write_fct_plans(df: DataFrame, path: str) -> None:
    """Store the plan fact partitioned by the year of its start date."""
    df.withColumn("start_year", F.year("start_date")).write.mode("overwrite").partitionBy("start_year").parquet(path)


def coverage_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Company and plan type pairs whose coverage ended before the latest plan load, with no later period."""
    plans = read_table(spark, folder, "plans")
    as_of = utc_date(plans.select(F.max("loaded_at")).scalar())
    last = iv.valid_plans(plans).groupBy(*iv.PLAN_KEYS).agg(F.max(F.struct("end_date", "carrier_name")).alias("last"))
    return last.filter(F.col("last.end_date") < as_of).select(
        *iv.PLAN_KEYS, F.col("last.end_date").alias("last_covered_day"), F.col("last.carrier_name").alias("last_carrier"),
        F.datediff(as_of, F.col("last.end_date")).alias("uncovered_days"))
