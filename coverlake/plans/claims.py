"""Claim queries: daily and rolling totals, spikes, current versions, monthly
costs, the claim fact, load monitoring and claims against coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.dates import month_start, utc_date
from coverlake.operators import intervals as iv
from coverlake.operators import timeseries as ts
from coverlake.operators.first_cover import first_cover
from coverlake.operators.versions import current_claims as _current
from coverlake.sources.tables import read_table

SPIKE_COLUMNS = ["company_ein", "window_start", "window_end", "prev_90d_cost", "current_90d_cost", "pct_change"]


def claim_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows and exact cost per company and service day."""
    return ts.daily_totals(read_table(spark, folder, "claims"))


def claim_rolling_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 90-day cost and the 90 days before, for every company and claim day."""
    rolled = ts.rolling_totals(ts.daily_totals(read_table(spark, folder, "claims")))
    return rolled.select("company_ein", "window_start", "window_end", "current_90d_cost", "prev_90d_cost")


def claim_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose trailing 90-day cost is more than 200% above the 90 days before."""
    return ts.find_spikes(read_table(spark, folder, "claims")).select(*SPIKE_COLUMNS)


def claim_spikes_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes whose earlier window lies wholly inside the company's observed history."""
    return ts.find_spikes(read_table(spark, folder, "claims"), require_full_history=True).select(*SPIKE_COLUMNS)


def current_claims(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per claim; corrections replace, exact repeats collapse."""
    return _current(read_table(spark, folder, "claims"))


def claim_spikes_current(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes computed on current claim versions only."""
    return ts.find_spikes(_current(read_table(spark, folder, "claims"))).select(*SPIKE_COLUMNS)


def monthly_claim_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, exact cost and reversals per company, claim type and service month (current versions)."""
    cur = _current(read_table(spark, folder, "claims"))
    cur = cur.filter(F.col("company_ein").isNotNull() & F.col("service_date").isNotNull())
    return cur.groupBy("company_ein", "claim_type", month_start("service_date").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("amount").cast(ts.MONEY_SUM).alias("total_amount"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("reversal_count"))


def write_monthly_claim_costs(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("service_month").parquet(path)


def claim_fact(current: DataFrame, as_of) -> DataFrame:
    """The claim fact over current claim versions, with ages as of the day ``as_of``."""
    return current.select(
        F.sha2(F.concat(F.lit("claim:"), F.col("claim_id").cast("string")), 256).alias("claim_sk"),
        "claim_id", "company_ein", "service_date", month_start("service_date").alias("service_month"),
        "amount", "claim_type", "batch_id", "loaded_at",
        F.datediff(as_of, F.col("service_date")).alias("claim_age_days"),
        (F.col("amount") < 0).alias("is_reversal"))


def fct_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims with a stable surrogate key, service month, claim age and reversal flag."""
    claims = read_table(spark, folder, "claims")
    return claim_fact(_current(claims), utc_date(claims.select(F.max("loaded_at")).scalar()))


def claim_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Claim IDs delivered more than once and how their versions differ."""
    claims = read_table(spark, folder, "claims")
    # All rows of a claim are brought together once; repeats are then counted where they are.
    rows = claims.repartition("claim_id").groupBy(*claims.columns).agg(F.count(F.lit(1)).alias("copies"))
    out = rows.groupBy("claim_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("amount").alias("amounts"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return out.filter(F.col("row_count") > 1).select(
        "claim_id", "row_count", "distinct_rows", F.col("amounts").cast("bigint").alias("amounts"), "first_loaded", "last_loaded")


def batch_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per claims load: volume, distinct IDs, IDs seen in an earlier load, NULL keys, companies."""
    claims = read_table(spark, folder, "claims")
    # An ID of load b was seen before when its first load is lower than b.
    first_load = claims.groupBy("claim_id").agg(F.min("batch_id").alias("_first"))
    ids = (claims.select("batch_id", "claim_id").distinct().join(first_load, "claim_id")
           .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                    F.count(F.when(F.col("_first") < F.col("batch_id"), 1)).alias("seen_before")))
    per_batch = claims.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("company_ein").isNull(), 1)).alias("null_ein_rows"),
        F.count_distinct("company_ein").alias("companies"))
    out = per_batch.join(ids, "batch_id")
    # One row per load: a window over this small table orders the loads.
    prev = F.lag("row_count").over(Window.orderBy("batch_id"))
    return out.select("batch_id", "row_count", "distinct_ids", "seen_before", "null_ein_rows",
                      F.col("companies").cast("bigint").alias("companies"), prev.alias("prev_row_count"))


def daily_volume_anomaly(spark: SparkSession, folder: str, days: int = 7, factor: float = 10.0) -> DataFrame:
    """Load days whose row count is over ``factor`` times, or under 1/``factor`` of, the mean of the week before."""
    claims = read_table(spark, folder, "claims")
    per_day = claims.groupBy(utc_date("loaded_at").alias("load_day")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    # One row per load day: the window runs over the calendar, not the claims.
    w = Window.orderBy(F.unix_date("load_day")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("rows_loaded").over(w), F.lit(0)) / F.lit(float(days))
    out = per_day.withColumn("baseline", baseline.cast("double"))
    ratio = F.when(F.col("baseline") != 0, F.col("rows_loaded") / F.col("baseline"))
    out = out.withColumn("ratio", ratio.cast("double"))
    anomaly = F.coalesce((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor), F.lit(False))
    return out.select("load_day", "rows_loaded", "baseline", "ratio", anomaly.alias("is_anomaly"))


def claim_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late claims arrive after their service day, per service month."""
    claims = read_table(spark, folder, "claims").filter(F.col("service_date").isNotNull())
    lag = F.datediff(utc_date("loaded_at"), F.col("service_date"))
    return claims.groupBy(month_start("service_date").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count(F.when(lag > 30, 1)).alias("late_30"),
        F.count(F.when(lag > 90, 1)).alias("late_90"),
        F.max(lag).cast("int").alias("max_lag_days"))


def partition_skew_report(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Employer keys (NULL included) holding at least ``min_share`` of all claim rows."""
    claims = read_table(spark, folder, "claims")
    per_key = claims.groupBy("company_ein").agg(F.count(F.lit(1)).alias("row_count"))
    # The total is the sum of the per-key counts, so the claims are scanned once.
    total = per_key.select(F.sum("row_count")).scalar()
    heavy = per_key.withColumn("share", (F.col("row_count") / total).cast("double")).filter(F.col("share") >= min_share)
    # At most 1/min_share rows remain, so one ordered window ranks them.
    return heavy.select("company_ein", "row_count", "share",
                        F.rank().over(Window.orderBy(F.desc("row_count"))).cast("int").alias("rank"))


def _claim_points(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("company_ein").isNotNull() & F.col("claim_type").isNotNull()
                         & F.col("service_date").isNotNull())


def join_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid plans each claim matches on company, type and date, as a histogram."""
    plans = iv.valid_plans(read_table(spark, folder, "plans"))
    claims = _claim_points(read_table(spark, folder, "claims"))
    per_day = (claims.groupBy(F.col("company_ein"), F.col("claim_type").alias("plan_type"), "service_date")
               .agg(F.count(F.lit(1)).alias("claim_rows")))
    active = iv.active_count_at(plans, per_day, iv.PLAN_KEYS, "service_date")
    return active.groupBy(F.col("active").alias("matches")).agg(F.sum("claim_rows").cast("bigint").alias("claim_rows"))


def claims_without_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose service day had no valid plan of the claim's type for the company."""
    plans = iv.valid_plans(read_table(spark, folder, "plans"))
    claims = _claim_points(read_table(spark, folder, "claims"))
    days = claims.select("company_ein", F.col("claim_type").alias("plan_type"), "service_date").distinct()
    active = iv.active_count_at(plans, days, iv.PLAN_KEYS, "service_date").filter(F.col("active") == 0)
    flags = active.select("company_ein", F.col("plan_type").alias("claim_type"), "service_date",
                          F.when(F.col("key_has_interval"), "not covered on date").otherwise("no plan").alias("reason"))
    return claims.join(flags, ["company_ein", "claim_type", "service_date"]).select(
        "claim_id", "company_ein", "claim_type", "service_date", "amount", "loaded_at", "reason")


def claims_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Covered claims attributed to one carrier (latest-starting plan, least name) and totalled per month."""
    plans = iv.valid_plans(read_table(spark, folder, "plans"))
    claims = _claim_points(read_table(spark, folder, "claims"))
    per_day = (claims.groupBy(F.col("company_ein"), F.col("claim_type").alias("plan_type"), "service_date")
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount")))
    attributed = iv.attribute_points(plans, per_day, iv.PLAN_KEYS, "service_date")
    return attributed.groupBy("carrier_name", "plan_type", month_start("service_date").alias("service_month")).agg(
        F.sum("_rows").cast("bigint").alias("claim_count"),
        F.sum("_amount").cast(ts.MONEY_SUM).alias("total_amount"))


def claims_to_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Claims that arrived before the plan covering them was loaded, with the carrier to bill now.

    Plans become disjoint periods, with the time since which each is covered and
    with the carrier. Every service day finds its periods in one sweep, however
    many plans cover it, and the claims then meet their days once.
    """
    plans = iv.valid_plans(read_table(spark, folder, "plans"))
    claims = read_table(spark, folder, "claims")
    days = _claim_points(claims).select("company_ein", F.col("claim_type").alias("plan_type"), "service_date").distinct()
    since = first_cover(plans.withColumn("since", F.unix_micros("loaded_at")), iv.PLAN_KEYS, "since")
    covered = iv.locate_points(since, days, iv.PLAN_KEYS, "service_date", label="since")
    billed = iv.attribute_points(plans, covered, iv.PLAN_KEYS, "service_date").withColumnRenamed("plan_type", "claim_type")
    return _current(claims).join(billed, ["company_ein", "claim_type", "service_date"]).filter(
        F.col("since") > F.unix_micros("loaded_at")).select(
        "claim_id", "company_ein", "claim_type", "service_date", "amount", "loaded_at", F.timestamp_micros("since").alias("covered_at"), "carrier_name")
