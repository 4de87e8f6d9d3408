"""Approximate summaries, sampling, and simple learned estimates over the feeds.

* Quantiles and distinct counts use Spark's mergeable sketches
  (``percentile_approx``, HyperLogLog), which combine partially on each
  map task, so a hot employer never gathers its rows in one place.
* Heavy hitters use a Misra-Gries summary per partition, merged by summing:
  bounded memory per task and one pass over the data.
* The forecast, anomaly scores and employer prediction are closed-form
  statistics (least squares, medians, majority votes) computed with
  aggregates and joins.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import strip_ws, utc_date
from coverlake.functions.text import email_domain, empty_to_null
from coverlake.operators.versions import current_claims
from coverlake.session import cut_lineage
from coverlake.sources.tables import read_table


def approx_claim_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per employer (rank error about 1/accuracy)."""
    claims = read_table(spark, folder, "claims").filter(F.col("company_ein").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = claims.groupBy("company_ein").agg(F.count("amount").alias("n"), q.alias("_q"))
    return out.select("company_ein", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def normalized_email():
    return empty_to_null(F.lower(strip_ws("email")))


def approx_distinct_emails(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct normalised emails per stated employer.

    The sketch of an employer with few emails lists them, and takes its full
    size of about ``1 / rsd**2`` bytes only where an employer has thousands.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    emp = read_table(spark, folder, "employees").filter(F.col("company_ein").isNotNull())
    return emp.groupBy("company_ein").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(normalized_email(), size)).cast("bigint").alias("est_emails"))


def misra_gries(counters: int):
    """Per-partition heavy-hitter summary: at most ``counters`` keys, each count under by at most n/(counters+1).

    Each partition also emits one row with a NULL key holding the number of
    rows it read, so the total comes from the same pass.
    """
    def summarise(batches):
        totals = None
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counts = pdf["key"].value_counts()
            totals = counts if totals is None else totals.add(counts, fill_value=0)
            if len(totals) > 4 * counters:
                totals = _reduce(totals, counters)
        if totals is not None and not totals.empty:
            totals = _reduce(totals, counters)
            yield pd.DataFrame({"key": totals.index.astype(str), "count": totals.values.astype("int64")})
        yield pd.DataFrame({"key": pd.Series([None], dtype=object), "count": pd.Series([seen], dtype="int64")})
    return summarise


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def heavy_hitter_companies(spark: SparkSession, folder: str, min_share: float = 0.01,
                           counters: int = 2000) -> DataFrame:
    """Employers with at least ``min_share`` of claim rows, found in one pass with bounded memory.

    Summed per-partition summaries undercount any key by at most
    N/(counters+1) rows; keys are reported from three quarters of
    ``min_share``, so every key with the full share is kept and none under
    half of it is.
    """
    keys = read_table(spark, folder, "claims").select(F.col("company_ein").alias("key")).filter(F.col("key").isNotNull())
    summaries = keys.mapInPandas(misra_gries(counters), "key string, count long")
    merged = cut_lineage(summaries.groupBy("key").agg(F.sum("count").alias("est_rows")))  # read twice below
    total = merged.filter(F.col("key").isNull()).select(F.sum("est_rows")).scalar()
    heavy = merged.filter(F.col("key").isNotNull() & (F.col("est_rows") >= total * (0.75 * min_share)))
    return heavy.select(F.col("key").alias("company_ein"), F.col("est_rows").cast("bigint").alias("est_rows"))


def claims_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each claim row kept independently with probability ``fraction``; the same seed gives the same rows.

    The draw is a hash of the seed and the row's place in its file, so it does
    not depend on how the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return read_table(spark, folder, "claims").filter(F.pmod(place, F.lit(1 << 52)) < int(fraction * (1 << 52)))


def fit_trend(series: DataFrame, key: str = "company_ein", t: str = "t", y: str = "cost") -> DataFrame:
    """Least-squares line ``y = a + b t`` per key from aggregate sums (no per-key collection)."""
    s = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(F.col(t) * F.col(t)).alias("stt"), F.sum(F.col(t) * F.col(y)).alias("sty"),
        F.max(t).alias("t_last"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    b = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fitted = s.withColumn("b", b)
    return fitted.withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))


def claim_cost_forecast(spark: SparkSession, folder: str, period_days: int = 30, ahead: int = 3) -> DataFrame:
    """Each employer's expected claim cost for the 90 days after the latest load.

    Costs of current claim versions are summed in periods of ``period_days``
    counted back from the day of the latest load, the same for all employers.
    A least-squares trend over an employer's periods, from its first claim on
    and with 0 where it has none, gives the next ``ahead`` periods, each at
    least 0. Claims dated after the latest load are left out.
    """
    claims = read_table(spark, folder, "claims")
    as_of = utc_date(claims.select(F.max("loaded_at")).scalar())
    current = current_claims(claims).filter(F.col("company_ein").isNotNull()).withColumn("as_of", as_of)
    back = F.floor(F.datediff("as_of", "service_date") / period_days).cast("int")
    series = current.filter(F.col("service_date") <= F.col("as_of")).groupBy("company_ein", back.alias("back"), "as_of").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("cost"))
    span = series.groupBy("company_ein", "as_of").agg(
        F.max("back").alias("first"), F.sum(F.when(F.col("back") < ahead, F.col("cost")).otherwise(0.0)).alias("recent"))
    full = span.select("company_ein", "first", F.explode(F.sequence(F.lit(0), "first")).alias("back")).join(
        series, ["company_ein", "back"], "left").select(
        "company_ein", F.coalesce("cost", F.lit(0.0)).alias("cost"), (F.col("first") - F.col("back")).cast("double").alias("t"))
    expected = sum(F.greatest(F.col("a") + F.col("b") * (F.col("t_last") + k), F.lit(0.0)) for k in range(1, ahead + 1))
    return fit_trend(full).join(span, "company_ein").select(
        "company_ein", F.col("n").alias("history_periods"),
        F.date_add("as_of", 1).alias("forecast_start"), F.date_add("as_of", period_days * ahead).alias("forecast_end"),
        F.round("recent", 2).alias("last_90d_cost"), F.round(expected, 2).alias("forecast_90d_cost"),
        F.round("b", 4).alias("trend_per_period"))


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-scores of each claim's amount and arrival delay against its employer's history.

    Centre and spread are the employer's approximate median and median
    absolute deviation (scaled to a normal's standard deviation). Where over
    half of the values are equal, that deviation is 0 and the mean absolute
    deviation takes its place. The score is the larger of the two absolute
    z-scores.
    """
    claims = read_table(spark, folder, "claims").filter(F.col("company_ein").isNotNull())
    lag = F.datediff(utc_date("loaded_at"), F.col("service_date")).cast("double")
    rows = claims.select("claim_id", "company_ein", "service_date", "amount", "batch_id", "loaded_at",
                         F.col("amount").cast("double").alias("_amt"), lag.alias("lag_days"))
    med = rows.groupBy("company_ein").agg(F.percentile_approx("_amt", 0.5).alias("_m_amt"),
                                          F.percentile_approx("lag_days", 0.5).alias("_m_lag"))
    dev = rows.join(med, "company_ein").withColumn("_d_amt", F.abs(F.col("_amt") - F.col("_m_amt"))) \
        .withColumn("_d_lag", F.abs(F.col("lag_days") - F.col("_m_lag")))

    def spread(d):
        median = F.percentile_approx(d, 0.5)
        return F.when(median > 0, median * 1.4826).otherwise(F.avg(d) * 1.2533)

    mad = dev.groupBy("company_ein").agg(spread("_d_amt").alias("_s_amt"), spread("_d_lag").alias("_s_lag"))
    scored = dev.join(mad, "company_ein")

    def z(d, s):
        return F.when(F.col(s) > 0, F.col(d) / F.col(s))

    out = scored.select("claim_id", "company_ein", "service_date", "amount", "batch_id", "lag_days",
                        z("_d_amt", "_s_amt").alias("amount_z"), z("_d_lag", "_s_lag").alias("lag_z"))
    return out.withColumn("score", F.greatest(F.coalesce("amount_z", F.lit(0.0)), F.coalesce("lag_z", F.lit(0.0))))


def employer_votes(known: DataFrame, feature: str) -> DataFrame:
    """The most frequent employer per feature value among rows with a known employer, with its share."""
    counts = known.filter(F.col(feature).isNotNull()).groupBy(feature, "company_ein").agg(
        F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(feature).agg(
        F.max(F.struct("_n", F.col("company_ein"))).alias("_b"), F.sum("_n").alias("_all"))
    return best.select(feature, F.col("_b.company_ein").alias(f"ein_by_{feature}"),
                       (F.col("_b._n") / F.col("_all")).alias(f"conf_by_{feature}"))


def predict_employers(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Predict employers from the same person, the same email, then the email domain, by majority vote.

    Rows that share none of these with a known row get the most frequent employer, with its share as confidence.
    """
    features = ["person_id", "email_norm", "domain"]
    out = rows
    for f in features:
        out = out.join(employer_votes(known, f), f, "left")
    per_employer = known.groupBy("company_ein").agg(F.count(F.lit(1)).alias("n"))
    usual = per_employer.agg(F.max(F.struct("n", "company_ein")).alias("top"), F.sum("n").alias("all")).select(
        F.struct(F.col("top.company_ein").alias("ein"), (F.col("top.n") / F.col("all")).alias("share"))).scalar()
    pred = F.coalesce(*[F.col(f"ein_by_{f}") for f in features], usual.getField("ein"))
    method = F.coalesce(*[F.when(F.col(f"ein_by_{f}").isNotNull(), F.lit(f)) for f in features], F.lit("most frequent"))
    conf = F.coalesce(*[F.col(f"conf_by_{f}") for f in features], usual.getField("share"))
    return out.withColumn("predicted_ein", pred).withColumn("method", method).withColumn("confidence", conf)


def roster_features(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    e = emp.withColumn("company_ein", empty_to_null("company_ein")).withColumn("email_norm", normalized_email())
    e = e.withColumn("domain", email_domain("email_norm"))
    known_domains = lookup.select(F.col("domain").alias("_raw_dom"), F.col("company_ein").alias("_dom_ein"))
    e = e.withColumn("_raw_dom", email_domain("email")).join(known_domains, "_raw_dom", "left")
    return e.withColumn("employer", F.coalesce("company_ein", "_dom_ein")).drop("_raw_dom", "_dom_ein")


def employer_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Employer guesses for roster rows with neither an EIN nor a registered email domain."""
    feats = roster_features(read_table(spark, folder, "employees"), read_table(spark, folder, "domain_lookup"))
    known = feats.filter(F.col("employer").isNotNull()).withColumn("company_ein", F.col("employer"))
    unknown = feats.filter(F.col("employer").isNull())
    pred = predict_employers(unknown.select("source_file", "source_line", "batch_id", "person_id", "email_norm",
                                            "domain"), known)
    return pred.select("source_file", "source_line", "batch_id", "person_id", "predicted_ein", "method",
                       F.col("confidence").cast("double").alias("confidence"))

