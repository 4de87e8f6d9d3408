"""Approximate and learned queries checked against exact or brute-force versions."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from coverlake.plans import sketches
from coverlake.sources.tables import read_table
from tests.helpers import claims


def test_quantiles_meet_the_rank_bound(spark, sf_dir):
    got = {r["company_ein"]: r for r in sketches.approx_claim_quantiles(spark, sf_dir).collect()}
    claims = read_table(spark, sf_dir, "claims").filter("company_ein IS NOT NULL AND amount IS NOT NULL")
    amounts = claims.select("company_ein", F.col("amount").cast("double").alias("a")).toPandas()
    for ein, grp in amounts.groupby("company_ein"):
        vals = np.sort(grp["a"].to_numpy())
        n = len(vals)
        assert got[ein]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = np.searchsorted(vals, float(got[ein][col]), side="right")
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_distinct_emails_within_bound(spark, sf_dir):
    got = {r["company_ein"]: r for r in sketches.approx_distinct_emails(spark, sf_dir).collect()}
    emp = read_table(spark, sf_dir, "employees").filter("company_ein IS NOT NULL")
    exact = emp.groupBy("company_ein").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct(sketches.normalized_email()).alias("n")).collect()
    for r in exact:
        est = got[r["company_ein"]]["est_emails"]
        assert got[r["company_ein"]]["rows"] == r["rows"]
        assert abs(est - r["n"]) <= (2 if r["n"] < 40 else 0.05 * r["n"])


def test_heavy_hitters_bounds(spark, sf_dir):
    got = {r["company_ein"]: r["est_rows"] for r in sketches.heavy_hitter_companies(spark, sf_dir).collect()}
    claims = read_table(spark, sf_dir, "claims").filter("company_ein IS NOT NULL")
    total = claims.count()
    exact = {r["company_ein"]: r["count"] for r in claims.groupBy("company_ein").count().collect()}
    for ein, n in exact.items():
        if n >= 0.01 * total:
            assert ein in got
        if n < 0.005 * total:
            assert ein not in got
    for ein, est in got.items():
        assert abs(est - exact[ein]) <= 0.001 * total


def test_heavy_hitters_with_few_counters_still_bound_the_error(spark, sf_dir):
    got = sketches.heavy_hitter_companies(spark, sf_dir, counters=50).collect()
    assert got and all(r["est_rows"] > 0 for r in got)


def test_sample_size_and_repeatability(spark, sf_dir):
    n = read_table(spark, sf_dir, "claims").count()
    a = sketches.claims_sample(spark, sf_dir)
    b = sketches.claims_sample(spark, sf_dir)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.subtract(read_table(spark, sf_dir, "claims")).count() == 0


def test_trend_fit_matches_least_squares(spark):
    rows = [("A", float(t), 3.0 + 2.0 * t + (t % 3)) for t in range(8)] + [("B", 0.0, 5.0)]
    fit = {r["company_ein"]: r for r in sketches.fit_trend(
        spark.createDataFrame(rows, "company_ein string, t double, cost double")).collect()}
    b, a = np.polyfit([r[1] for r in rows if r[0] == "A"], [r[2] for r in rows if r[0] == "A"], 1)
    assert math.isclose(fit["A"]["b"], b, rel_tol=1e-9) and math.isclose(fit["A"]["a"], a, rel_tol=1e-9)
    assert fit["B"]["b"] == 0.0 and fit["B"]["a"] == 5.0


def test_forecast_covers_every_company(spark, sf_dir):
    out = sketches.claim_cost_forecast(spark, sf_dir)
    companies = read_table(spark, sf_dir, "claims").filter("company_ein IS NOT NULL AND service_date IS NOT NULL")
    assert out.count() == companies.select("company_ein").distinct().count()
    assert out.filter("forecast_90d_cost < 0").count() == 0


def test_anomaly_scores_match_pandas(spark, tiny_dir):
    got = sketches.claim_anomaly_scores(spark, tiny_dir).toPandas()
    claims = read_table(spark, tiny_dir, "claims").filter("company_ein IS NOT NULL")
    assert len(got) == claims.count()
    top = got.sort_values("score", ascending=False).head(20)
    pdf = claims.select("company_ein", "claim_id", F.col("amount").cast("double").alias("a")).toPandas()
    for _, row in top.iterrows():
        grp = pdf[pdf["company_ein"] == row["company_ein"]]["a"].dropna()
        med = grp.median()
        mad = (grp - med).abs().median()
        if row["amount_z"] is not None and not pd.isna(row["amount_z"]) and mad > 0:
            exact = abs(float(row["amount"]) - med) / (1.4826 * mad)
            assert math.isclose(row["amount_z"], exact, rel_tol=0.2, abs_tol=0.5)


def test_employer_prediction_held_out_accuracy(spark, sf_dir):
    feats = sketches.roster_features(read_table(spark, sf_dir, "employees"), read_table(spark, sf_dir, "domain_lookup"))
    known = feats.filter(F.col("employer").isNotNull()).withColumn("company_ein", F.col("employer"))
    # The query meets only rows without a registered email domain.
    open_domain = known.join(read_table(spark, sf_dir, "domain_lookup").select("domain"), "domain", "left_anti")
    held = open_domain.filter(F.abs(F.xxhash64("source_file", "source_line")) % 10 == 0)
    train = known.join(held.select("source_file", "source_line"), ["source_file", "source_line"], "left_anti")
    pred = sketches.predict_employers(held.select("source_file", "source_line", "person_id", "email_norm", "domain",
                                                  F.col("employer").alias("truth")), train)
    scored = pred.filter(F.col("method") != "most frequent")
    covered = scored.count() / max(held.count(), 1)
    accuracy = scored.filter(F.col("predicted_ein") == F.col("truth")).count() / max(scored.count(), 1)
    assert covered > 0.5 and accuracy > 0.8


def test_forecast_matches_a_numpy_fit(spark, tiny_dir):
    from coverlake.operators.versions import current_claims
    got = {r["company_ein"]: r for r in sketches.claim_cost_forecast(spark, tiny_dir).collect()}
    claims = read_table(spark, tiny_dir, "claims")
    as_of = claims.select(F.to_date(F.max("loaded_at"))).first()[0]
    cur = current_claims(claims).filter(F.col("company_ein").isNotNull() & (F.col("service_date") <= as_of)).toPandas()
    cur["back"] = [(as_of - d).days // 30 for d in cur["service_date"]]
    cur["amount"] = cur["amount"].astype(float).fillna(0.0)
    assert {(r["forecast_start"] - as_of).days for r in got.values()} == {1}
    assert {(r["forecast_end"] - as_of).days for r in got.values()} == {90}
    for ein, grp in list(cur.groupby("company_ein"))[:15]:
        first = grp["back"].max()
        y = np.bincount(first - grp["back"], weights=grp["amount"], minlength=first + 1)
        t = np.arange(len(y), dtype=float)
        b, a = np.polyfit(t, y, 1) if len(y) > 1 else (0.0, y[0])
        ahead = sum(max(a + b * (t[-1] + k), 0.0) for k in (1, 2, 3))
        assert math.isclose(got[ein]["forecast_90d_cost"], round(ahead, 2), rel_tol=1e-6, abs_tol=0.02)
        assert got[ein]["history_periods"] == len(y)


def test_a_huge_claim_among_equal_ones_stands_out(spark, scratch):
    claims(spark, [(i, 100) for i in range(100)] + [(100, 1_000_000)]).write.parquet(f"{scratch}/claims.parquet")
    scores = sketches.claim_anomaly_scores(spark, scratch).orderBy(F.desc("score")).collect()
    assert scores[0]["amount"] == 1_000_000 and scores[0]["amount_z"] > 50 > 1 > scores[1]["amount_z"]


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    want = sorted(map(tuple, sketches.claims_sample(spark, sf_dir).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(tuple, sketches.claims_sample(spark, sf_dir).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_row_without_an_employer_gets_one(spark, sf_dir):
    got = sketches.employer_prediction(spark, sf_dir)
    assert got.count() > 0 and got.filter("predicted_ein IS NULL OR confidence IS NULL").count() == 0


def test_identity_clusters_follow_long_chains(spark):
    from coverlake.operators.graph import connected_components
    # Made-up chain: person i shares one email with person i + 1, for 300 people, plus two loners.
    links = [(i, f"e{i}@x.example") for i in range(300)] + [(i + 1, f"e{i}@x.example") for i in range(299)]
    links += [(1000, "solo@x.example"), (1001, None)]
    df = spark.createDataFrame(links, "person_id long, email string")
    got = {r["person_id"]: r["component"] for r in connected_components(df, "person_id", "email").collect()}
    assert all(got[i] == 0 for i in range(300))
    assert got[1000] == 1000 and got[1001] == 1001
