"""Jobs with side effects and the fact tables' surrogate keys."""

import os

import pytest
from pyspark.sql import functions as F

from coverlake.plans import claims, coverage, reports
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import SCHEMAS
from tests.oracle import duck


def test_fact_keys_are_unique_and_stable(spark, tiny_dir):
    for build, key in ((coverage.fct_plans, "plan_sk"), (claims.fct_claims, "claim_sk")):
        first = build(spark, tiny_dir)
        assert first.select(key).distinct().count() == first.count()
        again = build(spark, tiny_dir)
        assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_fct_plans_columns(spark, tiny_dir):
    got = sorted(tuple(r) for r in coverage.fct_plans(spark, tiny_dir).drop("plan_sk").collect())
    want = duck(tiny_dir).execute("""
        SELECT company_ein, plan_type, carrier_name, start_date, end_date,
               CAST(end_date - start_date + 1 AS INTEGER), min(loaded_at)
        FROM plans WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
          AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
        GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    assert [g[:6] for g in got] == sorted(w[:6] for w in want)


def test_fct_claims_columns(spark, tiny_dir):
    fact = claims.fct_claims(spark, tiny_dir)
    cur = claims.current_claims(spark, tiny_dir)
    assert fact.count() == cur.count()
    as_of = fact.agg(F.max(F.date_add("service_date", F.col("claim_age_days")))).first()[0]
    assert fact.filter(F.col("service_date").isNotNull() & (F.date_add("service_date", F.col("claim_age_days")) != as_of)).count() == 0
    assert fact.filter((F.col("amount") < 0) != F.col("is_reversal")).count() == 0


def test_run_reports_writes_csv_and_keeps_old_tables_on_bad_input(spark, tiny_dir, scratch):
    calls = []
    counts = reports.run_reports(spark, tiny_dir, scratch, then_etl=lambda: calls.append(1))
    assert calls == [1]
    expected = {r["report"]: r["row_count"] for r in reports.benefits_reports(spark, tiny_dir).collect()}
    assert counts == expected
    header = open(sorted(p for p in os.scandir(os.path.join(scratch, "spikes")) if p.name.endswith(".csv"))[0].path
                  ).readline().strip()
    assert header == "company_ein,window_start,window_end,prev_90d_cost,current_90d_cost,pct_change"
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    for name in ("plans", "claims", "employees", "headcount_targets"):
        df = spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet"))
        if name == "claims":
            df = df.withColumnRenamed("amount", "amount_usd")
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(ValueError):
        reports.load_feeds(spark, bad, os.path.join(scratch, "tables"))
    stored = VersionedTable(spark, os.path.join(scratch, "tables", "claims"), SCHEMAS["claims"])
    assert stored.read().count() == spark.read.parquet(os.path.join(tiny_dir, "claims.parquet")).count()
