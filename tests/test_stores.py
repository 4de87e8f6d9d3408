"""Stored tables merged load by load equal the tables computed over everything at once."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from coverlake.operators.versions import current_claims
from coverlake.plans import claims as claim_queries
from coverlake.plans import coverage, roster
from coverlake.plans.stores import ClaimStore, merge_claim_fact, read_claim_fact
from coverlake.plans.warehouse import BuildRejected, Warehouse
from coverlake.sources.tables import SCHEMAS, read_table


def test_claim_store_merges_loads(spark, tiny_dir, scratch):
    claims = read_table(spark, tiny_dir, "claims")
    cuts = claims.approxQuantile("batch_id", [0.3, 0.6], 0.0)
    store = ClaimStore(spark, os.path.join(scratch, "claims"))
    fact_path = os.path.join(scratch, "fact")
    bounds = [float("-inf"), *cuts, float("inf")]
    for lo, hi in zip(bounds, bounds[1:]):
        load = claims.filter((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
        changed = store.merge(load)
        merge_claim_fact(spark, fact_path, changed)
    store.merge(claims.filter(F.col("batch_id") <= cuts[0]))
    want = sorted(map(tuple, current_claims(claims).collect()))
    assert sorted(map(tuple, store.current.read().collect())) == want
    fact = read_claim_fact(spark, fact_path)
    assert fact.count() == len(want)
    assert fact.select("claim_id").distinct().count() == len(want)
    assert "ingested_at" in fact.columns and "source_batch_id" in fact.columns


def test_a_corrected_claim_leaves_its_old_month(spark, scratch):
    """Made-up loads: claim 1 moves from January, where it was alone, to March, and back."""
    store, path = ClaimStore(spark, os.path.join(scratch, "claims")), os.path.join(scratch, "fact")
    ages = []
    for batch, month in enumerate([1, 3, 1], start=1):
        rows = [(1, "E1", dt.date(2023, month, 5), None, "Medical", batch, dt.datetime(2023, 6, batch, 12))]
        if batch == 1:
            rows.append((2, "E1", dt.date(2023, 2, 1), None, "Medical", 1, dt.datetime(2023, 6, 1, 12)))
        merge_claim_fact(spark, path, store.merge(spark.createDataFrame(rows, SCHEMAS["claims"])))
        fact = {r["claim_id"]: r for r in read_claim_fact(spark, path).collect()}
        assert read_claim_fact(spark, path).count() == 2 and fact[1]["service_date"].month == month
        ages.append(fact[2]["claim_age_days"])
    assert ages == [120, 121, 122]


FACTS = {"fct_claims": claim_queries.fct_claims, "fct_plans": coverage.fct_plans, "fct_employees": roster.fct_employees,
         "employer_dimension": roster.employer_dimension}


def test_a_warehouse_built_in_two_runs_equals_one_over_everything(spark, tiny_dir, scratch, monkeypatch):
    early = f"{scratch}/early"
    for name in ("plans", "claims", "employees", "domain_lookup", "headcount_targets", "enrich_responses"):
        rows = read_table(spark, tiny_dir, name)
        if "batch_id" in rows.columns:
            rows = rows.filter(F.col("batch_id") <= rows.approxQuantile("batch_id", [0.5], 0.0)[0])
        rows.write.parquet(f"{early}/{name}.parquet")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    warehouse.build(early)
    half = {name: warehouse.tables.read(name).count() for name in FACTS}

    with monkeypatch.context() as patch, pytest.raises(BuildRejected):
        patch.setattr("coverlake.plans.warehouse.claim_fact", lambda current, as_of: claim_queries.claim_fact(current.union(current), as_of))
        warehouse.build(tiny_dir)
    assert {name: warehouse.tables.read(name).count() for name in FACTS} == half

    summary = sorted(map(tuple, warehouse.build(tiny_dir).collect()))
    assert summary == sorted(map(tuple, Warehouse(spark, f"{scratch}/fresh").build(tiny_dir).collect()))
    assert summary == sorted(map(tuple, warehouse.build(tiny_dir).collect()))  # nothing new
    for name, fact in FACTS.items():
        whole = fact(spark, tiny_dir)
        assert sorted(map(str, warehouse.tables.read(name).select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
