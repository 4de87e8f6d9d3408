"""Repeated, corrected and late claims, over made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from coverlake.operators.versions import latest_per_key
from coverlake.plans import claims as queries
from coverlake.plans import sketches
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import SCHEMAS
from coverlake.streaming import claims as sc

D0, T0 = dt.date(2023, 1, 1), dt.datetime(2023, 1, 1)


def claim(number, amount, load, company="E1", day=0):
    return (number, company, D0 + dt.timedelta(days=day), None if amount is None else Decimal(amount), "Medical", load, T0 + dt.timedelta(days=load))


def test_repeated_claims_are_counted_after_one_shuffle(spark, scratch):
    rows = [claim(1, 5, 1), claim(1, 5, 1), claim(1, None, 2), claim(1, None, 2, None), claim(1, 7, 3), claim(2, 5, 1), claim(3, None, 4), claim(3, None, 4)]
    spark.createDataFrame(rows, SCHEMAS["claims"]).write.parquet(f"{scratch}/claims.parquet")
    found = queries.claim_id_duplicates(spark, scratch)
    day = [T0 + dt.timedelta(days=n) for n in range(5)]
    assert sorted(map(tuple, found.collect())) == [(1, 5, 4, 2, day[1], day[3]), (3, 2, 1, 0, day[4], day[4])]
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_few_emails_are_counted_exactly(spark, scratch):
    rows = [(n, None, None, f" Person{n}@Example.com", f"E{n % 200}", None, None, 1, "f", n, T0) for n in range(20_000)]
    spark.createDataFrame(rows, SCHEMAS["employees"]).write.parquet(f"{scratch}/employees.parquet")
    assert {(r["rows"], r["est_emails"]) for r in sketches.approx_distinct_emails(spark, scratch).collect()} == {(100, 100)}


def test_a_stop_before_the_upsert_loses_and_repeats_no_delivery(spark, scratch, monkeypatch):
    def arrive(rows):
        spark.createDataFrame(rows, SCHEMAS["claims"]).coalesce(1).write.mode("append").parquet(f"{scratch}/claims.parquet")

    arrive([claim(1, 5, 1), claim(1, 5, 1), claim(2, 5, 1)])
    sc.streaming_current_claims(spark, scratch, f"{scratch}/state")
    arrive([claim(1, 5, 1), claim(1, 6, 2), claim(3, 1, 2)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedTable, "upsert", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        sc.streaming_current_claims(spark, scratch, f"{scratch}/state")
    current = sc.streaming_current_claims(spark, scratch, f"{scratch}/state")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, queries.current_claims(spark, scratch).collect()))
    assert VersionedTable(spark, f"{scratch}/state/current-deliveries", SCHEMAS["claims"]).read().count() == 4


def test_the_order_of_versions_travels_once(spark):
    rows = spark.createDataFrame([(1, 2, "a", 5), (1, 2, "b", 4), (1, 1, "c", 9), (2, None, "d", None)], "id int, load int, name string, n int")
    latest = latest_per_key(rows, "id", ["load", "name"])
    assert sorted(map(tuple, latest.collect())) == [(1, 2, "b", 4), (2, None, "d", None)]
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("max(struct(_o0, load#") == 1
    assert ", load, load#" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_claims_covered_later_match_checking_every_plan(spark, scratch):
    rng = random.Random(4)
    claims = [claim(n, n, rng.randrange(9), rng.choice(["E1", "E2"]), rng.randrange(60)) for n in range(40)]
    plans = [(rng.choice(["E1", "E2"]), "Medical", rng.choice("AB"), D0 + dt.timedelta(days=(s := rng.randrange(60))), D0 + dt.timedelta(days=s + rng.randrange(20)),
              load, T0 + dt.timedelta(days=load)) for load in range(12)]
    plans.append(("E2", "Medical", "C", D0 + dt.timedelta(days=50), dt.date(9999, 12, 30), 12, T0 + dt.timedelta(days=12)))
    spark.createDataFrame(claims, SCHEMAS["claims"]).write.parquet(f"{scratch}/claims.parquet")
    spark.createDataFrame(plans, SCHEMAS["plans"]).write.parquet(f"{scratch}/plans.parquet")
    expected = {}
    for number, company, day, _, _, _, loaded in claims:
        covering = [p[6] for p in plans if p[0] == company and p[3] <= day <= p[4]]
        if covering and min(covering) > loaded:
            expected[number] = min(covering)
    assert expected and {r["claim_id"]: r["covered_at"] for r in queries.claims_to_reprocess(spark, scratch).collect()} == expected
