"""Spike thresholds and roster severity bands on hand-made inputs."""

from decimal import Decimal

import pytest

from coverlake.operators import timeseries as ts
from coverlake.operators.reconcile import reconcile_counts
from tests.helpers import claims

SPIKE_CASES = [
    ("earlier window empty", [(0, 100), (89, 1000)], []),
    ("exactly 2.0", [(0, 100), (90, 300)], []),
    ("just over", [(0, 100), (90, 301)], [(90, 2.01)]),
    ("far end of the earlier window", [(0, 100), (179, 400)], [(179, 3.0)]),
    ("left both windows", [(0, 100), (180, 400)], []),
    ("earlier total zero", [(0, 100), (0, -100), (90, 500)], []),
    ("NULL amounts add nothing", [(0, 100), (0, None), (90, 301)], [(90, 2.01)]),
]


@pytest.mark.parametrize("name,rows,expected", SPIKE_CASES, ids=[c[0] for c in SPIKE_CASES])
def test_spikes(spark, name, rows, expected):
    got = ts.find_spikes(claims(spark, rows)).collect()
    assert [((r["window_end"] - r["window_start"]).days, r["window_end"].toordinal() - 738521,
             round(r["pct_change"], 6)) for r in got] == [(89, d, p) for d, p in expected]


def test_full_history_drops_warm_up(spark):
    rows = [(0, 100), (90, 301), (200, 10), (300, 1000)]
    assert [r["window_end"].toordinal() - 738521 for r in ts.find_spikes(claims(spark, rows)).collect()] == [90, 300]
    full = ts.find_spikes(claims(spark, rows), require_full_history=True).collect()
    assert [r["window_end"].toordinal() - 738521 for r in full] == [300]


ROSTER = [(200, 161, 19.5, "Low"), (200, 160, 20.0, "Medium"), (200, 102, 49.0, "Medium"),
          (200, 101, 49.5, "Critical"), (200, 100, 50.0, "High"), (200, None, 100.0, "High"),
          (200, 401, 100.5, "Critical"), (0, 5, None, "Critical"), (3, 2, 33.33, "Medium")]


@pytest.mark.parametrize("bands,changed", [("original", {}), ("contiguous", {101: "Medium"})])
def test_roster_bands(spark, bands, changed):
    expected = spark.createDataFrame([(f"E{i}", e) for i, (e, _, _, _) in enumerate(ROSTER)],
                                     "company_ein string, expected bigint")
    observed = spark.createDataFrame([(f"E{i}", o) for i, (_, o, _, _) in enumerate(ROSTER) if o is not None],
                                     "company_ein string, observed bigint")
    got = {r["company_name"]: r for r in reconcile_counts(observed, expected, bands=bands).collect()}
    for i, (e, o, pct, sev) in enumerate(ROSTER):
        r = got[f"E{i}"]
        assert r["observed"] == (o or 0)
        assert r["pct_diff"] == pct
        assert r["severity"] == changed.get(o, sev)


def test_money_sums_are_exact(spark):
    rows = [(0, "0.10")] * 3 + [(95, "0.95")]
    daily = ts.daily_totals(claims(spark, [(o, Decimal(a)) for o, a in rows])).collect()
    assert sorted(r["daily_cost"] for r in daily) == [Decimal("0.30"), Decimal("0.95")]


def test_member_months_on_hand_made_feeds(spark, scratch):
    # Made-up feeds for the test: one company with Medical and Dental plans and a handful of people and claims.
    import datetime as dt
    import os

    from coverlake.plans import roster
    from coverlake.sources.tables import SCHEMAS

    a, b = "10-0000001", "10-0000002"
    at = dt.datetime(2023, 6, 1)
    d = dt.date
    plans = [(a, "Medical", "C1", d(2023, 1, 15), d(2023, 3, 10), 1, at),
             (a, "Dental", "C2", d(2023, 2, 1), d(2023, 2, 28), 1, at),
             (a, "Vision", "C3", d(2023, 5, 1), d(2023, 4, 1), 1, at),
             (a, "Vision", "C3", d(2023, 5, 1), None, 1, at)]
    people = [(1, "P One", None, "p1@b.example", a, "2022-12-01", None, 1, "r1.csv", 2, at),
              (2, "P Two", None, "p2@a.example", None, "2023-02-20", None, 1, "r1.csv", 3, at),
              (3, "P Three", None, "p3@b.example", a, "not a date", None, 1, "r1.csv", 4, at),
              (4, "P Four", None, "p4@b.example", a, "2023-01-05", None, 1, "r1.csv", 5, at),
              (4, "P Four", None, "p4@b.example", a, "2023-03-31", None, 2, "r2.csv", 2, at),
              (5, "P Five", None, "p5@b.example", b, "2023-01-01", None, 2, "r2.csv", 3, at)]
    t1, t2 = dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2)
    claims = [(1, a, d(2023, 1, 20), Decimal("100.00"), "Medical", 1, t1),
              (1, a, d(2023, 1, 20), Decimal("100.00"), "Medical", 1, t1),
              (2, a, d(2023, 2, 10), Decimal("50.00"), "Medical", 1, t1),
              (2, a, d(2023, 2, 10), Decimal("80.00"), "Medical", 2, t2),
              (3, a, d(2023, 4, 2), Decimal("999.00"), "Medical", 1, t1),
              (4, a, d(2023, 2, 5), Decimal("-20.00"), "Dental", 1, t1),
              (5, a, d(2023, 3, 5), Decimal("30.00"), "medical", 1, t1),
              (6, None, d(2023, 2, 5), Decimal("10.00"), "Medical", 1, t1)]
    for name, rows in (("plans", plans), ("employees", people), ("claims", claims),
                       ("domain_lookup", [("a.example", a)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    monthly = {(r["plan_type"], r["month"]): (r["members"], r["claim_count"], r["total_amount"], r["cost_per_member"])
               for r in roster.covered_member_months(spark, scratch).collect()}
    assert monthly == {
        ("Medical", d(2023, 1, 1)): (1, 1, Decimal("100.00"), 100.0),
        ("Medical", d(2023, 2, 1)): (2, 1, Decimal("80.00"), 40.0),
        ("Medical", d(2023, 3, 1)): (3, 0, Decimal("0.00"), 0.0),
        ("Dental", d(2023, 2, 1)): (2, 1, Decimal("-20.00"), -10.0)}
    totals = {r["plan_type"]: (r["covered_months"], r["member_months"], r["claim_count"], r["total_amount"],
                               r["cost_per_member_month"])
              for r in roster.claims_per_covered_member(spark, scratch).collect()}
    assert totals == {"Medical": (3, 6, 2, Decimal("180.00"), 30.0), "Dental": (1, 2, 1, Decimal("-20.00"), -10.0)}
