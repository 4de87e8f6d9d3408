"""Streaming jobs: restarts from the checkpoint change nothing; alerts match a brute-force replay."""

import datetime as dt
import os
from decimal import Decimal

from coverlake.operators import timeseries as ts
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import SCHEMAS
from coverlake.streaming import claims as sc
from coverlake.streaming import feed_stream

D0 = dt.date(2023, 1, 1)


def claim_rows(rows):
    """(claim_id, day offset, amount, batch_id); made-up claims of one company."""
    return [(cid, "E1", D0 + dt.timedelta(days=o), Decimal(str(a)), "Medical", b,
             dt.datetime(2023, 1, 1) + dt.timedelta(days=b)) for cid, o, a, b in rows]


def test_daily_totals_survive_a_restart(spark, scratch):
    folder = os.path.join(scratch, "in")
    rows = claim_rows([(1, 0, 10, 1), (2, 0, 5, 2), (3, 3, 7, 3)])
    spark.createDataFrame(rows, SCHEMAS["claims"]).write.parquet(os.path.join(folder, "claims.parquet"))
    state = os.path.join(scratch, "state")
    first = sorted(map(tuple, sc.streaming_claim_daily_totals(spark, folder, state).collect()))
    again = sorted(map(tuple, sc.streaming_claim_daily_totals(spark, folder, state).collect()))
    assert first == again == [("E1", D0, 2, Decimal("15.00")), ("E1", D0 + dt.timedelta(days=3), 1, Decimal("7.00"))]


def test_spike_alerts_match_replaying_each_load(spark, scratch):
    loads = [(1, 0, 100, 1), (2, 90, 250, 2), (3, 91, 200, 3), (4, 5, 100, 4), (5, 92, 10, 5), (6, 200, 5000, 6)]
    folder = os.path.join(scratch, "in")
    spark.createDataFrame(claim_rows(loads), SCHEMAS["claims"]).write.parquet(os.path.join(folder, "claims.parquet"))
    got = {(r["window_end"], r["first_batch_id"]) for r in sc.streaming_spike_alerts(spark, folder,
                                                                                      os.path.join(scratch, "s")).collect()}
    expected = {}
    received = []
    for row in claim_rows(loads):
        received.append(row)
        spikes = ts.find_spikes(spark.createDataFrame(received, SCHEMAS["claims"])).collect()
        for s in spikes:
            expected.setdefault(s["window_end"], row[5])
    assert got == set(expected.items())


def test_current_claims_upsert_is_idempotent_per_epoch(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), sc.CURRENT_SCHEMA)
    first = spark.createDataFrame([(1, "E1", D0, Decimal("1.00"), "M", 1, dt.datetime(2023, 1, 2), 1)],
                                  sc.CURRENT_SCHEMA)
    assert table.upsert(1, first, ["claim_id"])
    assert not table.upsert(1, first, ["claim_id"])
    second = spark.createDataFrame([(1, "E1", D0, Decimal("2.00"), "M", 2, dt.datetime(2023, 1, 3), 2)],
                                   sc.CURRENT_SCHEMA)
    table.upsert(2, second, ["claim_id"])
    assert [r["amount"] for r in table.read().collect()] == [Decimal("2.00")]
    assert [r["amount"] for r in table.read(upto=1).collect()] == [Decimal("1.00")]
    assert feed_stream(spark, scratch, "claims").isStreaming


def test_new_arrivals_are_added_once(spark, scratch):
    staging = os.path.join(scratch, "staging")
    folder = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(folder, "claims.parquet"))

    def arrive(rows, name):
        out = os.path.join(staging, name)
        spark.createDataFrame(claim_rows(rows), SCHEMAS["claims"]).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.link(os.path.join(out, part), os.path.join(folder, "claims.parquet", f"{name}.parquet"))

    totals_state, current_state = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    arrive([(1, 0, 10, 1), (2, 1, 5, 1)], "load1")
    sc.streaming_claim_daily_totals(spark, folder, totals_state)
    sc.streaming_current_claims(spark, folder, current_state)
    # The second load re-sends claim 1 with a new amount and claim 2 unchanged.
    arrive([(1, 0, 12, 2), (3, 1, 7, 2), (2, 1, 5, 1)], "load2")
    totals = sc.streaming_claim_daily_totals(spark, folder, totals_state)
    assert sorted(map(tuple, totals.collect())) == [("E1", D0, 2, Decimal("22.00")),
                                                    ("E1", D0 + dt.timedelta(days=1), 3, Decimal("17.00"))]
    current = {r["claim_id"]: r for r in sc.streaming_current_claims(spark, folder, current_state).collect()}
    assert (current[1]["amount"], current[1]["versions"]) == (Decimal("12.00"), 2)
    assert (current[2]["amount"], current[2]["versions"]) == (Decimal("5.00"), 1)
    assert current[3]["versions"] == 1
