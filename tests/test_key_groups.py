"""Helpers over all rows of one key get each key whole, in order, also where it fills many batches."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from coverlake.operators import timeseries as ts
from coverlake.operators.key_groups import map_groups
from coverlake.sources.tables import SCHEMAS
from coverlake.streaming import claims as sc

D0 = dt.date(2023, 1, 1)


def test_every_key_comes_whole_and_sorted(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = spark.range(500).select(F.when(F.col("id") % 5 > 0, F.when(F.col("id") < 200, "large").otherwise(F.col("id").cast("string"))).alias("key"),
                                       (F.col("id") % 3).cast("int").alias("part"), (-F.col("id")).alias("value"))
        found = map_groups(rows, ["key", "part"], ["value"], lambda v: [(len(v), v[0] / 2), (int(v[-1]), 0.0)] if len(v) > 1 else [],
                           {"n": int, "half": float})
        got = sorted(map(str, found.collect()))
        groups = {}
        for r in rows.collect():
            groups.setdefault((r["key"], r["part"]), []).append(r["value"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [row for (key, part), v in groups.items() if len(v) > 1 for row in ((key, part, len(v), min(v) / 2), (key, part, max(v), 0.0))]
    assert got == sorted(str(spark.createDataFrame([w], found.schema).first()) for w in want)


def test_alerts_of_two_arrivals_match_replaying_each_load(spark, scratch, monkeypatch):
    """Made-up claims of three companies; some days alerted in the first arrival qualify again in the second."""
    monkeypatch.setattr(sc, "BLOCK_CELLS", 40)
    rng = random.Random(3)
    rows = [(n, rng.choice(["E1", "E2", "E3"]), D0 + dt.timedelta(days=rng.randrange(400)), Decimal(rng.choice([-50, 10, 20, 900])), "Medical",
             n // 15, dt.datetime(2023, 1, 1)) for n in range(120)]
    for arrival in (0, 1):
        part = spark.createDataFrame(rows[arrival * 60:][:60], SCHEMAS["claims"])
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/claims.parquet")
        got = sc.streaming_spike_alerts(spark, scratch, f"{scratch}/state")
    expected = {}
    for load in range(8):
        for s in ts.find_spikes(spark.createDataFrame([r for r in rows if r[5] <= load], SCHEMAS["claims"])).collect():
            expected.setdefault((s["company_ein"], s["window_end"]), (load, s["pct_change"]))
    assert expected and {(r["company_ein"], r["window_end"]): (r["first_batch_id"], r["pct_change"]) for r in got.collect()} == expected
