"""Streaming claim jobs: daily totals, current versions, hourly load counts and spike alerts.

Late rows are never dropped: the aggregations keep no watermark, because a
claim may arrive months after its service day. Their state is bounded by
the calendar (one entry per company-day, claim or hour), not by row volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.operators.key_groups import map_groups
from coverlake.operators.timeseries import MONEY_SUM
from coverlake.operators.versions import not_stored
from coverlake.session import cut_lineage, scratch_path
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import SCHEMAS
from coverlake.streaming import feed_stream, run_to_end

DAILY_SCHEMA = T.StructType([
    T.StructField("company_ein", T.StringType()), T.StructField("service_date", T.DateType()),
    T.StructField("claim_rows", T.LongType()), T.StructField("daily_cost", T.DecimalType(28, 2))])
CURRENT_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()), T.StructField("company_ein", T.StringType()),
    T.StructField("service_date", T.DateType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("claim_type", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("versions", T.LongType())])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType()),
    T.StructField("companies", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("company_ein", T.StringType()), T.StructField("window_end", T.DateType()),
    T.StructField("first_batch_id", T.LongType()), T.StructField("pct_change", T.DoubleType())])
# Per company and day: rows, non-NULL amounts and their total in cents.
DAY_STATE_SCHEMA = T.StructType([
    T.StructField("company_ein", T.StringType()), T.StructField("day", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("nn", T.LongType()), T.StructField("cents", T.LongType())])
# What a row of the spike replay is, in the order in which the rows are taken.
ALERTED, STATE, LOAD = range(3)
# Loads times days that the replay works on at once.
BLOCK_CELLS = 1 << 15


def _upsert_sink(table: VersionedTable, keys: list[str]):
    def write(batch: DataFrame, epoch: int) -> None:
        table.upsert(epoch + 1, batch, keys)
    return write


def stream_daily_totals(claims: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Keep ``table`` equal to the daily totals of every claim row received so far."""
    counted = claims.filter(F.col("company_ein").isNotNull() & F.col("service_date").isNotNull())
    totals = counted.groupBy("company_ein", "service_date").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum("amount").cast(MONEY_SUM).alias("daily_cost"))
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(
        _upsert_sink(table, ["company_ein", "service_date"])), checkpoint)


def streaming_claim_daily_totals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Daily claim totals maintained from the claim stream; the stored table after all arrivals."""
    state = state or scratch_path(spark, "stream-daily")
    table = VersionedTable(spark, f"{state}/totals", DAILY_SCHEMA)
    stream_daily_totals(feed_stream(spark, folder, "claims"), table, f"{state}/checkpoint")
    return table.read()


def stream_current_claims(claims: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Keep ``table`` equal to the current version of every claim received so far.

    Distinct deliveries are stored beside ``table``, so ``versions`` counts each
    once and a micro-batch reads only those of its own claims again; the latest
    delivery wins by load time, then load number, then amount.
    """
    deliveries = VersionedTable(claims.sparkSession, f"{table.root}-deliveries", SCHEMAS["claims"])
    cols = ["company_ein", "service_date", "amount", "claim_type", "batch_id", "loaded_at"]
    packed = F.struct(F.col("loaded_at").alias("_o0"), F.col("batch_id").alias("_o1"), F.col("amount").alias("_o2"),
                      *[F.col(c) for c in cols])

    def process(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        if table.is_committed(version):
            return
        new, first = batch.select(*SCHEMAS["claims"].fieldNames()).distinct(), version == 1
        deliveries.commit(version, new if first else not_stored(new, deliveries.read(upto=version - 1)), append=True)
        history = deliveries.read(upto=version)
        if not first:
            history = history.join(batch.select("claim_id").distinct(), "claim_id", "left_semi")
        current = history.groupBy("claim_id").agg(F.max(packed).alias("_b"), F.count(F.lit(1)).alias("versions"))
        current = current.select("claim_id", *[F.col("_b").getField(c).alias(c) for c in cols], "versions")
        table.upsert(version, current if first else cut_lineage(current), ["claim_id"])

    run_to_end(claims.writeStream.foreachBatch(process), checkpoint)


def streaming_current_claims(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The current claim table maintained from the claim stream."""
    state = state or scratch_path(spark, "stream-current")
    table = VersionedTable(spark, f"{state}/current", CURRENT_SCHEMA)
    stream_current_claims(feed_stream(spark, folder, "claims"), table, f"{state}/checkpoint")
    return table.read()


def stream_load_counts(claims: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Rows and distinct companies per hour of loading, updated as rows arrive."""
    hourly = claims.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("company_ein").alias("_companies"))
    out = hourly.select(F.col("w.start").alias("window_start"), "rows",
                        F.size("_companies").cast("bigint").alias("companies"))
    run_to_end(out.writeStream.outputMode("update").foreachBatch(_upsert_sink(table, ["window_start"])), checkpoint)


def streaming_load_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Claim rows and companies per loading hour, from the claim stream."""
    state = state or scratch_path(spark, "stream-hourly")
    table = VersionedTable(spark, f"{state}/hourly", HOURLY_SCHEMA)
    stream_load_counts(feed_stream(spark, folder, "claims"), table, f"{state}/checkpoint")
    return table.read()


def replay_spikes(days: int = 90, factor: int = 2):
    """Per company: apply its loads in order and report each day when it first qualifies as a spike.

    Rows are sorted by kind and load. Kind ``ALERTED`` are days alerted before,
    ``STATE`` the totals before this micro-batch and ``LOAD`` the total per day
    of each new load. A table of loads by days holds the totals after each load,
    a block of loads at a time; sums are exact integer cents. A window without
    amounts sums to zero, which never makes a spike.
    """
    def run(kind: np.ndarray, batch_id: np.ndarray, day: np.ndarray, cents: np.ndarray) -> list[tuple]:
        alerted, loaded = np.searchsorted(kind, [STATE, LOAD])
        calendar, at = np.unique(day[alerted:], return_inverse=True)
        known = at[:loaded - alerted]
        at = at[loaded - alerted:]
        numbers, load = np.unique(batch_id[loaded:], return_inverse=True)
        current, earlier = np.searchsorted(calendar, calendar - (days - 1)), np.searchsorted(calendar, calendar - (2 * days - 1))
        since = np.full(len(calendar), len(numbers))
        np.minimum.at(since, at, load)
        since[known] = 0
        waiting = ~np.isin(calendar, day[:alerted])
        totals = np.zeros(len(calendar), dtype=np.int64)
        totals[known] = cents[alerted:loaded]
        found = []
        step = max(1, BLOCK_CELLS // max(1, len(calendar)))
        for first in range(0, len(numbers), step):
            size = min(step, len(numbers) - first)
            begin, end = np.searchsorted(load, [first, first + size])
            after = np.zeros((size, len(calendar)), dtype=np.int64)
            after[load[begin:end] - first, at[begin:end]] = cents[loaded + begin:loaded + end]
            after[0] += totals
            np.cumsum(after, axis=0, out=after)
            totals = after[-1].copy()
            until = np.zeros((size, len(calendar) + 1), dtype=np.int64)
            np.cumsum(after, axis=1, out=until[:, 1:])
            before = until.take(current, axis=1)
            now, prev = until[:, 1:] - before, before - until.take(earlier, axis=1)
            hit = (prev > 0) & (now - prev > factor * prev) & waiting & (np.arange(first, first + size)[:, None] >= since)
            for k in np.flatnonzero(hit.any(axis=0)).tolist():
                row = int(hit[:, k].argmax())
                found.append((int(calendar[k]), int(numbers[first + row]), float(now[row, k] - prev[row, k]) / float(prev[row, k])))
                waiting[k] = False
        return found
    return run


def stream_spike_alerts(claims: DataFrame, alerts: VersionedTable, day_state: VersionedTable,
                        checkpoint: str) -> None:
    """Alert each (company, day) the first time it qualifies as a spike after a load.

    Within a micro-batch, loads are applied in ascending ``batch_id``. The
    per-company replay holds one row per day and load, so its size is bounded
    by the calendar and the loads however many claims a company has.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        if alerts.is_committed(version) and day_state.is_committed(version):
            return
        counted = batch.filter(F.col("company_ein").isNotNull() & F.col("service_date").isNotNull())
        loads = counted.groupBy("company_ein", F.unix_date("service_date").alias("day"), "batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count("amount").alias("nn"),
            F.coalesce(F.sum((F.col("amount") * 100).cast("long")), F.lit(0)).alias("cents"))
        state = day_state.read(upto=version - 1)
        seen = alerts.read(upto=version - 1)
        touched = counted.select("company_ein").distinct()
        none = F.lit(0).cast("long")
        frames = (loads.filter(F.col("batch_id").isNotNull()).select("company_ein", F.lit(LOAD).alias("kind"), "batch_id", "day", "cents")
                  .unionByName(state.join(touched, "company_ein").select(
                      "company_ein", F.lit(STATE).alias("kind"), none.alias("batch_id"), "day", "cents"))
                  .unionByName(seen.join(touched, "company_ein").select(
                      "company_ein", F.lit(ALERTED).alias("kind"), none.alias("batch_id"), F.unix_date("window_end").alias("day"),
                      none.alias("cents"))))
        new = map_groups(frames, ["company_ein"], ["kind", "batch_id"], replay_spikes(), {"day": int, "first_batch_id": int, "pct_change": float})
        alerts.commit(version, new.select("company_ein", F.date_from_unix_date(F.col("day").cast("int")).alias("window_end"),
                                          "first_batch_id", "pct_change"), append=True)
        merged = (state.unionByName(loads.select("company_ein", "day", "rows", "nn", "cents"))
                  .groupBy("company_ein", "day").agg(F.sum("rows").alias("rows"), F.sum("nn").alias("nn"),
                                                     F.sum("cents").alias("cents")))
        day_state.commit(version, merged)

    run_to_end(claims.writeStream.foreachBatch(process), checkpoint)


def streaming_spike_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Spike alerts raised as claim loads arrive, with the load after which each first qualified."""
    state = state or scratch_path(spark, "stream-spikes")
    alerts = VersionedTable(spark, f"{state}/alerts", ALERT_SCHEMA)
    day_state = VersionedTable(spark, f"{state}/days", DAY_STATE_SCHEMA)
    stream_spike_alerts(feed_stream(spark, folder, "claims"), alerts, day_state, f"{state}/checkpoint")
    return alerts.read()
