"""Operators on inclusive date intervals: coverage islands, gaps, stitching,
elementary segments, overlaps and per-year coverage.

All intervals are ``[start, end]`` with both ends inclusive. Work is
partitioned by the interval keys (for plans, ``company_ein, plan_type``).
Windows never run over raw rows of a key: rows are first merged inside
``(keys, month of start)`` buckets, so the per-key step sees at most a few
rows per calendar month however many plans a hot company has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.first_cover import last_started_cover

PLAN_KEYS = ("company_ein", "plan_type")
UNBOUNDED = Window.unboundedPreceding


def is_valid_interval(keys: Sequence[str], label: str | None, start: str, end: str) -> Column:
    cols = list(keys) + ([label] if label else []) + [start, end]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col(start) <= F.col(end))


def valid_plans(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, label: str = "carrier_name",
                start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows that count as coverage: keys, carrier and both dates present, start on or before end."""
    return plans.filter(is_valid_interval(keys, label, start, end))


def invalid_plan_reason(keys: Sequence[str] = PLAN_KEYS, label: str = "carrier_name",
                        start: str = "start_date", end: str = "end_date") -> Column:
    """The first reason a plan row cannot count as coverage, NULL for a valid row."""
    missing_key = F.lit(False)
    for c in list(keys) + [label]:
        missing_key = missing_key | F.col(c).isNull()
    return (F.when(missing_key, "missing key")
            .when(F.col(start).isNull(), "missing start")
            .when(F.col(end).isNull(), "open end")
            .when(F.col(end) < F.col(start), "end before start"))


def _merge_stage(df: DataFrame, part: Sequence[str]) -> DataFrame:
    """Merge overlapping or touching intervals ``(s, e)`` within ``part``.

    Carries ``le`` (greatest label among rows ending on the merged end) and
    ``ls`` (least label among rows starting on the merged start).
    """
    w = Window.partitionBy(*part).orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(UNBOUNDED, -1))
    starts_run = F.when(prev_end.isNull() | (F.date_add(prev_end, 1) < F.col("s")), 1).otherwise(0)
    flagged = df.withColumn("_new", starts_run)
    flagged = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(UNBOUNDED, 0)))
    return flagged.groupBy(*part, "_run").agg(
        F.min("s").alias("s"),
        F.max("e").alias("e"),
        F.max(F.struct("e", "le")).getField("le").alias("le"),
        F.min(F.struct("s", "ls")).getField("ls").alias("ls"),
    ).drop("_run")


def coverage_islands(df: DataFrame, keys: Sequence[str], start: str, end: str,
                     label: str | None = None) -> DataFrame:
    """Maximal runs of covered days per key: ``keys, s, e, le, ls``.

    Input rows must be valid intervals. Rows that start on the same day are
    first combined, before any shuffle, so windows hold one row per day at most.
    Then two stages: merge inside ``(keys, start month)``, and merge those
    islands per key.
    """
    lab = F.col(label) if label else F.lit(None).cast("string")
    base = df.select(*keys, F.col(start).alias("s"), F.col(end).alias("e"),
                     lab.alias("label"))
    base = base.groupBy(*keys, "s").agg(
        F.max(F.struct("e", "label")).alias("_last"), F.min(F.struct("label")).getField("label").alias("ls"))
    base = base.select(*keys, "s", F.col("_last.e").alias("e"), F.col("_last.label").alias("le"), "ls",
                       (F.year("s") * 12 + F.month("s")).alias("_bucket"))
    local = _merge_stage(base, list(keys) + ["_bucket"]).drop("_bucket")
    return _merge_stage(local, list(keys))


def find_gaps(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
              end: str = "end_date", label: str = "carrier_name", longer_than: int = 7,
              validate: bool = True) -> DataFrame:
    """Holes between covered days of one key lasting more than ``longer_than`` days.

    Returns ``keys, gap_start, gap_end, gap_length_days, previous_carrier, next_carrier``:
    the carrier of a plan ending the day before the gap (greatest name on a tie)
    and of one starting the day after (least name on a tie). Holes before the
    first or after the last covered day are not gaps.
    """
    src = valid_plans(plans, keys, label, start, end) if validate else plans
    islands = coverage_islands(src, keys, start, end, label)
    w = Window.partitionBy(*keys).orderBy("s")
    prev_e = F.lag("e").over(w)
    prev_le = F.lag("le").over(w)
    gaps = islands.select(
        *keys,
        F.date_add(prev_e, 1).alias("gap_start"),
        F.date_sub(F.col("s"), 1).alias("gap_end"),
        (F.datediff(F.col("s"), prev_e) - 1).alias("gap_length_days"),
        prev_le.alias("previous_carrier"),
        F.col("ls").alias("next_carrier"),
    )
    return gaps.filter(F.col("gap_length_days") > longer_than)


def stitch(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
           end: str = "end_date", label: str = "carrier_name", validate: bool = True) -> DataFrame:
    """Merge overlapping, nested and touching periods of the same label into continuous periods."""
    src = valid_plans(plans, keys, label, start, end) if validate else plans
    part = list(keys) + [label]
    islands = coverage_islands(src, part, start, end)
    return islands.select(*part, F.col("s").alias(start), F.col("e").alias(end))


def numbered_boundaries(valid: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Distinct boundaries per key (starts and day-after-ends), numbered in date order.

    Returns ``keys, idx, b, next_b``; segment ``idx`` is ``[b, next_b - 1]``.
    One row per boundary day, so the per-key window is bounded by the calendar.
    """
    bounds = (valid.select(*keys, F.col(start).alias("b"))
              .unionByName(valid.select(*keys, F.date_add(F.col(end), 1).alias("b")))
              .distinct())
    w = Window.partitionBy(*keys).orderBy("b")
    return bounds.select(*keys, F.row_number().over(w).alias("idx"), "b",
                         F.lead("b").over(w).alias("next_b"))


def _label_runs(valid: DataFrame, keys: Sequence[str], label: str, start: str, end: str) -> DataFrame:
    """Stretches ``[b, next_b - 1]`` of one label with the number of its intervals in force.

    Starts and day-after-ends are summed per day before the window, which so
    holds one row per day at most.
    """
    changes = (valid.select(*keys, label, F.col(start).alias("b"), F.lit(1).alias("_d"))
               .unionByName(valid.select(*keys, label, F.date_add(F.col(end), 1).alias("b"), F.lit(-1).alias("_d")))
               .groupBy(*keys, label, "b").agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0))
    w = Window.partitionBy(*keys, label).orderBy("b")
    return changes.select(*keys, label, "b", F.lead("b").over(w).alias("next_b"),
                          F.sum("_d").over(w.rowsBetween(UNBOUNDED, 0)).alias("plan_count")).filter(F.col("plan_count") > 0)


def _cut_at_boundaries(runs: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per run ``[b, next_b - 1]`` and segment index that it covers."""
    first = bounds.select(*keys, "b", F.col("idx").alias("_first"))
    after = bounds.select(*keys, F.col("b").alias("next_b"), F.col("idx").alias("_after"))
    indexed = runs.join(first, [*keys, "b"]).join(after, [*keys, "next_b"]).drop("b", "next_b")
    return indexed.withColumn("idx", F.explode(F.sequence("_first", F.col("_after") - 1))).drop("_first", "_after")


def segments(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
             end: str = "end_date", label: str = "carrier_name") -> DataFrame:
    """Elementary segments between consecutive boundaries, one row per covering label.

    ``plan_count`` counts the valid plan rows of that label containing the segment.
    Plans are counted per label before anything is expanded, so the rows made equal the output.
    """
    valid = valid_plans(plans, keys, label, start, end)
    bounds = numbered_boundaries(valid, keys, start, end)
    covered = _cut_at_boundaries(_label_runs(valid, keys, label, start, end), bounds, keys)
    return covered.join(bounds, list(keys) + ["idx"]).select(
        *keys, F.col("b").alias("seg_start"), F.date_sub(F.col("next_b"), 1).alias("seg_end"),
        label, F.col("plan_count").cast("bigint").alias("plan_count"))


def overlaps(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
             end: str = "end_date", label: str = "carrier_name", min_labels: int = 2) -> DataFrame:
    """Maximal runs of days on which the same set of at least ``min_labels`` labels is active."""
    segs = segments(plans, keys, start, end, label)
    sets = (segs.groupBy(*keys, "seg_start", "seg_end")
            .agg(F.array_sort(F.collect_set(label)).alias("carriers"))
            .filter(F.size("carriers") >= min_labels))
    w = Window.partitionBy(*keys).orderBy("seg_start")
    new_run = F.when(
        F.lag("seg_end").over(w).isNull()
        | (F.date_add(F.lag("seg_end").over(w), 1) != F.col("seg_start"))
        | (F.lag("carriers").over(w) != F.col("carriers")), 1).otherwise(0)
    runs = sets.withColumn("_new", new_run).withColumn("_run", F.sum("_new").over(w.rowsBetween(UNBOUNDED, 0)))
    out = runs.groupBy(*keys, "_run").agg(
        F.min("seg_start").alias("overlap_start"), F.max("seg_end").alias("overlap_end"),
        F.first("carriers").alias("carriers"))
    return out.select(*keys, "overlap_start", "overlap_end", "carriers",
                      (F.datediff("overlap_end", "overlap_start") + 1).alias("days"))


def days_by_year(df: DataFrame, start: str = "s", end: str = "e") -> DataFrame:
    """Split each interval at year ends: adds ``year`` and ``days`` (days inside that year)."""
    year = F.explode(F.sequence(F.year(start), F.year(end))).alias("year")
    split = df.select("*", year)
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    days = F.datediff(F.least(F.col(end), last), F.greatest(F.col(start), first)) + 1
    return split.withColumn("days", days)


def coverage_summary(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
                     end: str = "end_date", label: str = "carrier_name", longer_than: int = 7) -> DataFrame:
    """Per key: first and last covered day, covered and uncovered days, gap count, distinct labels."""
    valid = valid_plans(plans, keys, label, start, end)
    islands = coverage_islands(valid, keys, start, end, label)
    w = Window.partitionBy(*keys).orderBy("s")
    hole = F.datediff(F.col("s"), F.lag("e").over(w)) - 1
    per_key = (islands.withColumn("_hole", hole)
               .groupBy(*keys)
               .agg(F.min("s").alias("first_day"), F.max("e").alias("last_day"),
                    F.sum(F.datediff("e", "s") + 1).cast("bigint").alias("covered_days"),
                    F.count(F.when(F.col("_hole") > longer_than, 1)).alias("gap_count")))
    labels = valid.groupBy(*keys).agg(F.count_distinct(label).alias("carrier_count"))
    out = per_key.join(labels, list(keys))
    span = F.datediff("last_day", "first_day") + 1
    return out.select(*keys, "first_day", "last_day", "covered_days",
                      (span - F.col("covered_days")).cast("bigint").alias("uncovered_days"),
                      F.col("gap_count").cast("bigint").alias("gap_count"),
                      F.col("carrier_count").cast("bigint").alias("carrier_count"))


def coverage_share(plans: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
                   end: str = "end_date", label: str = "carrier_name", by: str = "plan_type") -> DataFrame:
    """Each label's covered key-days per ``by`` and year, and its share of all covered key-days."""
    valid = valid_plans(plans, keys, label, start, end)
    per_label = days_by_year(coverage_islands(valid, list(keys) + [label], start, end))
    per_label = per_label.groupBy(by, "year", label).agg(F.sum("days").cast("bigint").alias("company_days"))
    total = days_by_year(coverage_islands(valid, keys, start, end))
    total = total.groupBy(by, "year").agg(F.sum("days").alias("_all"))
    return per_label.join(total, [by, "year"]).select(
        by, F.col("year").cast("int").alias("year"), label, "company_days",
        (F.col("company_days") / F.col("_all")).cast("double").alias("share"))


def label_switches(stitched: DataFrame, keys: Sequence[str] = PLAN_KEYS, start: str = "start_date",
                   end: str = "end_date", label: str = "carrier_name") -> DataFrame:
    """Consecutive stitched periods of one key whose labels differ."""
    w = Window.partitionBy(*keys).orderBy(start, end, label)
    pairs = stitched.select(*keys, F.lag(label).over(w).alias("from_carrier"),
                            F.lag(end).over(w).alias("from_end"),
                            F.col(label).alias("to_carrier"), F.col(start).alias("to_start"))
    return (pairs.filter(F.col("from_carrier").isNotNull() & (F.col("from_carrier") != F.col("to_carrier")))
            .select(*keys, "from_carrier", "from_end", "to_carrier", "to_start",
                    (F.datediff("to_start", "from_end") - 1).alias("gap_days")))


def active_count_at(valid: DataFrame, points: DataFrame, keys: Sequence[str], day: str,
                    start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Number of valid intervals containing each point, and whether its key has any interval.

    ``points`` has ``keys, day`` plus any payload columns. A sweep: start and
    day-after-end events are summed per key and day first, so each key's window
    holds at most a few rows per calendar day.
    """
    events = (valid.select(*keys, F.col(start).alias(day), F.lit(1).alias("_d"))
              .unionByName(valid.select(*keys, F.date_add(F.col(end), 1).alias(day), F.lit(-1).alias("_d")))
              .groupBy(*keys, day).agg(F.sum("_d").alias("_d")))
    payload = [c for c in points.columns if c not in set(keys) | {day}]
    ev = events.select(*keys, day, "_d", F.lit(0).alias("_pt"), *[F.lit(None).alias(c) for c in payload])
    pts = points.select(*keys, day, F.lit(0).cast("bigint").alias("_d"), F.lit(1).alias("_pt"), *payload)
    both = ev.unionByName(pts, allowMissingColumns=False)
    w = Window.partitionBy(*keys).orderBy(day, "_pt")
    swept = both.select(
        "*",
        F.sum("_d").over(w.rowsBetween(UNBOUNDED, 0)).alias("active"),
        F.min("_pt").over(Window.partitionBy(*keys)).alias("_has"))
    return swept.filter(F.col("_pt") == 1).select(
        *keys, day, *payload, F.col("active").cast("bigint").alias("active"),
        (F.col("_has") == 0).alias("key_has_interval"))


def locate_points(runs: DataFrame, points: DataFrame, keys: Sequence[str], day: str,
                  label: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Attach to each point the label of the run containing it; runs of a key are disjoint. Other points are dropped."""
    payload = [c for c in points.columns if c not in set(keys) | {day}]
    r = runs.select(*keys, F.col(start).alias(day), F.struct(F.col(end).alias("e"), F.col(label).alias("l")).alias("_run"),
                    F.lit(0).alias("_pt"), *[F.lit(None).alias(c) for c in payload])
    p = points.select(*keys, day, F.lit(None).alias("_run"), F.lit(1).alias("_pt"), *payload)
    w = Window.partitionBy(*keys).orderBy(day, "_pt").rowsBetween(UNBOUNDED, 0)
    located = r.unionByName(p).withColumn("_run", F.last("_run", ignorenulls=True).over(w))
    return located.filter((F.col("_pt") == 1) & (F.col("_run.e") >= F.col(day))).select(
        *keys, day, *payload, F.col("_run.l").alias(label))


def attribute_points(valid: DataFrame, points: DataFrame, keys: Sequence[str], day: str,
                     label: str = "carrier_name", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Attach to each point the label of the containing interval with the latest start (least label on a tie).

    Points outside every interval are dropped. One sweep per key turns the
    intervals into disjoint runs, at most two for each, however much they overlap.
    """
    return locate_points(last_started_cover(valid, keys, label, start, end), points, keys, day, label, start, end)
