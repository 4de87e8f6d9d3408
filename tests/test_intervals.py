"""Gap, stitch, segment and overlap semantics on small hand-made timelines."""

import pytest
from pyspark.sql import functions as F

from coverlake.operators import intervals as iv
from tests.helpers import day, plans

GAP_CASES = [
    ("at the threshold", [("A", "01-01", "01-31"), ("B", "02-08", "02-28")], []),
    ("over it", [("A", "01-01", "01-31"), ("B", "02-09", "02-28")], [("02-01", "02-08", 8, "A", "B")]),
    ("nested", [("A", "01-01", "06-30"), ("B", "02-01", "02-10"), ("C", "04-01", "04-30")], []),
    ("ties", [("A", "01-01", "01-31"), ("B", "01-01", "01-31"), ("C", "03-01", "03-31"), ("D", "03-01", "03-31")],
     [("02-01", "02-28", 28, "B", "C")]),
    ("open and inverted", [("A", "01-01", "01-31"), ("B", "02-01", None), ("C", "03-10", "03-01"),
                           ("D", "04-01", "04-30")], [("02-01", "03-31", 59, "A", "D")]),
    ("repeats change nothing", [("A", "01-01", "01-31"), ("A", "01-01", "01-31"), ("B", "02-09", "02-28")],
     [("02-01", "02-08", 8, "A", "B")]),
]


@pytest.mark.parametrize("name,rows,expected", GAP_CASES, ids=[c[0] for c in GAP_CASES])
def test_gaps(spark, name, rows, expected):
    got = iv.find_gaps(plans(spark, rows)).select(
        "gap_start", "gap_end", "gap_length_days", "previous_carrier", "next_carrier").collect()
    want = [(day(a), day(b), n, p, q) for a, b, n, p, q in expected]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_gap_bucket_borders(spark):
    # Periods starting in different months are merged in per-month buckets first.
    rows = [("A", "01-05", "03-20"), ("B", "02-27", "02-28"), ("C", "03-30", "04-02"), ("D", "04-20", "05-01")]
    got = iv.find_gaps(plans(spark, rows)).select("gap_start", "gap_end").collect()
    assert sorted(tuple(r) for r in got) == [(day("03-21"), day("03-29")), (day("04-03"), day("04-19"))]


@pytest.mark.parametrize("rows", [
    [("A", "01-01", "01-31"), ("A", "02-01", "02-28")],
    [("A", "01-01", "02-15"), ("A", "02-01", "02-28")],
])
def test_stitch_joins_touching_and_overlapping(spark, rows):
    got = iv.stitch(plans(spark, rows)).select("start_date", "end_date").collect()
    assert [tuple(r) for r in got] == [(day("01-01"), day("02-28"))]


def test_stitch_is_idempotent(spark):
    rows = [("A", "01-01", "01-10"), ("A", "01-05", "01-20"), ("B", "01-15", "01-25"), ("A", "01-22", "02-02")]
    once = iv.stitch(plans(spark, rows))
    again = iv.stitch(once.withColumn("batch_id", F.lit(1)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_segments_and_overlaps(spark):
    rows = [("A", "01-01", "01-31"), ("B", "01-10", "01-20"), ("B", "01-10", "01-20"), ("A", "01-15", "01-18")]
    segs = iv.segments(plans(spark, rows)).select("seg_start", "seg_end", "carrier_name", "plan_count").collect()
    assert sorted(map(tuple, segs)) == sorted([
        (day("01-01"), day("01-09"), "A", 1), (day("01-10"), day("01-14"), "A", 1),
        (day("01-10"), day("01-14"), "B", 2), (day("01-15"), day("01-18"), "A", 2),
        (day("01-15"), day("01-18"), "B", 2), (day("01-19"), day("01-20"), "A", 1),
        (day("01-19"), day("01-20"), "B", 2), (day("01-21"), day("01-31"), "A", 1)])
    ov = iv.overlaps(plans(spark, rows)).select("overlap_start", "overlap_end", "carriers", "days").collect()
    assert [tuple(r) for r in ov] == [(day("01-10"), day("01-20"), ["A", "B"], 11)]


def test_gap_law(spark):
    # Gap days + covered days + short holes fill the span from the first to the last covered day.
    rows = [("A", "01-01", "01-10"), ("B", "01-15", "01-20"), ("C", "02-10", "02-12"), ("A", "02-11", "03-01")]
    df = plans(spark, rows)
    summary = iv.coverage_summary(df).first()
    gaps = iv.find_gaps(df).agg(F.sum("gap_length_days")).first()[0]
    span = (summary["last_day"] - summary["first_day"]).days + 1
    assert summary["covered_days"] + summary["uncovered_days"] == span
    assert gaps == 20 and summary["uncovered_days"] == 24 and summary["gap_count"] == 1


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("A", "01-01", "01-31"), ("B", "02-09", "02-28"), ("C", "03-15", "04-30"), ("B", "05-20", "06-30")]
    df = plans(spark, rows)
    base = sorted(map(tuple, iv.find_gaps(df).collect()))
    for n in (1, 3, 7):
        assert sorted(map(tuple, iv.find_gaps(df.repartition(n)).collect())) == base


def test_attribution_prefers_latest_start(spark):
    rows = [("B", "01-01", "03-31"), ("A", "02-01", "02-28"), ("C", "02-01", "02-28")]
    valid = iv.valid_plans(plans(spark, rows))
    points = spark.createDataFrame([("E1", "Medical", day(d)) for d in ["01-15", "02-10", "03-10", "04-10"]],
                                   "company_ein string, plan_type string, service_date date")
    got = iv.attribute_points(valid, points, iv.PLAN_KEYS, "service_date").select("service_date", "carrier_name")
    assert sorted(map(tuple, got.collect())) == [(day("01-15"), "B"), (day("02-10"), "A"), (day("03-10"), "B")]
    active = iv.active_count_at(valid, points, iv.PLAN_KEYS, "service_date").select("service_date", "active")
    assert sorted(map(tuple, active.collect())) == [(day("01-15"), 1), (day("02-10"), 3), (day("03-10"), 1),
                                                    (day("04-10"), 0)]
