"""ETL rules on small made-up rosters: validation, repair, fills, marks, retries and replay."""

import datetime as dt
import json
import os

import pytest

from coverlake.operators import enrich
from coverlake.plans import etl, roster
from coverlake.sources.tables import SCHEMAS

LOADED = dt.datetime(2023, 3, 5)


def write_feeds(spark, folder, employees, lookup=(), responses=()):
    """Write a tiny set of feeds; every value here is made up for the test."""
    rows = [(pid, name, title, email, ein, start, None, batch, f"f{batch}.csv", line, LOADED)
            for pid, name, title, email, ein, start, batch, line in employees]
    spark.createDataFrame(rows, SCHEMAS["employees"]).write.mode("overwrite").parquet(f"{folder}/employees.parquet")
    spark.createDataFrame(list(lookup), SCHEMAS["domain_lookup"]).write.mode("overwrite").parquet(
        f"{folder}/domain_lookup.parquet")
    resp = [(ein, a, s, p, LOADED) for ein, a, s, p in responses]
    spark.createDataFrame(resp, SCHEMAS["enrich_responses"]).write.mode("overwrite").parquet(
        f"{folder}/enrich_responses.parquet")
    return folder


def emp(pid, name=None, title=None, email="x@y.z", ein="E1", start="2023-01-10", batch=1, line=None):
    return (pid, name, title, email, ein, start, batch, line if line is not None else pid + 1)


def test_email_and_date_rules(spark, scratch):
    rows = [emp(1, email="a@b.c"), emp(2, email="a b@c.d@e"), emp(3, email=None), emp(4, email="a@b"),
            emp(5, email="@a@b.c"), emp(6, email="a@@b.c"), emp(7, start=""), emp(8, start="2023-02-30"),
            emp(9, start="soon"), emp(10, start=" 2023-01-05"), emp(11, start="2023-01-05T08:30:00")]
    folder = write_feeds(spark, scratch, rows)
    errors = {(r["row_id"], r["field"]) for r in etl.employee_validation_errors(spark, folder).collect()}
    assert errors == {(2, "email"), (3, "email"), (4, "email"), (5, "email"),
                      (6, "start_date"), (7, "start_date"), (8, "start_date")}
    clean = {r["row_id"]: r for r in etl.employee_etl(spark, folder).collect()}
    assert len(clean) == 11
    assert clean[9]["start_date"] == dt.date(2023, 1, 5) and clean[10]["start_date"] == dt.date(2023, 1, 5)
    assert clean[7]["start_date"] is None


def test_ein_repair(spark, scratch):
    rows = [emp(1, email="a@known.example", ein=None), emp(2, email="a@other.example", ein=None),
            emp(3, email="a@KNOWN.example", ein=None), emp(4, email="a@known.example", ein="E9"),
            emp(5, email="a@known.example", ein="")]
    folder = write_feeds(spark, scratch, rows, lookup=[("known.example", "E7")])
    got = {r["person_id"]: (r["company_ein"], r["ein_source"]) for r in etl.ein_backfill(spark, folder).collect()}
    assert got == {1: ("E7", "lookup"), 2: (None, "none"), 3: (None, "none"), 4: ("E9", "given"),
                   5: ("E7", "lookup")}


def test_title_fill(spark, scratch):
    rows = [emp(1, "P", "X"), emp(2, "Q", None), emp(3, "P", None), emp(4, "R", "Y"), emp(5, "S", None),
            emp(6, None, "Z")]
    folder = write_feeds(spark, scratch, rows)
    clean = [r["title"] for r in etl.employee_etl(spark, folder).orderBy("row_id").collect()]
    assert clean == ["X", "X", "X", "Y", "Z", "Z"]
    grouped = {r["row_id"]: (r["title"], r["title_source"]) for r in etl.title_fill(spark, folder).collect()}
    assert grouped == {0: ("X", "given"), 1: (None, "none"), 2: ("X", "earlier"), 3: ("Y", "given"),
                       4: (None, "none"), 5: ("Z", "given")}


def test_fill_across_buckets(spark):
    from coverlake.operators.sequence import fill_nulls
    rows = [(i, "k" if i % 2 else "j", (f"t{i}" if i in (1, 8) else None)) for i in range(12)]
    df = spark.createDataFrame(rows, "row_id long, name string, title string")
    fwd = fill_nulls(df, "title", "row_id", keys=["name"], direction="forward", bucket_rows=3)
    assert {r["row_id"]: r["title"] for r in fwd.collect()} == {
        0: None, 1: "t1", 2: None, 3: "t1", 4: None, 5: "t1", 6: None, 7: "t1", 8: "t8", 9: "t1", 10: "t8", 11: "t1"}
    bwd = fill_nulls(df, "title", "row_id", direction="backward", bucket_rows=3)
    assert {r["row_id"]: r["title"] for r in bwd.collect()} == {
        0: "t1", 1: "t1", 2: "t8", 3: "t8", 4: "t8", 5: "t8", 6: "t8", 7: "t8", 8: "t8", 9: None, 10: None, 11: None}


def test_duplicates_kept_by_etl_and_dropped_by_dedupe(spark, scratch):
    rows = [emp(1, "P", "X", line=2), emp(1, "P", "X", line=3)]
    folder = write_feeds(spark, scratch, rows)
    assert etl.employee_etl(spark, folder).count() == 2
    assert roster.employee_dedupe(spark, folder).count() == 1


def test_positions_follow_file_order_under_any_partitioning(spark):
    from coverlake.operators.sequence import dense_positions
    rows = [(b, f"f{b}", line) for b in (3, 1, 2) for line in (5, 2, 9, 2)]
    df = spark.createDataFrame(rows, "batch_id long, source_file string, source_line long").repartition(5)
    got = sorted((r["row_id"], r["batch_id"], r["source_line"])
                 for r in dense_positions(df, ["batch_id", "source_file", "source_line"]).collect())
    assert [g[0] for g in got] == list(range(12))
    assert [(g[1], g[2]) for g in got] == [(b, l) for b in (1, 2, 3) for l in (2, 2, 5, 9)]
    per_batch = dense_positions(df, ["batch_id", "source_file", "source_line"], group="batch_id")
    assert sorted(r["row_id"] for r in per_batch.collect()) == sorted([0, 1, 2, 3] * 3)


def test_mark_filter_and_advance(spark, scratch):
    rows = [emp(1, start="2023-02-28"), emp(2, start="2023-03-01"), emp(3, start="2023-03-02"), emp(4, start="bad")]
    folder = write_feeds(spark, scratch, rows)
    job = etl.EmployeeEtlJob(spark, os.path.join(scratch, "state"), spark.read.parquet(f"{folder}/domain_lookup.parquet"),
                             spark.read.parquet(f"{folder}/enrich_responses.parquet"))
    job.runs.save({"employees": dt.date(2023, 3, 1)})
    metrics = job.run(spark.read.parquet(f"{folder}/employees.parquet"), batch_id=1)
    assert metrics["rows_read"] == 4 and metrics["rows_in"] == 1
    assert [r["person_id"] for r in job.clean.read().collect()] == [3]
    assert job.runs.marks()["employees"] == dt.date(2023, 3, 2)
    again = job.run(spark.read.parquet(f"{folder}/employees.parquet"), batch_id=2)
    assert again["rows_in"] == 0 and again["rows_stored"] == 1


def test_enrichment_retries_with_a_live_fetch(spark):
    keys = spark.createDataFrame([("E1",), ("E2",), (None,)], "company_ein string")

    def fetch(key, attempt):
        # A made-up service: E1 fails twice then answers; E2 always fails.
        if key == "E1" and attempt == 3:
            return 200, json.dumps({"industry": "Retail", "revenue": "5M", "headcount": 12})
        return 503, None

    got = {r["company_ein"]: r for r in enrich.enrich_with_service(keys, fetch, sleep=lambda s: None).collect()}
    assert set(got) == {"E1", "E2"}
    assert (got["E1"]["industry"], got["E1"]["headcount"], got["E1"]["attempts_made"]) == ("Retail", "12", 3)
    assert (got["E2"]["industry"], got["E2"]["attempts_made"]) == (None, 3)


def test_recorded_answers_first_success_wins(spark, scratch):
    rows = [emp(1, ein="E1"), emp(2, ein="E2"), emp(3, ein="E3")]
    ok = json.dumps({"industry": "A", "revenue": "1M"})
    later = json.dumps({"industry": "B", "revenue": "2M", "headcount": "9"})
    folder = write_feeds(spark, scratch, rows, responses=[
        ("E1", 1, 500, None), ("E1", 2, 200, ok), ("E1", 3, 200, later),
        ("E2", 1, 429, None), ("E2", 2, 503, None), ("E2", 3, 500, None)])
    got = {r["company_ein"]: r for r in etl.company_enrichment(spark, folder).collect()}
    assert (got["E1"]["industry"], got["E1"]["headcount"], got["E1"]["attempts_made"]) == ("A", None, 2)
    assert (got["E2"]["industry"], got["E2"]["attempts_made"]) == (None, 3)
    assert (got["E3"]["industry"], got["E3"]["attempts_made"]) == (None, 3)


def test_replay_after_lost_marks(spark, scratch):
    rows = [emp(1, ein="E1", start="2023-01-02"), emp(2, ein="E2", start="2023-01-03")]
    folder = write_feeds(spark, scratch, rows, responses=[("E1", 1, 200, json.dumps({"industry": "A"}))])
    batch = spark.read.parquet(f"{folder}/employees.parquet")
    lookup = spark.read.parquet(f"{folder}/domain_lookup.parquet")
    changed = spark.createDataFrame([("E1", 1, 200, json.dumps({"industry": "B"}), LOADED)],
                                    SCHEMAS["enrich_responses"])
    for keys, expected in ((None, 3), (["person_id"], 2)):
        state = os.path.join(scratch, f"state-{expected}")
        first = etl.EmployeeEtlJob(spark, state, lookup, spark.read.parquet(f"{folder}/enrich_responses.parquet"),
                                   merge_keys=keys)
        first.run(batch, 1)
        # The marks are lost: a job with a fresh mark folder over the same stored table.
        second = etl.EmployeeEtlJob(spark, state, lookup, changed, merge_keys=keys)
        second.runs = type(first.runs)(spark, os.path.join(scratch, f"lost-marks-{expected}"))
        second.run(batch, 1)
        assert second.clean.read().count() == expected


def test_batched_runs_equal_the_stepwise_job(spark, scratch):
    rows = [emp(1, "P", "X", start="2023-01-10", batch=1), emp(2, "Q", None, start="2023-01-05", batch=1),
            emp(3, "P", None, start="2023-01-08", batch=2), emp(4, "R", None, start="2023-01-20", batch=2),
            emp(5, "S", "Y", start="bad", batch=2), emp(6, "Q", "Z", start="2023-02-01", batch=3),
            emp(2, "Q", None, start="2023-01-25", batch=3), emp(7, "T", None, start="2023-01-15", batch=3)]
    folder = write_feeds(spark, scratch, rows)
    batched = sorted(map(tuple, etl.employee_etl_incremental(spark, folder).collect()))
    job = etl.EmployeeEtlJob(spark, os.path.join(scratch, "state"), spark.read.parquet(f"{folder}/domain_lookup.parquet"),
                             spark.read.parquet(f"{folder}/enrich_responses.parquet"))
    employees = spark.read.parquet(f"{folder}/employees.parquet")
    with pytest.raises(etl.Interrupted):
        job.run_all(employees, stop_after=2)
    stepwise = sorted(map(tuple, job.run_all(employees).select(*etl.OUTPUT).collect()))
    assert stepwise == batched
    metrics = {r["batch_id"]: tuple(r)[1:] for r in etl.etl_run_metrics(spark, folder).collect()}
    stored = {r["batch_id"]: (r["rows_read"], r["rows_in"], r["errors"], r["rows_stored"])
              for r in job.runs.metrics().collect()}
    assert metrics == stored
    lost = {r["source_line"]: r["reason"] for r in etl.late_rows_lost(spark, folder).collect()}
    assert lost == {4: "not after mark", 6: "unparseable date", 8: "not after mark"}


def test_run_etl_marks_all_sources_and_skips_a_rerun(spark, tiny_dir, scratch):
    state = os.path.join(scratch, "state")
    first = etl.run_etl(spark, tiny_dir, state, run_id=1)
    assert first["rows_in"] == first["rows_read"] == first["rows_stored"]
    job = etl.EmployeeEtlJob(spark, state, None, None)
    marks = job.runs.marks()
    expected = {r["source"]: r["mark"] for r in etl.source_marks(spark, tiny_dir).collect()}
    assert marks == expected
    versions_before = sorted(os.listdir(os.path.join(state, "clean")))
    second = etl.run_etl(spark, tiny_dir, state, run_id=2)
    assert second["rows_in"] == 0 and second["rows_stored"] == first["rows_stored"]
    assert sorted(os.listdir(os.path.join(state, "clean"))) == versions_before
    assert job.runs.marks() == expected


def test_history_is_the_same_across_bucket_borders(spark, tiny_dir):
    from coverlake.operators.versions import change_history
    from coverlake.sources.tables import read_table
    emp = read_table(spark, tiny_dir, "employees")
    tracked = ["full_name", "title", "email", "company_ein", "start_date"]
    order = ["batch_id", "source_file", "source_line"]
    whole = change_history(emp, "person_id", order, tracked, "loaded_at")
    split = change_history(emp, "person_id", order, tracked, "loaded_at", bucket_rows=3)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_notes_key_catalog_counts_first_pairs(spark):
    from coverlake.operators.cleaning import note_key_catalog, notes_fields
    rows = [("f1", 2, 1, "dept: HR; loc=HQ | dept: Ops"),
            ("f1", 3, 2, "Dept=Ops|no separator here| ft : YES "),
            ("f2", 2, 1, None),
            ("f2", 3, 3, "dept:Fleet;dept:Fleet;dept: Admin; : bare value"),
            ("f2", 4, 4, "")]
    df = spark.createDataFrame(rows, "source_file string, source_line long, person_id long, notes string")
    got = {r["key"]: r.asDict() for r in note_key_catalog(df, ["source_file", "source_line"], examples=2).collect()}
    assert set(got) == {"dept", "loc", "ft", ""}
    dept = got["dept"]
    assert (dept["line_count"], dept["person_count"], dept["value_count"], dept["repeated_lines"]) == (3, 3, 3, 2)
    assert dept["example_values"] == ["Fleet", "HR"]
    assert got["ft"]["example_values"] == ["YES"]
    assert got[""]["example_values"] == ["bare value"]
    first = {(r["source_file"], r["source_line"]): r["dept"] for r in notes_fields(df).collect()}
    assert first[("f1", 2)] == "HR" and first[("f2", 3)] == "Fleet"


def test_append_compares_whole_rows_including_nulls(spark):
    from coverlake.operators.versions import not_stored
    schema = "a long, b string, c date"
    stored = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "y", dt.date(2023, 1, 1))], schema)
    new = spark.createDataFrame([(1, None, None), (2, "x", dt.date(2023, 1, 1)), (4, None, None)], schema)
    got = sorted(tuple(r) for r in not_stored(new, stored).collect())
    assert got == [(2, "x", dt.date(2023, 1, 1)), (4, None, None)]


def test_a_service_is_asked_once_per_key_and_attempt(spark, scratch):
    keys = spark.createDataFrame([("E1",), ("E2",), ("E3",), ("E4",)], "company_ein string")

    def fetch(key, attempt):
        # A made-up service that counts its calls: E1 times out once, E2 sends a damaged answer, E3 takes its task down once.
        first_run = not os.path.exists(f"{scratch}/{key}-{attempt}")
        with open(f"{scratch}/{key}-{attempt}", "a") as calls:
            calls.write("x")
        if (key, attempt) == ("E1", 1):
            raise TimeoutError
        if (key, attempt) == ("E2", 1):
            return 200, "{damaged"
        if (key, attempt, first_run) == ("E3", 1, True):
            raise SystemExit(1)
        return 200, json.dumps({"industry": f"{key}-{attempt}"})

    notes = f"{scratch}/notes"
    run = enrich.fetch_with_retries(fetch, sleep=lambda s: None, notes=enrich.CallNotes(notes))
    batch = keys.toPandas()
    with pytest.raises(SystemExit):
        list(run([batch]))
    rows = enrich.enrich_with_service(keys, fetch, sleep=lambda s: None, notes=notes).collect()
    assert {r["company_ein"]: (r["industry"], r["attempts_made"]) for r in rows} == {
        "E1": ("E1-2", 2), "E2": ("E2-2", 2), "E3": ("E3-2", 2), "E4": ("E4-1", 1)}
    calls = [n for n in os.listdir(scratch) if n.startswith("E")]
    assert len(calls) == 7 and all(os.path.getsize(f"{scratch}/{n}") == 1 for n in calls)


def test_a_live_run_can_stop_at_any_write(spark, scratch, monkeypatch):
    folder = write_feeds(spark, scratch, [emp(1, ein="E1"), emp(2, ein="E2", email="bad")])
    batch = spark.read.parquet(f"{folder}/employees.parquet")
    calls = f"{scratch}/calls"
    os.makedirs(calls)

    def fetch(key, attempt):  # a made-up service that counts its calls
        with open(f"{calls}/{key}", "a") as seen:
            seen.write("x")
        return 200, json.dumps({"industry": "Retail"})

    def job():
        return etl.EmployeeEtlJob(spark, f"{scratch}/state", spark.read.parquet(f"{folder}/domain_lookup.parquet"), service=fetch)

    for target, name in ((etl, "write_csv_report"), (etl.VersionedTable, "append"), (etl.RunLog, "save")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            def stop(*args, **kwargs):
                raise KeyboardInterrupt
            patch.setattr(target, name, stop)
            job().run(batch, 1)
        assert job().pending([1]) == [1] and job().runs.marks() == {}
    assert job().run(batch, 1) == {"batch_id": 1, "rows_read": 2, "rows_in": 2, "errors": 1, "rows_stored": 2}
    assert {r["industry"] for r in job().clean.read().collect()} == {"Retail"}
    assert [os.path.getsize(f"{calls}/{n}") for n in sorted(os.listdir(calls))] == [1, 1]
    assert job().pending([1]) == [] and job().runs.marks() == {"employees": dt.date(2023, 1, 10)}
