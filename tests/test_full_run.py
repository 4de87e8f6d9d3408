"""The job from raw CSV files to all outputs, on a few made-up files."""

import json
import os

import pytest

from coverlake.plans import full_run
from coverlake.sources.releases import ReleasedTables

FILES = {
    "plans-1.csv": "company_ein,plan_type,carrier_name,start_date,end_date\nE1,Medical,Acme,2023-01-01,2023-01-31\n"
                   "E1,Medical,Acme,2023-02-01,2023-02-28\nE1,Medical,Bolt,2023-04-01,2023-04-30\n",
    "claims-1.csv": "claim_id,company_ein,service_date,amount,claim_type\n1,E1,2023-01-05,10.00,Medical\n2,E1,2023-05-05,40.00,Medical\n",
    "claims-2.csv": "claim_id,company_ein,service_date,amount,claim_type\n3,E1\n",
    "employees-1.csv": "person_id,full_name,title,email,company_ein,start_date,notes\n1,A,Cook,a@one.example,E1,2023-01-02,\n"
                       "2,B,,b@one.example,,2023-01-03,\n3,C,,broken,NA,soon,\n",
}


def write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return folder


def service(key, attempt):
    """A made-up enrichment service that knows E1 and times out for others."""
    if key == "E1":
        return 200, json.dumps({"industry": "Retail"})
    raise TimeoutError


def test_one_call_writes_every_output(spark, scratch, monkeypatch):
    targets = spark.createDataFrame([("E1", 1), ("E5", 4)], "company_ein string, expected long")
    lookup = spark.createDataFrame([("one.example", "E1")], "domain string, company_ein string")

    def run(folder, run_id):
        rows = full_run.run_from_files(full_run.arrived_files(spark, folder), targets, lookup, service, f"{scratch}/out", run_id, sleep=lambda s: None)
        return sorted(map(tuple, rows.collect()))

    first = write(f"{scratch}/first", FILES)
    assert run(first, 1) == [("E1", 1, 1, 1, 1, "Low", 2, 0, "Retail"), ("E5", 0, 0, 4, 0, "High", 0, 0, None),
                             ("NA", 0, 0, None, 1, None, 1, 1, None)]
    tables = ReleasedTables(spark, f"{scratch}/out/tables")
    counts = {name: tables.read(name).count() for name in tables.paths()}
    assert counts == {"plans": 3, "claims": 2, "employees": 3, "malformed_lines": 1, "coverage_periods": 2}
    for report, rows in (("gaps", 1), ("spikes", 1), ("roster", 2), ("roster-etl/errors", 2)):
        assert spark.read.csv(f"{scratch}/out/{report}", header=True).count() == rows

    # A feed without a loadable file keeps its old table; a run that fails while loading leaves all of them.
    second = write(f"{scratch}/second", FILES | {
        "plans-1.csv": "company_ein,plan_type\nE1,Medical\n", "claims-1.csv": FILES["claims-1.csv"] + "4,E1,2023-05-06,1,Dental\n"})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stop(files):
            raise KeyboardInterrupt
        patch.setattr(full_run.feeds, "quarantined", stop)
        run(second, 2)
    assert {name: tables.read(name).count() for name in tables.paths()} == counts
    run(second, 2)
    assert {name: tables.read(name).count() for name in tables.paths()} == counts | {"claims": 3, "malformed_lines": 1}
