"""CSV and JSON file connectors on made-up files."""

import json
import os

import pytest
from pyspark.sql import types as T

from coverlake.sources import files


def write(folder, name, text):
    """Write a made-up file (some deliberately malformed) for the test."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_read_csv_with_schema_and_tokens(spark, scratch):
    folder = write(os.path.join(scratch, "a"), "plans.csv",
                   'company_ein,plan type,carrier_name,start_date,end_date\n'
                   'E1,Medical,"Acme, Inc",2023-01-01,2023-02-30\n\n,,,,\nE2,NA,B,2023-03-01,NA\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ["company_ein", "plan_type", "carrier_name"]] +
                          [T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
    rows = files.read_csv(spark, folder, schema, null_tokens=["NA"]).collect()
    assert sorted((r["company_ein"], r["plan_type"], r["carrier_name"], str(r["start_date"]), r["end_date"])
                  for r in rows) == [("E1", "Medical", "Acme, Inc", "2023-01-01", None),
                                     ("E2", None, "B", "2023-03-01", None)]


def test_read_csv_rejects_or_quarantines(spark, scratch):
    folder = write(os.path.join(scratch, "b"), "x.csv", "a,b\n1,2\n3\n4,5,6\n7,8\n")
    with pytest.raises(files.MalformedFile):
        files.read_csv(spark, folder)
    rows, bad = files.read_csv(spark, folder, on_malformed="quarantine")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2), (7, 8)]
    assert sorted((r["line_no"], r["found_fields"]) for r in bad.collect()) == [(3, 1), (4, 3)]
    dup = write(os.path.join(scratch, "c"), "y.csv", "a b,a-b\n1,2\n")
    with pytest.raises(files.MalformedFile):
        files.read_csv(spark, dup)


def test_inferred_types(spark, scratch):
    folder = write(os.path.join(scratch, "d"), "z.csv", "n,x,t\n1,2.5,a\n2,,b\n,3,\n")
    df = files.read_csv(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]


def test_json_lookup_and_record(spark, scratch):
    folder = os.path.join(scratch, "j")
    write(folder, "lookup.json", json.dumps({"a.example": "E1", "b.example": "E2"}, indent=2))
    got = sorted(tuple(r) for r in files.read_json_lookup(spark, os.path.join(folder, "lookup.json")).collect())
    assert got == [("a.example", "E1"), ("b.example", "E2")]
    write(folder, "api.json", json.dumps({"status": "ok", "data": {"industry": "Retail", "revenue": "5M"}}, indent=2))
    rec = files.read_json_record(spark, os.path.join(folder, "api.json"), "data").first()
    assert (rec["industry"], rec["revenue"]) == ("Retail", "5M")


CLAIMS = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("cost", T.DecimalType(9, 2))])


def test_a_loaded_csv_file_returns_every_value(spark, scratch):
    tables = files.ReleasedTables(spark, f"{scratch}/tables")
    notes = ["a\nb", 'say "hi"', "c\rd", " padded ", None, "a,b", "é\r\nß", "NA", '"', "\\", '\\"', "#x", "\t", "plain", "plain"]
    rows = [(i, n, "2023-02-28" if i % 2 else None, "-1.50") for i, n in enumerate(notes)]
    for name, some in (("spanning", rows), ("simple", [r for r in rows if not r[1] or not set(r[1]) & set("\n\r")])):
        spark.createDataFrame(some, "id int, note string, day string, cost string").coalesce(1).write.csv(
            f"{scratch}/{name}", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        loaded = files.load_csv(spark, f"{scratch}/{name}", CLAIMS, tables, "claims")
        assert sorted((r.id, r.note, r.day and str(r.day), str(r.cost)) for r in loaded.collect()) == some
        assert loaded.schema == CLAIMS


@pytest.mark.parametrize("text", ["id,note,day,cost\n", "id,note,day,cost\n1,a,2023-01-01\n", "id,note,day,cost\n1,a,2023-01-01,1,2\n",
                                  "id,day,note,cost\n1,a,2023-01-01,1\n", "id,note,day,cost\nx,a,2023-01-01,1\n",
                                  'id,note,day,cost\n1,"a\nb",2023-01-01\n', "id,note,day,cost\n,,,\n"])
def test_a_refused_csv_file_leaves_the_old_table(spark, scratch, text):
    tables = files.ReleasedTables(spark, f"{scratch}/tables")
    files.load_csv(spark, write(f"{scratch}/good", "a.csv", "id,note,day,cost\n1,a,2023-01-01,1\n"), CLAIMS, tables, "claims")
    with pytest.raises(files.MalformedFile):
        files.load_csv(spark, write(f"{scratch}/bad", "a.csv", text), CLAIMS, tables, "claims")
    assert tables.read("claims").count() == 1


def test_read_csv_keeps_line_breaks_inside_quotes(spark, scratch):
    folder = write(f"{scratch}/breaks", "a.csv", 'id,note\n1,"first\nsecond"\n2,b\n')
    assert sorted(map(tuple, files.read_csv(spark, folder).collect())) == [(1, "first\nsecond"), (2, "b")]
