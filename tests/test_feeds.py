"""CSV feed rules on made-up file bodies: headers, rejection reasons, quoting and inference."""

import datetime as dt

from coverlake.functions.text import normalize_name
from coverlake.sources import feeds
from coverlake.sources.tables import SCHEMAS

AT = dt.datetime(2023, 1, 1)


def files(spark, bodies):
    """Feed files built from made-up, partly malformed CSV bodies."""
    rows = [(i, src, f"file{i}.csv", AT, body) for i, (src, body) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["feed_files"])


def test_header_names(spark):
    df = spark.createDataFrame([("plan type",), ("cost ($)",), ("année",), ("a-b",)], "n string")
    assert [r[0] for r in df.select(normalize_name("n")).collect()] == ["plan_type", "cost_", "année", "a_b"]


def test_audit_reasons(spark):
    good = "claim_id,company_ein,service_date,amount,claim_type\n1,E1,2023-01-02,5.00,Medical\n"
    bodies = [
        ("claims", good),
        ("claims", "claim_id,company_ein,service_date,amount,claim_type\n"),
        ("claims", "claim_id,company_ein,service_date,amount,claim_type\n1,E1,2023-01-02\n"),
        ("claims", "claim_id,Company EIN,service date,amount,claim_type\n1,E1,2023-01-02,5.00,Medical"),
        ("claims", "claim_id,company-ein,company ein,amount,claim_type\n1,E1,x,5.00,Medical\n"),
        ("claims", "claim_id,company_ein,service_date,amount,claim_type\n,,,,\n\n"),
    ]
    got = {r["file_id"]: (r["status"], r["reason"], r["data_rows"]) for r in feeds.audit(files(spark, bodies)).collect()}
    assert got == {1: ("loaded", None, 1), 2: ("rejected", "no data rows", 0), 3: ("rejected", "ragged row", 1),
                   4: ("rejected", "unexpected columns", 1), 5: ("rejected", "duplicate column", 1), 6: ("rejected", "no data rows", 0)}
    bad = feeds.quarantined(files(spark, bodies)).collect()
    assert [(r["file_id"], r["line_no"], r["expected_fields"], r["found_fields"]) for r in bad] == [(3, 2, 5, 3)]


def test_quoted_fields_and_typed_rows(spark):
    body = ('person_id,full_name,title,email,company_ein,start_date,notes\n'
            '7,"Doe, Jr",Driver,d@e.f,E1, 2023-01-02,"say ""hi"""\n'
            'x,,NA,,,,\n')
    rows = feeds.typed_employees(files(spark, [("employees", body)])).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, 2, 7, "Doe, Jr", "Driver", "d@e.f", "E1", " 2023-01-02", 'say "hi"'),
        (1, 3, None, None, "NA", None, None, None, None)]
    claims = feeds.typed_claims(files(spark, [(
        "claims", "claim_id,company_ein,service_date,amount,claim_type\n1,E1,2023-02-30,1.234,M\n2,E1,2023-02-03,-4.5,M\n")]))
    assert [(r["claim_id"], r["service_date"], r["amount"]) for r in claims.orderBy("line_no").collect()] == [
        (1, None, None), (2, dt.date(2023, 2, 3), -4.5)]


def test_type_inference(spark):
    body = "company_ein,plan_type,carrier_name,start_date,end_date\n1,1,a,2023-01-01,\n2.5,2,b,2023-01-02,\n,3e2,c,,\n"
    got = {r["column_name"]: (r["inferred_type"], r["non_blank"])
           for r in feeds.infer_types(files(spark, [("plans", body)])).filter("source = 'plans'").collect()}
    assert got == {"company_ein": ("real", 2), "plan_type": ("real", 3), "carrier_name": ("text", 3),
                   "start_date": ("text", 2), "end_date": ("text", 0)}


def test_each_file_is_parsed_once(spark):
    """A plan that names the split text twice parses a whole file again, in the worst case for each of its lines."""
    feed = feeds.spread(files(spark, [("claims", "claim_id,company_ein\n1,E1\n")]))
    for rows in (feeds.typed_claims(feed), feeds.quarantined(feed), feeds.audit(feed)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(body") == 1
