"""Roster queries: de-duplication, current rows, notes fields, standard forms,
domain mismatches, attribute history, identity clusters, the employee fact,
repaired headcounts and the employer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.dates import month_start, parse_iso_date, strip_ws, utc_date
from coverlake.functions.text import email_domain, empty_to_null
from coverlake.operators import cleaning, enrich
from coverlake.operators import intervals as iv
from coverlake.operators import timeseries as ts
from coverlake.operators.graph import connected_components
from coverlake.operators.reconcile import reconcile_counts
from coverlake.operators.versions import change_history, current_claims, latest_per_key
from coverlake.sources.tables import read_table

FILE_ORDER = ["batch_id", "source_file", "source_line"]
BUSINESS = ["person_id", "full_name", "title", "email", "company_ein", "start_date", "notes"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered line: copies of a line are identical, so any one stands for all."""
    return read_table(spark, folder, "employees").dropDuplicates(["source_file", "source_line"])


def employee_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating another row's business columns dropped, keeping the first in file order."""
    emp = read_table(spark, folder, "employees")
    kept = cleaning.first_in_order(emp, BUSINESS, FILE_ORDER)
    return kept.select("source_file", "source_line", "batch_id", *BUSINESS)


def employee_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per person: the values of its last delivered row."""
    emp = read_table(spark, folder, "employees")
    cols = ["full_name", "title", "email", "company_ein", "start_date", "notes", "batch_id"]
    return latest_per_key(emp, "person_id", FILE_ORDER, cols).select("person_id", *cols)


def notes_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Department, location and full-time flag parsed from the free-text notes."""
    return cleaning.notes_fields(_lines(spark, folder))


def notes_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every key found in the roster notes with its line, person and value counts and example values.

    Shows which fields the free text carries beyond the ones already
    extracted, and how consistently they are written.
    """
    return cleaning.note_key_catalog(_lines(spark, folder), ["source_file", "source_line"])


def employee_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standard forms of email, employer ID and title for every delivered line."""
    return cleaning.standardize_roster(_lines(spark, folder))


def domain_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose stated employer differs from the employer registered for their email domain."""
    lines = _lines(spark, folder).withColumn("email_domain", email_domain("email"))
    lookup = read_table(spark, folder, "domain_lookup").select(
        F.col("domain").alias("email_domain"), F.col("company_ein").alias("domain_ein"))
    joined = lines.filter(F.col("company_ein").isNotNull() & (F.col("company_ein") != "")).join(lookup, "email_domain")
    return joined.filter(F.col("company_ein") != F.col("domain_ein")).select(
        "source_file", "source_line", "person_id", "company_ein", "email_domain", "domain_ein")


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of each person's attributes, with validity times."""
    emp = read_table(spark, folder, "employees")
    tracked = ["full_name", "title", "email", "company_ein", "start_date"]
    return change_history(emp, "person_id", FILE_ORDER, tracked, "loaded_at")


def employee_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Person IDs grouped transitively by shared normalised emails."""
    emp = read_table(spark, folder, "employees")
    email = F.lower(strip_ws("email"))
    links = emp.select("person_id", F.when(F.instr(email, "@") > 0, email).alias("email"))
    comp = connected_components(links, "person_id", "email")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "person_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def _current_people(spark: SparkSession, folder: str) -> DataFrame:
    """Last row per person with the employer repaired from the email domain where missing."""
    emp = read_table(spark, folder, "employees")
    cols = ["full_name", "title", "email", "company_ein", "start_date"]
    last = latest_per_key(emp, "person_id", FILE_ORDER, cols)
    last = last.withColumn("company_ein", empty_to_null("company_ein"))
    return cleaning.infer_from_domain(last, read_table(spark, folder, "domain_lookup"))


def employee_fact(people: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """The employee fact over current people whose employer is repaired, with tenures as of the day ``as_of``."""
    dated = people.withColumn("start_date", parse_iso_date("start_date"))
    out = enrich.attach_attributes(dated, enrich.enrich_keys(dated, responses))
    return out.select("person_id", "full_name", "title", "email", "company_ein", "start_date",
                      F.datediff(as_of, F.col("start_date")).alias("tenure_days"), *enrich.ATTRIBUTE_NAMES)


def fct_employees(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per person with repaired employer, hire date, tenure and employer attributes."""
    as_of = utc_date(read_table(spark, folder, "employees").select(F.max("loaded_at")).scalar())
    return employee_fact(_current_people(spark, folder), read_table(spark, folder, "enrich_responses"), as_of)


def roster_mismatch_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Expected headcount against distinct current people per repaired employer."""
    people = _current_people(spark, folder)
    observed = people.filter(F.col("company_ein").isNotNull()).groupBy("company_ein").agg(
        F.count(F.lit(1)).alias("observed"))
    return reconcile_counts(observed, read_table(spark, folder, "headcount_targets"))


def employer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every known employer with its domains, expected headcount and enrichment attributes."""
    lookup = read_table(spark, folder, "domain_lookup")
    targets = read_table(spark, folder, "headcount_targets")
    responses = read_table(spark, folder, "enrich_responses")
    keys = (lookup.select("company_ein").unionByName(targets.select("company_ein"))
            .unionByName(responses.select("company_ein")).filter(F.col("company_ein").isNotNull()).distinct())
    domains = lookup.groupBy("company_ein").agg(F.array_sort(F.collect_list("domain")).alias("domains"))
    attrs = enrich.first_success(responses)
    out = keys.join(domains, "company_ein", "left").join(targets, "company_ein", "left").join(
        attrs, "company_ein", "left")
    return out.select("company_ein", F.coalesce(F.col("domains"), F.array().cast("array<string>")).alias("domains"),
                      "expected", *enrich.ATTRIBUTE_NAMES)


def enrichment_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Employers none of whose first three attempts succeeded, with the status of their last attempt."""
    r = read_table(spark, folder, "enrich_responses")
    early = F.col("attempt").between(1, 3)
    out = r.groupBy("company_ein").agg(
        F.count(F.when(early, 1)).alias("attempts"),
        F.max(F.struct("attempt", "status")).getField("status").alias("last_status"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max(F.when(early & (F.col("status") == 200), 1).otherwise(0)).alias("_ok"))
    return out.filter(F.col("_ok") == 0).select("company_ein", "attempts", "last_status", "statuses")


def coverage_at_hire(spark: SparkSession, folder: str, plan_type: str = "Medical") -> DataFrame:
    """Whether each current person's employer had a valid plan of ``plan_type`` on the hire date.

    People are taken by their last row in file order, with the employer
    repaired from the email domain. Plans in force are counted once per
    company and hire date, by a sweep over plan starts and ends, and then
    joined back to the people. Someone without an employer or a readable hire
    date has no count and the status ``unknown``.
    """
    people = _current_people(spark, folder).withColumn("start_date", parse_iso_date("start_date"))
    known = F.col("company_ein").isNotNull() & F.col("start_date").isNotNull()
    points = people.filter(known).select("company_ein", F.lit(plan_type).alias("plan_type"), "start_date").distinct()
    valid = iv.valid_plans(read_table(spark, folder, "plans")).filter(F.col("plan_type") == plan_type)
    active = iv.active_count_at(valid, points, iv.PLAN_KEYS, "start_date", start="start_date", end="end_date")
    status = (F.when(~known, "unknown").when(F.col("active") > 0, "covered").when(F.col("key_has_interval"), "not covered on date")
              .otherwise("no plan"))
    return people.join(active, ["company_ein", "start_date"], "left").select("person_id", "company_ein", "start_date", F.col("active").alias("plans_in_force"),
                         status.alias("status"))


def covered_member_months(spark: SparkSession, folder: str) -> DataFrame:
    """Members, claims and cost per company, plan type and covered month.

    A covered month is a calendar month in which a valid plan of the type is
    in force on at least one day. Its members are the company's current
    people (employer repaired from the email domain) hired on or before the
    month's last day; months without members are left out. Claims are the
    current versions of that type serviced in the month.

    Members per month are a running sum of hires per company over the months
    it has hires or coverage in, so the window is bounded by the calendar and
    no person is paired with months; claims are totalled per company, type
    and month before they meet the coverage months.
    """
    plans = iv.valid_plans(read_table(spark, folder, "plans"))
    covered = plans.select("company_ein", "plan_type", F.explode(F.sequence(
        month_start("start_date"), month_start("end_date"), F.expr("INTERVAL 1 MONTH"))).alias("month")).distinct()

    people = _current_people(spark, folder).withColumn("hired", parse_iso_date("start_date"))
    hires = (people.filter(F.col("company_ein").isNotNull() & F.col("hired").isNotNull())
             .groupBy("company_ein", month_start("hired").alias("month")).agg(F.count(F.lit(1)).alias("hires")))
    calendar = covered.select("company_ein", "month", F.lit(0).cast("bigint").alias("hires"))
    by_month = hires.unionByName(calendar).groupBy("company_ein", "month").agg(F.sum("hires").alias("hires"))
    running = Window.partitionBy("company_ein").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    members = by_month.select("company_ein", "month", F.sum("hires").over(running).cast("bigint").alias("members"))
    counted = covered.join(members, ["company_ein", "month"]).filter(F.col("members") > 0)

    cur = current_claims(read_table(spark, folder, "claims")).filter(
        F.col("company_ein").isNotNull() & F.col("claim_type").isNotNull() & F.col("service_date").isNotNull())
    monthly = cur.groupBy("company_ein", F.col("claim_type").alias("plan_type"),
                          month_start("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("amount").cast(ts.MONEY_SUM).alias("total_amount"))
    joined = counted.join(monthly, ["company_ein", "plan_type", "month"], "left")
    return joined.select(
        "company_ein", "plan_type", "month", "members",
        F.coalesce(F.col("claim_count"), F.lit(0)).alias("claim_count"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast(ts.MONEY_SUM)).alias("total_amount"),
        (F.coalesce(F.col("total_amount"), F.lit(0)).cast("double") / F.col("members").cast("double"))
        .alias("cost_per_member"))


def claims_per_covered_member(spark: SparkSession, folder: str) -> DataFrame:
    """Claim cost per covered employee-month, per company and plan type, over every covered month.

    The monthly rows of :func:`covered_member_months` summed per company and
    plan type; the cost is the total divided by the member-months.
    """
    monthly = covered_member_months(spark, folder)
    out = monthly.groupBy("company_ein", "plan_type").agg(
        F.count(F.lit(1)).alias("covered_months"),
        F.sum("members").cast("bigint").alias("member_months"),
        F.sum("claim_count").cast("bigint").alias("claim_count"),
        F.sum("total_amount").cast(ts.MONEY_SUM).alias("total_amount"))
    return out.withColumn("cost_per_member_month",
                          F.col("total_amount").cast("double") / F.col("member_months").cast("double"))


def roster_mismatch_causes(spark: SparkSession, folder: str) -> DataFrame:
    """How far re-sent people, people now elsewhere and missing employers explain each roster mismatch."""
    emp = read_table(spark, folder, "employees")
    now = _current_people(spark, folder).filter(F.col("company_ein").isNotNull()).select("company_ein", "person_id", F.lit(1).alias("counted"))
    # One row per employer and person, whether named in a roster row, counted now, or both.
    stated = emp.filter(F.col("company_ein").isNotNull()).groupBy("company_ein", "person_id").agg(F.count(F.lit(1)).alias("rows"))
    pairs = stated.join(now, ["company_ein", "person_id"], "full")
    sums = pairs.groupBy("company_ein").agg(
        F.sum("rows").alias("observed"), (F.sum("rows") - F.count("rows")).alias("repeated_rows"),
        F.count_if(F.col("counted").isNull()).alias("moved_people"), F.count_if(F.col("rows").isNull()).alias("repaired_people"),
        F.count("counted").alias("people"))
    return read_table(spark, folder, "headcount_targets").join(sums, "company_ein", "left").select(
        "company_ein", "expected", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
            "observed", "repeated_rows", "moved_people", "repaired_people", "people")])


def industry_cost_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each employer's claim cost per person beside the median of its industry.

    Employers are ranked by cost within their industry; the one or two in the
    middle give the exact median.
    """
    people = fct_employees(spark, folder).filter("company_ein IS NOT NULL AND industry IS NOT NULL").groupBy("company_ein", "industry").agg(
        F.count(F.lit(1)).alias("people"))
    costs = current_claims(read_table(spark, folder, "claims")).groupBy("company_ein").agg(F.sum("amount").cast(ts.MONEY_SUM).alias("cost"))
    cost = F.coalesce("cost", F.lit(0)).cast(ts.MONEY_SUM)
    rows = people.join(costs, "company_ein", "left").select(
        "company_ein", "industry", "people", cost.alias("claim_cost"), (cost.cast("double") / F.col("people")).alias("cost_per_person"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("industry").orderBy("cost_per_person")))
    sizes = rows.groupBy("industry").agg(F.count(F.lit(1)).alias("industry_employers"))
    middle = F.abs(2 * F.col("rank") - F.col("industry_employers") - 1) <= 1
    medians = ranked.join(sizes, "industry").filter(middle).groupBy("industry", "industry_employers").agg(
        F.avg("cost_per_person").alias("industry_median"))
    return rows.join(medians, "industry").select(
        "company_ein", "industry", "people", "claim_cost", "cost_per_person", "industry_employers", "industry_median",
        F.when(F.col("industry_median") > 0, F.col("cost_per_person") / F.col("industry_median")).alias("ratio_to_median"))
