"""Who was employed when: headcounts, retention, eligibility for coverage, yearly cost drivers and standing roster errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.dates import each_month, month_start, parse_iso_date, utc_date
from coverlake.operators import intervals as iv
from coverlake.operators.quality import ROSTER_RULES
from coverlake.operators.timeseries import MONEY_SUM
from coverlake.operators.versions import current_claims, latest_per_key
from coverlake.plans.roster import FILE_ORDER, fct_employees
from coverlake.sources.tables import read_table


def employment(spark: SparkSession, folder: str) -> DataFrame:
    """Current people with an employer and a hire date, and ``left_on``: their last day, NULL while employed.

    The latest notice counts. One without a day withdraws earlier notices, and
    one before the hire date ended an earlier job.
    """
    people = fct_employees(spark, folder).filter(F.col("company_ein").isNotNull() & F.col("start_date").isNotNull())
    notices = latest_per_key(read_table(spark, folder, "terminations"), "person_id", ["loaded_at", "last_day"], ["last_day"])
    left_on = F.when(F.col("last_day") >= F.col("start_date"), F.col("last_day"))
    return people.join(notices, "person_id", "left").select("person_id", "company_ein", "industry", "start_date", left_on.alias("left_on"))


def roster_date(spark: SparkSession, folder: str):
    """The day of the latest roster load."""
    return utc_date(read_table(spark, folder, "employees").select(F.max("loaded_at")).scalar())


def monthly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """People hired, people who left and people employed at month-end, per employer and finished month.

    Changes are summed per employer and month before they are accumulated, so a
    window holds one row per month.
    """
    people = employment(spark, folder)
    changes = people.select("company_ein", F.explode(F.array(
        F.struct(month_start("start_date").alias("month"), F.lit(1).alias("hired"), F.lit(0).alias("left")),
        F.struct(month_start("left_on").alias("month"), F.lit(0).alias("hired"), F.lit(1).alias("left")))).alias("c")).filter("c.month IS NOT NULL")
    monthly = changes.groupBy("company_ein", "c.month").agg(F.sum("c.hired").alias("hires"), F.sum("c.left").alias("leavers"))
    last = F.date_sub(F.trunc(roster_date(spark, folder), "month"), 1)  # the last day of the last finished month
    span = monthly.filter("hires > 0").groupBy("company_ein").agg(F.min("month").alias("first"), last.alias("last")).filter("first <= last")
    calendar = span.select("company_ein", F.explode(each_month("first", F.trunc("last", "month"))).alias("month"))
    so_far = Window.partitionBy("company_ein").orderBy("month")
    hires, leavers = (F.coalesce(c, F.lit(0)) for c in ("hires", "leavers"))
    return calendar.join(monthly, ["company_ein", "month"], "left").select(
        "company_ein", "month", hires.alias("hires"), leavers.alias("leavers"), F.sum(hires - leavers).over(so_far).alias("headcount"))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The Kaplan-Meier estimate of how many people stay longer than each tenure, per industry.

    People are counted per industry and tenure before the windows, which hold one row per day of tenure.
    """
    people, as_of = employment(spark, folder).withColumn("as_of", roster_date(spark, folder)), F.col("as_of")
    gone = F.coalesce(F.col("left_on") <= as_of, F.lit(False))
    tenure = F.datediff(F.when(gone, F.col("left_on")).otherwise(as_of), "start_date")
    counts = people.filter(F.col("start_date") <= as_of).groupBy("industry", tenure.alias("tenure_days")).agg(
        F.count_if(gone).alias("leavers"), F.count(F.lit(1)).alias("people"))
    longest_first = Window.partitionBy("industry").orderBy(F.desc("tenure_days"))
    steps = counts.withColumn("at_risk", F.sum("people").over(longest_first)).filter("leavers > 0")
    stay = F.sum(F.when(F.col("leavers") < F.col("at_risk"), F.log(1 - F.col("leavers") / F.col("at_risk"))))
    so_far = Window.partitionBy("industry").orderBy("tenure_days")
    # Everyone at risk can leave only at the longest tenure.
    retained = F.when(F.col("leavers") == F.col("at_risk"), 0.0).otherwise(F.exp(stay.over(so_far)))
    return steps.select("industry", "tenure_days", "leavers", "at_risk", retained.alias("retained"))


def member_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Which people can be covered, by which plan type and carrier, from when until when."""
    periods = iv.stitch(read_table(spark, folder, "plans")).withColumnsRenamed({"start_date": "covered_from", "end_date": "covered_to"})
    people = employment(spark, folder).select("person_id", "company_ein", "start_date", "left_on")
    eligible = people.join(periods, "company_ein").select(
        "person_id", "company_ein", "plan_type", "carrier_name", F.greatest("start_date", "covered_from").alias("eligible_from"),
        F.least("left_on", "covered_to").alias("eligible_to"))  # least() leaves out a missing last day
    return eligible.filter("eligible_from <= eligible_to")


def write_eligibility_lists(eligible: DataFrame, path: str) -> None:
    """A CSV list for each carrier in its own folder ``carrier=NAME`` of ``path``, with a header, by company and person."""
    rows = eligible.withColumn("carrier", F.col("carrier_name")).repartition("carrier", "company_ein")
    rows.sortWithinPartitions("carrier", "company_ein", "person_id").write.mode("overwrite").partitionBy("carrier").csv(path, header=True, escape='"')


def annual_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly change in an employer's claim cost, split into people, claims per person and cost per claim."""
    headcount = monthly_headcount(spark, folder)
    years = headcount.groupBy("company_ein", F.year("month").alias("year")).agg(
        F.sum("headcount").alias("months"), F.max(F.month("month")).alias("last_month"))
    claims = current_claims(read_table(spark, folder, "claims")).filter("amount IS NOT NULL")
    costs = claims.groupBy("company_ein", F.year("service_date").alias("year")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("cost"), F.count(F.lit(1)).alias("claims"))
    both = years.join(costs, ["company_ein", "year"]).filter("cost > 0 AND months > 0")
    before = both.select("company_ein", (F.col("year") + 1).alias("year"), *[F.col(c).alias(f"prev_{c}") for c in ("months", "cost", "claims")])

    def ratio(value):
        return value("").cast("double") / value("prev_").cast("double")

    cost_ratio, people_ratio, claim_ratio = (ratio(lambda p, c=c: F.col(p + c)) for c in ("cost", "months", "claims"))
    return both.filter("last_month = 12").join(before, ["company_ein", "year"]).select(
        "company_ein", "year", F.col("cost").alias("claim_cost"), F.col("prev_cost").alias("prev_claim_cost"), cost_ratio.alias("cost_ratio"),
        people_ratio.alias("people_ratio"), (claim_ratio / people_ratio).alias("use_ratio"), (cost_ratio / claim_ratio).alias("price_ratio"))


def open_roster_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Roster errors that a person's last row still has, with the employer to ask and since when they have stood.

    One aggregate finds each person's last row and last row without the error;
    only failing rows after the latter are then looked at again.
    """
    roster = read_table(spark, folder, "employees").select("person_id", *FILE_ORDER, "loaded_at", F.struct("email", "start_date").alias("raw"),
                                                           "email", parse_iso_date("start_date").alias("start_date"))
    order = F.struct(*FILE_ORDER)
    checks = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(reason).alias("error_reason"), fails().alias("fails"),
                                F.col(f"raw.{field}").alias("value")) for field, fails, reason in ROSTER_RULES])
    rows = roster.select("person_id", order.alias("place"), "loaded_at", F.inline(checks))
    latest = rows.groupBy("person_id", "field").agg(
        F.max(F.struct("place", "fails", "error_reason", "value")).alias("last"), F.max(F.when(~F.col("fails"), F.col("place"))).alias("last_right"))
    standing = latest.filter("last.fails").select("person_id", "field", "last.error_reason", "last.value", "last_right")
    run = rows.filter("fails").select("person_id", "field", "place", "loaded_at").join(standing, ["person_id", "field"]).filter(
        "last_right IS NULL OR place > last_right")
    # Each of these columns has one value per person and field.
    errors = run.groupBy("person_id", "field", "error_reason", "value").agg(
        F.min(F.struct("place", "loaded_at")).getField("loaded_at").alias("open_since"),
        F.count_distinct("place.source_file", "place.source_line").alias("deliveries"))
    employers = fct_employees(spark, folder).select("person_id", "company_ein")
    return errors.join(employers, "person_id").select("company_ein", "person_id", "field", "error_reason", "value", "open_since", "deliveries")
