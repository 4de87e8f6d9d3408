"""One call from the raw CSV files to everything the library makes of them.

The feeds are parsed and staged first and published together, so a run that
fails while loading leaves all old tables. Reports and the employee ETL then
read the tables just published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators import intervals as iv
from coverlake.operators.enrich import Fetch
from coverlake.operators.quality import rule_flags
from coverlake.operators.reconcile import group_counts, reconcile_counts
from coverlake.operators.timeseries import find_spikes
from coverlake.plans.claims import SPIKE_COLUMNS
from coverlake.plans.etl import EmployeeEtlJob
from coverlake.sources import feeds
from coverlake.sources.releases import ReleasedTables
from coverlake.sources.sinks import write_csv_report
from coverlake.sources.tables import FEED_COLUMNS


def arrived_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of ``folder`` as a feed table. File names begin with their feed: ``plans``, ``claims`` or ``employees``.

    Files are numbered by a hash of their path, which stays the same when others arrive.
    """
    text = spark.read.text(f"{folder.rstrip('/')}/*.csv", wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    source = F.regexp_extract("file_name", f"^({'|'.join(FEED_COLUMNS)})", 1)
    return text.select(F.xxhash64("path").alias("file_id"), source.alias("source"), "file_name", "body").filter(F.col("source") != "")


def load_files(files: DataFrame, tables: ReleasedTables) -> None:
    """Store the loadable rows of each feed, all malformed lines and the stitched coverage periods.

    All of them are staged before any is published. A feed none of whose files
    may be loaded keeps its old table.
    """
    staged, files = {}, feeds.spread(files)
    for name, rows in (("plans", feeds.typed_plans(files)), ("claims", feeds.typed_claims(files)), ("employees", feeds.typed_employees(files))):
        path = tables.stage(name, rows)
        if not tables.exists(name) or not files.sparkSession.read.parquet(path).isEmpty():
            staged[name] = path
    staged["malformed_lines"] = tables.stage("malformed_lines", feeds.quarantined(files))
    if "plans" in staged:
        staged["coverage_periods"] = tables.stage("coverage_periods", iv.stitch(files.sparkSession.read.parquet(staged["plans"])))
    tables.publish(staged)


def run_from_files(files: DataFrame, targets: DataFrame, lookup: DataFrame, service: Fetch, out: str, run_id: int = 1,
                   **service_options) -> DataFrame:
    """Load ``files``, write the reports, run the employee ETL and return one row per employer.

    ``out`` receives ``tables`` (see :func:`load_files`), the reports ``gaps``,
    ``spikes`` and ``roster`` as CSV files with headers, and ``roster-etl``: the
    validation errors, the clean table and, last, the marks. Attributes of
    employers are asked from ``service`` during the run.

    A second run over the same ``out`` replaces tables and reports, and adds new roster rows to the clean table.
    """
    spark, out = files.sparkSession, out.rstrip("/")
    tables = ReleasedTables(spark, f"{out}/tables")
    load_files(files, tables)
    plans, claims, roster = (tables.read(name) for name in ("plans", "claims", "employees"))

    gaps, spikes = iv.find_gaps(plans), find_spikes(claims).select(*SPIKE_COLUMNS)
    observed = group_counts(roster)
    mismatch = reconcile_counts(observed, targets)
    write_csv_report(gaps.drop("plan_type"), f"{out}/gaps")
    write_csv_report(spikes, f"{out}/spikes", ["company_ein", "window_end"])
    write_csv_report(mismatch, f"{out}/roster", ["company_name"])

    in_file_order = roster.select(F.col("file_id").alias("batch_id"), F.lit("").alias("source_file"), F.col("line_no").alias("source_line"),
                                  *FEED_COLUMNS["employees"])
    job = EmployeeEtlJob(spark, f"{out}/roster-etl", lookup, service=service, **service_options)
    job.run(in_file_order, run_id, plans=plans, claims=claims)
    clean = job.clean.read()

    fails = reduce(lambda a, b: a | b, [failed for _, failed in rule_flags()])
    people = clean.filter(F.col("company_ein").isNotNull()).groupBy("company_ein").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_if(fails).alias("invalid_rows"), F.max("industry").alias("industry"))
    known = [t.select("company_ein") for t in (targets, plans, claims, people)]
    companies = reduce(DataFrame.unionByName, known).filter(F.col("company_ein").isNotNull()).distinct()
    counted = (companies.join(group_counts(gaps, name="gap_count"), "company_ein", "left")
               .join(group_counts(spikes, name="spike_count"), "company_ein", "left")
               .join(observed, "company_ein", "left").join(people, "company_ein", "left")
               .join(mismatch.select(F.col("company_name").alias("company_ein"), "expected", "severity"), "company_ein", "left"))
    return counted.select("company_ein", *[c if c in ("expected", "severity", "industry") else F.coalesce(c, F.lit(0)).alias(c) for c in (
        "gap_count", "spike_count", "expected", "observed", "severity", "clean_rows", "invalid_rows", "industry")])
