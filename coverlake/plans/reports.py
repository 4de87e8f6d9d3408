"""The three benefits reports (gaps, spikes, roster) and the job that loads
the feeds, writes the reports and then starts the employee ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.reconcile import group_counts, reconcile_counts
from coverlake.plans import claims as claim_queries
from coverlake.plans import coverage
from coverlake.sources.sinks import VersionedTable, write_csv_report
from coverlake.sources.tables import SCHEMAS, read_table


def roster_mismatch(spark: SparkSession, folder: str, bands: str = "original") -> DataFrame:
    """Expected headcount against raw employee rows per company, graded by deviation."""
    observed = group_counts(read_table(spark, folder, "employees"))
    return reconcile_counts(observed, read_table(spark, folder, "headcount_targets"), bands=bands)


def roster_mismatch_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """The roster report with bands that leave no hole between 49 and 50 percent."""
    return roster_mismatch(spark, folder, bands="contiguous")


REPORTS = {
    "gaps": (coverage.plan_gaps, None),
    "spikes": (claim_queries.claim_spikes, ["company_ein", "window_end"]),
    "roster": (roster_mismatch, ["company_name"]),
}


def load_feeds(spark: SparkSession, folder: str, store: str,
               names=("plans", "claims", "employees", "headcount_targets")) -> dict[str, DataFrame]:
    """Load each input as a named table, replacing the previous version.

    Every input is checked first: one that fails to read, or whose columns
    differ from the declared schema, raises before any table is written, so
    all previous versions stay.
    Plan dates are normalised on the way in: an inverted or open period is kept
    as delivered and simply never counts as coverage.
    """
    for name in names:
        actual = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema.fieldNames()
        expected = SCHEMAS[name].fieldNames()
        if actual != expected:
            raise ValueError(f"{name}: columns {actual} differ from {expected}")
    loaded = {}
    for name in names:
        table = VersionedTable(spark, f"{store}/{name}", SCHEMAS[name])
        table.replace(read_table(spark, folder, name))
        loaded[name] = table.read()
    return loaded


def benefits_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the gap, spike and roster reports computed over one input."""
    frames = [fn(spark, folder).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("report"), "row_count") for name, (fn, _) in REPORTS.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def run_reports(spark: SparkSession, folder: str, out: str, then_etl=None) -> dict[str, int]:
    """The reporting job: load the feeds into a store, write the three CSV reports, then run the ETL.

    ``out`` receives ``tables/`` (the loaded inputs) and one CSV folder per
    report. ``then_etl`` is called with no arguments after the reports.
    """
    store = f"{out.rstrip('/')}/tables"
    load_feeds(spark, folder, store)
    counts = {}
    for name, (fn, sort_by) in REPORTS.items():
        df = fn(spark, folder)
        write_csv_report(df, f"{out.rstrip('/')}/{name}", sort_by)
        counts[name] = spark.read.option("header", True).csv(f"{out.rstrip('/')}/{name}").count()
    if then_etl is not None:
        then_etl()
    return counts
