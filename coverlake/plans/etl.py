"""The employee ETL: repair, type, fill and enrich roster rows into the clean table.

Two ways to run it:

* ``employee_etl`` and the ``batched_*`` functions express a run, or a whole
  sequence of monthly runs, as one Spark plan. The mark in force for a batch
  is the running maximum of the earlier batches' greatest parsed hire date,
  so every batch can be processed in parallel and no run waits on another.
* ``EmployeeEtlJob`` is the operational job: it keeps marks, an append-only
  clean table, the latest validation errors and run metrics in a state
  folder, processes one batch per call, writes data before marks, and
  replays a batch whose marks were not saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.functions.dates import parse_iso_date
from coverlake.operators import cleaning, enrich
from coverlake.operators.quality import column_profile, rule_failures, rule_flags
from coverlake.operators.sequence import dense_positions, fill_nulls
from coverlake.operators.versions import latest_per_key, not_stored
from coverlake.session import cut_lineage, scratch_path
from coverlake.sources.sinks import RunLog, VersionedTable, write_csv_report
from coverlake.sources.tables import read_table

FILE_ORDER = ["batch_id", "source_file", "source_line"]
OUTPUT = ["row_id", "person_id", "full_name", "title", "email", "company_ein", "start_date", "notes",
          "industry", "revenue", "headcount"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("person_id", T.LongType()),
    T.StructField("full_name", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("company_ein", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("notes", T.StringType()),
    T.StructField("industry", T.StringType()), T.StructField("revenue", T.StringType()),
    T.StructField("headcount", T.StringType()),
])
ERROR_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("field", T.StringType()),
                             T.StructField("error_reason", T.StringType())])
ROSTER_STRINGS = ["full_name", "title", "email", "company_ein", "start_date", "notes"]


def positioned_roster(employees: DataFrame, per_batch: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Roster rows with ``row_id`` (file-order position, whole feed or within batch) and blanks as NULL.

    With ``columns``, only these are sorted and stored along.
    """
    if columns:
        employees = employees.select(*FILE_ORDER, *columns)
    rows = dense_positions(employees, FILE_ORDER, group="batch_id" if per_batch else None)
    rows = cleaning.blanks_to_null(rows, [c for c in ROSTER_STRINGS if c in rows.columns])
    if "start_date" not in rows.columns:
        return rows
    return rows.withColumn("raw_start_date", F.col("start_date")).withColumn(
        "start_date", parse_iso_date("start_date"))


def repair_and_fill(rows: DataFrame, lookup: DataFrame, run_keys: list[str] | None = None,
                    backfill: str = "global") -> DataFrame:
    """EIN repair from the email domain, then title fills within each run (``run_keys``)."""
    repaired = cleaning.infer_from_domain(rows, lookup)
    keys = run_keys or []
    if not keys:
        return cleaning.fill_titles(repaired, backfill=backfill)
    # Fills stay inside one run: the run key joins the name key and bounds the backward fill.
    named = F.col("full_name").isNotNull()
    d = fill_nulls(repaired, "title", "row_id", keys=keys + ["full_name"], out="_earlier")
    d = d.withColumn("_earlier", F.when(named, F.col("_earlier")))
    d = d.withColumn("_chain", F.coalesce(F.col("title"), F.col("_earlier")))
    d = fill_nulls(d, "_chain", "row_id", keys=keys, out="_later", direction="backward")
    return d.withColumn("title", F.coalesce("title", "_earlier", "_later")).drop("_earlier", "_later", "_chain")


def attach_enrichment(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Attributes of each row's employer: one join to the per-key first successful answer."""
    return enrich.attach_attributes(rows, enrich.first_success(responses))


def clean_rows(rows: DataFrame, lookup: DataFrame, responses: DataFrame, run_keys: list[str] | None = None,
               backfill: str = "global") -> DataFrame:
    filled = repair_and_fill(rows, lookup, run_keys, backfill)
    return attach_enrichment(filled, responses)


# --- single run over the whole feed -------------------------------------------------------------

def employee_etl(spark: SparkSession, folder: str) -> DataFrame:
    """One run from empty state over every roster row: the clean table."""
    rows = positioned_roster(read_table(spark, folder, "employees"))
    clean = clean_rows(rows, read_table(spark, folder, "domain_lookup"), read_table(spark, folder, "enrich_responses"))
    return clean.select(*OUTPUT)


def employee_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row failing the email or start-date rule, one row per failed rule."""
    rows = positioned_roster(read_table(spark, folder, "employees"), columns=["email", "start_date"])
    return rule_failures(rows)


def employee_etl_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table without the rows that fail validation (fills and enrichment computed first)."""
    clean = employee_etl(spark, folder)
    for _, fails in rule_flags():  # the run changes neither emails nor parsed dates
        clean = clean.filter(~fails)
    return clean


def title_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Titles filled only from rows of the same name, with where each title came from."""
    rows = positioned_roster(read_table(spark, folder, "employees"), columns=["full_name", "title"])
    filled = cleaning.fill_titles(rows, backfill="group", with_source=True)
    return filled.select("row_id", "full_name", "title", "title_source")


def ein_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Employer of each roster row, filled from the email domain where missing, with its source."""
    rows = positioned_roster(read_table(spark, folder, "employees"), columns=["person_id", "email", "company_ein"])
    out = cleaning.ein_with_source(rows, read_table(spark, folder, "domain_lookup"))
    return out.select("row_id", "person_id", "email_domain", "company_ein", "ein_source")


def company_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Industry, revenue and headcount once per repaired employer key, from the recorded answers."""
    rows = read_table(spark, folder, "employees").select("email", F.when(
        F.col("company_ein") != "", F.col("company_ein")).alias("company_ein"))
    repaired = cleaning.infer_from_domain(rows, read_table(spark, folder, "domain_lookup"))
    return enrich.enrich_keys(repaired, read_table(spark, folder, "enrich_responses"))


def _stored_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table stored as Parquet in a fresh state folder and read back."""
    path = scratch_path(spark, "clean-table")
    employee_etl(spark, folder).write.parquet(path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def table_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` clean rows with the smallest row_id."""
    return _stored_clean(spark, folder).orderBy("row_id").limit(n)


def clean_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, types and present values of the stored clean table."""
    return column_profile(_stored_clean(spark, folder))


def source_marks(spark: SparkSession, folder: str) -> DataFrame:
    """High-water marks after a first run over all rows: greatest usable date per source."""
    emp = read_table(spark, folder, "employees").agg(F.max(parse_iso_date("start_date")).alias("mark"))
    plans = read_table(spark, folder, "plans").agg(F.max("start_date").alias("mark"))
    claims = read_table(spark, folder, "claims").agg(F.max("service_date").alias("mark"))
    return (emp.select(F.lit("employees").alias("source"), "mark")
            .unionByName(plans.select(F.lit("plans").alias("source"), "mark"))
            .unionByName(claims.select(F.lit("claims").alias("source"), "mark")))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation failures per roster month and rule, with the failure rate."""
    rows = read_table(spark, folder, "employees")
    rows = cleaning.blanks_to_null(rows, ROSTER_STRINGS).withColumn("start_date", parse_iso_date("start_date"))
    flags = rule_flags()
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(pred, 1)).alias(f"f_{field}") for field, pred in flags])
    stacked = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(f"f_{field}").alias("failed"))
                                  for field, _ in flags]))
    out = per_batch.select("batch_id", "row_count", stacked.alias("_r"))
    return out.select("batch_id", "_r.field", "row_count", F.col("_r.failed").alias("failed"),
                      (F.col("_r.failed") / F.col("row_count")).cast("double").alias("fail_rate"))


# --- a sequence of monthly runs as one plan ----------------------------------------------------

def batched_entry(employees: DataFrame, lookback_days: int = 0, mark_filter: bool = True) -> DataFrame:
    """Roster rows with their run's position, the mark in force and whether they enter the run.

    ``row_id`` is the position within the batch. The mark in force before a
    batch is the greatest parsed date of all earlier batches (NULL before the
    first usable date); a run keeps the greater of the old mark and its own
    maximum, and rows at or below the mark cannot raise it, so the running
    maximum over batches equals the mark a sequence of runs would store.
    """
    rows = positioned_roster(employees, per_batch=True)
    per_batch = rows.groupBy("batch_id").agg(F.max("start_date").alias("_max"))
    # One row per batch: a small table, ordered by one window.
    marks = per_batch.select("batch_id", F.max("_max").over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)).alias("mark"))
    joined = rows.join(marks, "batch_id")
    if not mark_filter:
        return joined.withColumn("enters", F.lit(True))
    enters = F.col("mark").isNull() | (F.col("start_date") > F.date_sub(F.col("mark"), lookback_days))
    return joined.withColumn("enters", F.coalesce(enters, F.lit(False)))


def batched_clean(spark: SparkSession, folder: str, lookback_days: int = 0, mark_filter: bool = True) -> DataFrame:
    """Every run's clean rows, with ``batch_id`` and file order kept for merging."""
    entry = batched_entry(read_table(spark, folder, "employees"), lookback_days, mark_filter)
    entering = entry.filter("enters")
    return clean_rows(entering, read_table(spark, folder, "domain_lookup"),
                      read_table(spark, folder, "enrich_responses"), run_keys=["batch_id"])


def employee_etl_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after one run per roster batch with marks kept between runs."""
    return batched_clean(spark, folder).select(*OUTPUT).distinct()


def employee_etl_lookback(spark: SparkSession, folder: str, lookback_days: int = 30) -> DataFrame:
    """Batched runs that reread ``lookback_days`` before the mark; rereads add nothing new."""
    return batched_clean(spark, folder, lookback_days).select(*OUTPUT).distinct()


def employee_etl_keyed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Batched runs with an upsert by person: the person's last entering row of its latest run."""
    runs = batched_clean(spark, folder)
    # Copies of one delivered line share a file order; the later copy (greater row_id) wins.
    latest = latest_per_key(runs, "person_id", FILE_ORDER + ["row_id"], [c for c in OUTPUT if c != "person_id"])
    return latest.select(*OUTPUT)


def etl_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows read, rows entering, validation errors and stored rows after the run."""
    entry = batched_entry(read_table(spark, folder, "employees"))
    flags = rule_flags()
    failures = sum(F.when(pred, 1).otherwise(0) for _, pred in flags)
    per_batch = entry.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("enters"), 1)).alias("rows_in"),
        F.sum(F.when(F.col("enters"), failures).otherwise(0)).cast("bigint").alias("errors"))
    runs = clean_rows(entry.filter("enters"), read_table(spark, folder, "domain_lookup"),
                      read_table(spark, folder, "enrich_responses"), run_keys=["batch_id"])
    # A stored row counts from the first run that produced it.
    first_run = runs.groupBy(*OUTPUT).agg(F.min("batch_id").alias("batch_id"))
    added = first_run.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_added"))
    out = per_batch.join(added, "batch_id", "left")
    stored = F.sum(F.coalesce(F.col("_added"), F.lit(0))).over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    return out.select("batch_id", "rows_read", "rows_in", "errors", stored.cast("bigint").alias("rows_stored"))


def late_rows_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows the date mark keeps out of their run, with the mark and the reason."""
    entry = batched_entry(read_table(spark, folder, "employees"))
    lost = entry.filter(~F.col("enters"))
    reason = F.when(F.col("start_date").isNull(), "unparseable date").otherwise("not after mark")
    out = lost.select("source_file", "source_line", "batch_id", "person_id",
                      F.col("raw_start_date").alias("start_date"), "mark", reason.alias("reason"))
    return out.dropDuplicates(["source_file", "source_line"])


# --- the operational job -----------------------------------------------------------------------

class Interrupted(RuntimeError):
    """Raised by a run told to stop between its data write and its mark save."""


class EmployeeEtlJob:
    """Batched employee ETL with stored state in ``state_dir``.

    ``run(batch_rows)`` processes one roster batch: it filters rows by the
    stored mark (minus ``lookback_days``), repairs, fills and enriches them,
    replaces the validation errors, adds new distinct rows to the clean table
    (or upserts by ``merge_keys``), then saves the marks and the run's metrics
    in one write. A batch without that write is ``pending``: a restart replays
    it against the old marks.

    Attributes come from recorded ``responses``, or from a live ``service``
    (see :func:`coverlake.operators.enrich.enrich_with_service`), which a
    replayed batch does not ask again.
    """

    def __init__(self, spark: SparkSession, state_dir: str, lookup: DataFrame, responses: DataFrame | None = None,
                 lookback_days: int = 0, merge_keys: list[str] | None = None, service: enrich.Fetch | None = None,
                 **service_options):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.lookup = lookup
        self.responses = responses
        self.lookback_days = lookback_days
        self.merge_keys = merge_keys
        self.service = service
        self.service_options = service_options
        self.clean = VersionedTable(spark, f"{self.state}/clean", CLEAN_SCHEMA)
        self.runs = RunLog(spark, f"{self.state}/runs")
        self.errors_path = f"{self.state}/errors"

    def committed_batches(self) -> set[int]:
        return {r["batch_id"] for r in self.runs.metrics().select("batch_id").collect()}

    def pending(self, batch_ids) -> list[int]:
        done = self.committed_batches()
        return [b for b in sorted(batch_ids) if b not in done]

    def _new_feed_rows(self, df: DataFrame | None, column: str, mark) -> tuple[int, object]:
        """Rows of a plan or claim feed dated after its mark, and their greatest date."""
        if df is None:
            return 0, None
        fresh = df if mark is None else df.filter(F.col(column) > F.lit(mark))
        row = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("mx")).first()
        return row["n"], row["mx"]

    def _enriched(self, rows: DataFrame, batch_id: int) -> DataFrame:
        filled = repair_and_fill(rows, self.lookup)
        if self.service is None:
            return attach_enrichment(filled, self.responses)
        filled = cut_lineage(filled)
        attributes = enrich.enrich_with_service(filled, self.service, notes=f"{self.state}/calls/{batch_id}", **self.service_options)
        return enrich.attach_attributes(filled, attributes)

    def run(self, batch_rows: DataFrame, batch_id: int, stop_before_marks: bool = False,
            plans: DataFrame | None = None, claims: DataFrame | None = None) -> dict:
        """One run. ``plans`` and ``claims``, when given, only move their own marks."""
        marks = self.runs.marks()
        mark = marks.get("employees")
        enters = F.lit(True) if mark is None else F.coalesce(
            F.col("start_date") > F.lit(mark - dt.timedelta(days=self.lookback_days)), F.lit(False))
        dated = batch_rows.select(parse_iso_date("start_date").alias("start_date"))
        seen = dated.agg(F.count(F.lit(1)).alias("read"), F.count_if(enters).alias("n"),
                         F.max(F.when(enters, F.col("start_date"))).alias("mx")).first()
        new_plans, plans_max = self._new_feed_rows(plans, "start_date", marks.get("plans"))
        new_claims, claims_max = self._new_feed_rows(claims, "service_date", marks.get("claims"))
        metrics = {"batch_id": batch_id, "rows_read": seen["read"], "rows_in": seen["n"], "errors": 0}
        if seen["n"] == new_plans == new_claims == 0:  # nothing is sorted or stored but the record of the run
            metrics["rows_stored"] = self.clean.read().count()
            self.runs.save(marks, metrics)
            return metrics
        # Positions count all rows of the batch, those that do not enter too.
        entering = cut_lineage(positioned_roster(batch_rows).filter(enters))
        stored_before = self.clean.read()
        clean = cut_lineage(self._enriched(entering, batch_id))
        errors = rule_failures(entering)
        write_csv_report(errors, self.errors_path)
        if self.merge_keys:
            order = ["source_file", "source_line", "row_id"]
            newest = latest_per_key(clean, self.merge_keys, order, [c for c in OUTPUT if c not in self.merge_keys])
            merged = stored_before.join(newest.select(*self.merge_keys), self.merge_keys, "left_anti") \
                .unionByName(newest.select(*OUTPUT))
            self.clean.replace(merged)
        else:
            self.clean.append(not_stored(clean.select(*OUTPUT).distinct(), stored_before))
        if stop_before_marks:
            raise Interrupted(f"stopped after writing batch {batch_id}")
        for source, newest_day in (("employees", seen["mx"]), ("plans", plans_max), ("claims", claims_max)):
            known = [m for m in (marks.get(source), newest_day) if m is not None]
            if known:
                marks[source] = max(known)
        metrics |= {"errors": errors.count(), "rows_stored": self.clean.read().count()}
        self.runs.save(marks, metrics)
        return metrics

    def run_all(self, employees: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Run every pending batch in order; optionally stop after the data write of ``stop_after``."""
        batch_ids = [r["batch_id"] for r in employees.select("batch_id").distinct().collect()]
        for b in self.pending(batch_ids):
            self.run(employees.filter(F.col("batch_id") == b), b, stop_before_marks=(b == stop_after))
        return self.clean.read()


def etl_restart_recovery(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Batched ETL stopped between a batch's data write and its mark save, then restarted."""
    employees = read_table(spark, folder, "employees")
    job = EmployeeEtlJob(spark, scratch_path(spark, "etl-restart"), read_table(spark, folder, "domain_lookup"),
                         read_table(spark, folder, "enrich_responses"))
    batch_ids = sorted(r["batch_id"] for r in employees.select("batch_id").distinct().collect())
    stop = stop_after if stop_after is not None else batch_ids[len(batch_ids) // 2]
    try:
        job.run_all(employees, stop_after=stop)
    except Interrupted:
        pass
    return job.run_all(employees)


def run_etl(spark: SparkSession, folder: str, state_dir: str, run_id: int = 0) -> dict:
    """One run of the employee ETL over every feed of ``folder`` against the state in ``state_dir``.

    Reads the employee, plan and claim feeds and both lookups with declared
    schemas; a rerun with no new rows in any source writes nothing.
    """
    job = EmployeeEtlJob(spark, state_dir, read_table(spark, folder, "domain_lookup"),
                         read_table(spark, folder, "enrich_responses"))
    return job.run(read_table(spark, folder, "employees"), run_id,
                   plans=read_table(spark, folder, "plans"), claims=read_table(spark, folder, "claims"))
