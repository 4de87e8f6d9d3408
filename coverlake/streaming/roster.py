"""Streaming roster ingest: each arriving roster batch is processed as one ETL
run without a date mark, so late-dated rows are kept. The file source's
checkpoint records which files were processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlake.operators.quality import rule_failures
from coverlake.operators.versions import not_stored
from coverlake.plans.etl import CLEAN_SCHEMA, ERROR_SCHEMA, OUTPUT, batched_entry, clean_rows
from coverlake.session import scratch_path
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import read_table
from coverlake.streaming import feed_stream, run_to_end


def stream_roster(employees: DataFrame, lookup: DataFrame, responses: DataFrame, clean: VersionedTable,
                  errors: VersionedTable, checkpoint: str) -> None:
    """Process every roster batch of each micro-batch as its own run and add new distinct rows."""
    def process(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        if clean.is_committed(version):
            return
        entry = batched_entry(batch, mark_filter=False)
        runs = clean_rows(entry, lookup, responses, run_keys=["batch_id"])
        errors.commit(version, rule_failures(entry).select("row_id", "field", "error_reason"))
        stored = clean.read(upto=version - 1)
        clean.commit(version, not_stored(runs.select(*OUTPUT).distinct(), stored), append=True)

    run_to_end(employees.writeStream.foreachBatch(process), checkpoint)


def streaming_employee_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The clean table built from the roster stream, one run per roster batch."""
    state = state or scratch_path(spark, "stream-roster")
    clean = VersionedTable(spark, f"{state}/clean", CLEAN_SCHEMA)
    errors = VersionedTable(spark, f"{state}/errors", ERROR_SCHEMA)
    stream_roster(feed_stream(spark, folder, "employees"), read_table(spark, folder, "domain_lookup"),
                  read_table(spark, folder, "enrich_responses"), clean, errors, f"{state}/checkpoint")
    return clean.read().select(*OUTPUT)
