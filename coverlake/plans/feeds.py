"""Queries over the raw CSV feed files: which files may load, their typed
rows, the malformed lines, header names and inferred column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlake.sources import feeds
from coverlake.sources.sinks import VersionedTable
from coverlake.sources.tables import read_table


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each arrived CSV file may be loaded, and why not."""
    return feeds.audit(read_table(spark, folder, "feed_files"))


def claims_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed claim rows of the loadable claims files."""
    return feeds.typed_claims(read_table(spark, folder, "feed_files"))


def plans_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed coverage periods of the loadable plan files."""
    return feeds.typed_plans(read_table(spark, folder, "feed_files"))


def employees_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows of the loadable employee files, hire dates kept as text."""
    return feeds.typed_employees(read_table(spark, folder, "feed_files"))


def quarantined_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines of all arrived files, returned instead of failing the load."""
    return feeds.quarantined(read_table(spark, folder, "feed_files"))


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Safe column names for every raw header field, with collisions flagged."""
    return feeds.header_names(read_table(spark, folder, "feed_files"))


def type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Integer, real or text for every expected column of each feed."""
    return feeds.infer_types(read_table(spark, folder, "feed_files"))


def store_typed_feed(df: DataFrame, table: VersionedTable) -> None:
    """Replace the stored typed table only after every file parsed: one complete new version."""
    table.replace(df)
