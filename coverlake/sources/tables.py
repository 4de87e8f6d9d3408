"""Declared schemas of the benefits feeds and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "plans": T.StructType([
        T.StructField("company_ein", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "claims": T.StructType([
        T.StructField("claim_id", T.LongType()),
        T.StructField("company_ein", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("claim_type", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "employees": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("company_ein", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "domain_lookup": T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("company_ein", T.StringType()),
    ]),
    "headcount_targets": T.StructType([
        T.StructField("company_ein", T.StringType()),
        T.StructField("expected", T.LongType()),
    ]),
    "enrich_responses": T.StructType([
        T.StructField("company_ein", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "feed_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "terminations": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}

# Columns of each feed as its CSV files deliver them, in order.
FEED_COLUMNS: dict[str, list[str]] = {
    "claims": ["claim_id", "company_ein", "service_date", "amount", "claim_type"],
    "plans": ["company_ein", "plan_type", "carrier_name", "start_date", "end_date"],
    "employees": ["person_id", "full_name", "title", "email", "company_ein", "start_date", "notes"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the feeds of one folder: ``Tables(spark, folder).claims``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
