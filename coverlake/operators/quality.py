"""Data-quality operators: rule failures, profiles, null and duplicate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import email_is_valid

# (field, failure predicate builder, reason) of the roster rules, in report order.
ROSTER_RULES = [
    ("email", lambda: ~email_is_valid("email"), "Invalid email"),
    ("start_date", lambda: F.col("start_date").isNull(), "Invalid date"),
]


def rule_failures(df: DataFrame, id_col: str = "row_id", rules=None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and failed rule: ``id_col, field, error_reason`` (plus ``keep`` columns).

    All rules are evaluated in one pass: each row yields an array of its
    failures, which is exploded.
    """
    rules = rules or ROSTER_RULES
    failures = F.array_compact(F.array(*[
        F.when(pred(), F.struct(F.lit(field).alias("field"), F.lit(reason).alias("error_reason")))
        for field, pred, reason in rules]))
    return df.select(id_col, *keep, F.explode(failures).alias("_f")).select(
        id_col, *keep, "_f.field", "_f.error_reason")


def rule_flags(rules=None) -> list[tuple[str, Column]]:
    rules = rules or ROSTER_RULES
    return [(field, pred()) for field, pred, _ in rules]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULL values, and empty or blank strings (0 for non-string columns). One scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.count(F.when(F.col(f.name).rlike(r"(?U)^\s*$"), 1)).alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                 F.col(f"e_{f.name}").alias("empty_count")) for f in df.schema.fields]))
    return one.select(F.lit(table_name).alias("table_name"), "_rows", stacked.alias("_c")).select(
        "table_name", "_c.column_name", F.col("_rows").alias("row_count"),
        F.col("_c.null_count").cast("bigint").alias("null_count"),
        F.col("_c.empty_count").cast("bigint").alias("empty_count"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark's simple type name, non-NULL values and total rows. One scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"c_{i}")
                                                  for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c_{i}").alias("non_null")) for i, f in enumerate(df.schema.fields)]))
    return one.select("_rows", stacked.alias("_c")).select(
        "_c.column_name", "_c.data_type", F.col("_c.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").alias("row_count"))


def duplicate_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows over all columns (NULLs equal) and the number of repeats.

    One grouping over all columns; partial aggregation collapses repeats
    before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    one = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                     F.count(F.lit(1)).alias("distinct_rows"))
    return one.select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
                      (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))
