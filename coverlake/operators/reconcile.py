"""Expected-versus-observed count reconciliation with severity bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.bands import severity


def group_counts(rows: DataFrame, key: str = "company_ein", name: str = "observed") -> DataFrame:
    """Rows per non-NULL key (not distinct people)."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def reconcile_counts(observed: DataFrame, expected: DataFrame, key: str = "company_ein",
                     bands="original") -> DataFrame:
    """One row per expected key: expected, observed (0 when absent), rounded percent deviation and severity.

    The deviation ``|observed - expected| / expected * 100`` is computed in
    decimals; bands use the unrounded value, and ``expected = 0`` gives a NULL
    deviation graded with the fallback band.
    """
    joined = expected.join(observed, key, "left")
    obs = F.coalesce(F.col("observed"), F.lit(0)).cast("bigint")
    exp = F.col("expected").cast("bigint")
    v = F.try_divide(F.abs(obs - exp).cast("decimal(20,0)") * F.lit(100), exp.cast("decimal(20,0)"))
    return joined.select(
        F.col(key).alias("company_name"), exp.alias("expected"), obs.alias("observed"),
        F.round(v, 2).cast("double").alias("pct_diff"),
        severity(v, bands).alias("severity"))
