"""Severity bands for the relative deviation of observed from expected counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, lower bound, lower inclusive, upper bound, upper inclusive), checked in
# order; a value that falls in no band is "Critical".
ORIGINAL_BANDS = [
    ("Low", None, True, 20, False),
    ("Medium", 20, True, 49, True),
    ("High", 50, True, 100, True),
]
# The same bands with no hole between 49 and 50 percent.
CONTIGUOUS_BANDS = [
    ("Low", None, True, 20, False),
    ("Medium", 20, True, 50, False),
    ("High", 50, True, 100, True),
]
BANDS = {"original": ORIGINAL_BANDS, "contiguous": CONTIGUOUS_BANDS}


def severity(v: Column, bands="original", fallback: str = "Critical") -> Column:
    """Label ``v`` with the first band containing it; NULL ``v`` gets ``fallback``."""
    spec = BANDS[bands] if isinstance(bands, str) else bands
    expr = None
    for label, lo, lo_inc, hi, hi_inc in spec:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((v >= lo) if lo_inc else (v > lo))
        if hi is not None:
            cond = cond & ((v <= hi) if hi_inc else (v < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback)
