"""Daily totals, trailing range-window sums and spike detection.

Claims are first summed per key and day (partial aggregation runs before the
shuffle, so a hot company costs one row per day per map task). Range windows
then run over at most one row per calendar day of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def daily_totals(claims: DataFrame, key: str = "company_ein", day: str = "service_date",
                 amount: str = "amount") -> DataFrame:
    """Rows and exact amount total per key and day; rows with a NULL key or day are skipped."""
    counted = claims.filter(F.col(key).isNotNull() & F.col(day).isNotNull())
    return counted.groupBy(key, day).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum(amount).cast(MONEY_SUM).alias("daily_cost"))


def rolling_totals(daily: DataFrame, key: str = "company_ein", day: str = "service_date",
                   value: str = "daily_cost", days: int = 90) -> DataFrame:
    """For each key and day with a row: the sum over ``[d-days+1, d]`` and over the ``days`` before that.

    An empty window, or one with only NULL values, sums to NULL.
    """
    w = Window.partitionBy(key).orderBy(F.unix_date(day))
    return daily.select(
        key,
        F.date_sub(F.col(day), days - 1).alias("window_start"),
        F.col(day).alias("window_end"),
        F.sum(value).over(w.rangeBetween(-(days - 1), 0)).cast(MONEY_SUM).alias("current_90d_cost"),
        F.sum(value).over(w.rangeBetween(-(2 * days - 1), -days)).cast(MONEY_SUM).alias("prev_90d_cost"),
        F.min(day).over(Window.partitionBy(key)).alias("_first_day"),
    )


def spikes_from_rolling(rolling: DataFrame, threshold: float = 2.0, days: int = 90,
                        require_full_history: bool = False) -> DataFrame:
    """Rows whose relative change ``(current - prev) / prev`` is strictly above ``threshold``.

    Defined only when ``prev > 0``. The comparison is done in exact decimals;
    ``pct_change`` is reported as a double.
    """
    cur, prev = F.col("current_90d_cost"), F.col("prev_90d_cost")
    factor = F.lit(str(threshold)).cast("decimal(20,6)")
    hit = (prev > 0) & ((cur - prev) > prev * factor)
    out = rolling.filter(hit)
    if require_full_history:
        out = out.filter(F.date_sub(F.col("window_end"), 2 * days - 1) >= F.col("_first_day"))
    return out.select(
        out.columns[0], "window_start", "window_end", "prev_90d_cost", "current_90d_cost",
        ((cur - prev).cast("double") / prev.cast("double")).alias("pct_change"))


def find_spikes(claims: DataFrame, key: str = "company_ein", day: str = "service_date",
                amount: str = "amount", days: int = 90, threshold: float = 2.0,
                require_full_history: bool = False) -> DataFrame:
    """Days on which a key's trailing window cost is more than ``threshold`` above the window before."""
    rolled = rolling_totals(daily_totals(claims, key, day, amount), key, day, "daily_cost", days)
    return spikes_from_rolling(rolled, threshold, days, require_full_history)
