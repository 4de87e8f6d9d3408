"""Which load first covered each day, which interval covering it starts last, and every gap that a sequence of loads ever showed.

All sweep over the runs of days of one key at a time. Rows are reduced to one
per start day and load before the shuffle, so a key's group is bounded by the
calendar and the loads, not by its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.operators.key_groups import map_groups

NEVER = np.iinfo(np.int64).max


def _least_runs(intervals: list[tuple]) -> list[tuple]:
    """Disjoint runs ``(s, e, rank)`` with the least rank of the intervals covering them, which are sorted by start."""
    runs: list[tuple] = []
    active: list[tuple] = []  # (rank, end) of the intervals begun so far, least rank first
    day = 0
    for start, end, rank in [*intervals, (NEVER, NEVER, None)]:
        while active and day < start:
            least, last = active[0]
            if last < day:
                heappop(active)
                continue
            last = min(last, start - 1)
            if runs and runs[-1][1] == day - 1 and runs[-1][2] == least:
                runs[-1] = (runs[-1][0], last, least)
            else:
                runs.append((day, last, least))
            day = last + 1
        if rank is not None:
            day = start
            heappush(active, (rank, end))
    return runs


def _first_loads(s: np.ndarray, e: np.ndarray, load: np.ndarray) -> list[tuple]:
    """Disjoint runs ``(s, e, load)`` with the least load of the intervals covering them, which are sorted by start."""
    return _least_runs([*zip(s.tolist(), e.tolist(), load.tolist())])


def _last_started(s: np.ndarray, e: np.ndarray, label: np.ndarray) -> list[tuple]:
    """Disjoint runs ``(s, e, label)`` of the covering interval that starts last, least label on a tie; sorted by start."""
    runs = _least_runs([*zip(s.tolist(), e.tolist(), zip((-s).tolist(), label.tolist()))])
    return [(first, last, name) for first, last, (_, name) in runs]


def _gaps(longer_than: int):
    """All gaps ``(s, e, first_load, closed_load)`` that the runs of one key, sorted by start, ever left open."""
    def run(s: np.ndarray, e: np.ndarray, load: np.ndarray) -> list[tuple]:
        found, open_runs = [], []
        for start, end, number in zip(s.tolist(), e.tolist(), load.tolist()):
            between = NEVER
            while open_runs:
                left_end, left = open_runs[-1]
                if start - left_end - 1 > longer_than:
                    found.append((left_end + 1, start - 1, max(left, number), None if between == NEVER else between))
                if left >= number:
                    open_runs.pop()
                    between = min(between, left)
                if left <= number:
                    break
            open_runs.append((end, number))
        return found
    return run


def first_cover(valid: DataFrame, keys: Sequence[str], load: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Disjoint intervals of the days that ``valid`` intervals cover, each with the least ``load`` (a whole number) covering it."""
    keys = list(keys)
    longest = valid.groupBy(*keys, F.unix_date(start).alias("s"), F.col(load).cast("bigint").alias("load")).agg(F.max(F.unix_date(end)).alias("e"))
    runs = map_groups(longest.select(*keys, "s", "e", "load"), keys, ["s"], _first_loads, {"s": int, "e": int, "load": int})
    return runs.select(*keys, F.date_from_unix_date(F.col("s").cast("int")).alias(start), F.date_from_unix_date(F.col("e").cast("int")).alias(end),
                       F.col("load").alias(load))


def last_started_cover(valid: DataFrame, keys: Sequence[str], label: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Disjoint intervals of the days that ``valid`` intervals cover, each with the ``label`` (text or a whole number) of the one that starts last.

    Of several that start on the same day, the least label counts.
    """
    keys = list(keys)
    longest = valid.groupBy(*keys, F.unix_date(start).alias("s"), label).agg(F.max(F.unix_date(end)).alias("e"))
    kind = str if isinstance(valid.schema[label].dataType, T.StringType) else int
    runs = map_groups(longest.select(*keys, "s", "e", label), keys, ["s"], _last_started, {"s": int, "e": int, label: kind})
    return runs.select(*keys, F.date_from_unix_date(F.col("s").cast("int")).alias(start), F.date_from_unix_date(F.col("e").cast("int")).alias(end), label)


def gaps_ever(covered: DataFrame, keys: Sequence[str], load: str, longer_than: int = 7, start: str = "start_date",
              end: str = "end_date") -> DataFrame:
    """Every gap between covered days that was there after some load: ``keys, gap_start, gap_end, gap_length_days, first_load, closed_load``.

    ``covered`` comes from :func:`first_cover`. A gap shows once the days on both
    sides are covered, and until a day inside is. So its two neighbours were
    covered before everything between them, and one pass over the runs finds all
    such pairs with a stack that keeps the runs no later run has hidden.
    """
    keys = list(keys)
    runs = covered.select(*keys, F.unix_date(start).alias("s"), F.unix_date(end).alias("e"), F.col(load).alias("load"))
    gaps = map_groups(runs, keys, ["s"], _gaps(longer_than), {"s": int, "e": int, "first_load": int, "closed_load": int})
    first, last = F.col("s").cast("int"), F.col("e").cast("int")
    return gaps.select(*keys, F.date_from_unix_date(first).alias("gap_start"), F.date_from_unix_date(last).alias("gap_end"),
                       (last - first + 1).alias("gap_length_days"), "first_load", "closed_load")
