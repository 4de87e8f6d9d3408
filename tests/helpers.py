"""Builders of small made-up plan and claim tables."""

import datetime as dt
from decimal import Decimal

from coverlake.sources.tables import SCHEMAS

D0 = dt.date(2023, 1, 1)


def day(s: str) -> dt.date:
    """'MM-DD' in 2023."""
    m, d = s.split("-")
    return dt.date(2023, int(m), int(d))


def plans(spark, rows):
    """rows: (carrier, start 'MM-DD' or None, end 'MM-DD' or None) for one company and plan type."""
    data = [("E1", "Medical", c, day(s) if s else None, day(e) if e else None, 1, dt.datetime(2023, 1, 1))
            for c, s, e in rows]
    return spark.createDataFrame(data, SCHEMAS["plans"])


def claims(spark, rows, company="E1"):
    """rows: (day offset from 2023-01-01, amount)."""
    data = [(i, company, D0 + dt.timedelta(days=o), Decimal(str(a)) if a is not None else None, "Medical", 1,
             dt.datetime(2024, 1, 1)) for i, (o, a) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["claims"])
