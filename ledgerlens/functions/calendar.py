"""Fiscal calendar rules as Column expressions.

The fiscal year ends on 30 June: July 2024 through June 2025 is fiscal 2025,
and fiscal quarter 1 is July to September. All rules are built-in expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key: ColumnOrName) -> Column:
    """Read an integer YYYYMMDD key as a date; NULL, 0 and impossible dates give NULL.

    The key is split arithmetically (no string parsing), and the day must lie
    within its month, so ``20240230`` is NULL rather than 1 March. Every step
    is guarded, so ANSI mode never raises on a bad key.
    """
    k = _col(key)
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100) % 100).cast("int")
    d = (k % 100).cast("int")
    month_start = F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    return F.when(
        (d >= 1) & (d <= F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, d - 1),
    )


def fiscal_year(date: ColumnOrName, year_end_month: int = 6) -> Column:
    """Calendar year, plus one for months after the fiscal year-end month."""
    d = _col(date)
    return (F.year(d) + F.when(F.month(d) > year_end_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(date: ColumnOrName, year_end_month: int = 6) -> Column:
    """Quarter of the fiscal year: 1 for the three months after the year end."""
    d = _col(date)
    shifted = F.pmod(F.month(d) - year_end_month - 1, F.lit(12))
    return (F.floor(shifted / 3) + 1).cast("int")


def period_month(date: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date), "month")


def month_index(date: ColumnOrName) -> Column:
    """Months since year 0, so consecutive calendar months differ by exactly 1."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def with_fiscal_calendar(df, key_col: str = "date_key", date_col: str = "calendar_date"):
    """Add ``calendar_date``, ``fiscal_year`` and ``fiscal_quarter`` from an integer date key."""
    cal = date_from_key(key_col)
    return (
        df.withColumn(date_col, cal)
        .withColumn("fiscal_year", fiscal_year(F.col(date_col)))
        .withColumn("fiscal_quarter", fiscal_quarter(F.col(date_col)))
    )
