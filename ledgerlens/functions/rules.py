"""Business rules shared by the reports, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import ColumnOrName, _col

# Severity levels in business sort order (1 = most severe).
SEVERITY_ORDER = ("Critical", "High", "Medium", "Low")

# Legacy subject areas by the family of governed dataset that replaces them.
SUBJECT_AREA_FAMILIES = {
    "Finance": ("Finance - GL", "Finance - AP", "Finance - AR", "Finance - Budget"),
    "Risk": ("Risk - Credit", "Risk - Operational"),
    "Operations": (
        "Operations - Inventory",
        "Operations - Shipping",
        "Operations - Production",
        "Operations - Quality",
    ),
}

# Aging buckets: upper bound in days (inclusive) and label; beyond the last is "90+".
AGING_BUCKETS = ((30, "Current"), (60, "31-60"), (90, "61-90"))
AGING_OVERFLOW = "90+"

# Technical columns of the legacy model that reports never show.
TECHNICAL_COLUMNS = ("rpd_alias_key", "opaque_view_id", "lts_source_id")


def classify_subject_area(subject_area: ColumnOrName) -> Column:
    """Family of a legacy subject area by exact name; anything else, NULL included, is Other."""
    sa = _col(subject_area)
    expr = None
    for family, names in SUBJECT_AREA_FAMILIES.items():
        cond = sa.isin(*names)
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr.otherwise("Other")


def severity_sort_order(severity: ColumnOrName) -> Column:
    """1 for Critical through 4 for Low; other spellings and NULL give NULL."""
    sev = _col(severity)
    expr = None
    for rank, level in enumerate(SEVERITY_ORDER, start=1):
        cond = sev == level
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr.cast("int")


def days_outstanding(invoice_date: ColumnOrName, as_of: dt.date) -> Column:
    """Days from the invoice date to ``as_of``; negative for future invoices."""
    return F.datediff(F.lit(as_of), _col(invoice_date)).cast("int")


def aging_bucket(days: ColumnOrName) -> Column:
    """Aging label for a number of days; negatives are Current and NULL stays NULL."""
    d = _col(days)
    expr = None
    for limit, label in AGING_BUCKETS:
        cond = d <= limit
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(AGING_OVERFLOW))


def expected_net(debit: ColumnOrName = "debit_amount", credit: ColumnOrName = "credit_amount") -> Column:
    """Net amount as debit minus credit; NULL when either side is NULL."""
    return _col(debit) - _col(credit)


def normalized_name(name: ColumnOrName, extra_chars: str = "") -> Column:
    """Dataset field name for a presentation column: lower case, spaces and '/' to '_'.

    ``extra_chars`` lists further characters to replace one for one. The rule is
    idempotent: applying it twice changes nothing more.
    """
    chars = " /" + extra_chars
    return F.translate(F.lower(_col(name)), chars, "_" * len(chars))


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    v = _col(c)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("string")).otherwise(v)
