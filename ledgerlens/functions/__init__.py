"""Column-level business rules: calendar, aging, severity, naming and check rules."""

from ledgerlens.functions.calendar import (
    date_from_key,
    fiscal_quarter,
    fiscal_year,
    month_index,
    period_month,
    with_fiscal_calendar,
)
from ledgerlens.functions.rules import (
    aging_bucket,
    blank_to_null,
    classify_subject_area,
    days_outstanding,
    expected_net,
    normalized_name,
    severity_sort_order,
)

__all__ = [
    "aging_bucket",
    "blank_to_null",
    "classify_subject_area",
    "date_from_key",
    "days_outstanding",
    "expected_net",
    "fiscal_quarter",
    "fiscal_year",
    "month_index",
    "normalized_name",
    "period_month",
    "severity_sort_order",
    "with_fiscal_calendar",
]
