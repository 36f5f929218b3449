"""Ledger filters and the star joins the governed datasets are built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import date_from_key, fiscal_quarter, fiscal_year, period_month

APPROVED = "APPROVED"


def posted_entries(gl: DataFrame) -> DataFrame:
    """Ledger lines that are neither reversed nor templates; a NULL flag drops the line."""
    return gl.where((F.col("is_reversed") == F.lit(False)) & (F.col("is_template") == F.lit(False)))


def with_key_calendar(df: DataFrame, key: str = "date_key", keep_invalid: bool = False) -> DataFrame:
    """Add ``calendar_date``, ``fiscal_year`` and ``fiscal_quarter`` from an integer date key.

    Rows whose key is NULL or not a real date are dropped unless ``keep_invalid``.
    """
    cal = df.withColumn("calendar_date", date_from_key(key))
    if not keep_invalid:
        cal = cal.where(F.col("calendar_date").isNotNull())
    return cal.withColumn("fiscal_year", fiscal_year("calendar_date")).withColumn(
        "fiscal_quarter", fiscal_quarter("calendar_date")
    )


def ledger_star(
    gl: DataFrame,
    accounts: DataFrame,
    cost_centers: DataFrame,
    divisions: DataFrame,
    posted_only: bool = True,
) -> DataFrame:
    """Posted ledger lines with a real date key, inner-joined to their three dimensions.

    Orphan lines (no matching dimension row, or a NULL id) vanish. The account
    code stays the one typed on the ledger line. The dimensions are small, so
    Spark's size-checked broadcast (and adaptive execution at runtime) joins
    them without shuffling the ledger.
    """
    rows = posted_entries(gl) if posted_only else gl
    rows = with_key_calendar(rows).withColumn("period_month", period_month("posting_date"))
    acc = accounts.select("account_id", "account_name", "account_type", "account_group")
    cc = cost_centers.select("cost_center_id", "cost_center_name", "department", "business_function")
    div = divisions.select("division_id", "division", "region")
    return rows.join(acc, "account_id", "inner").join(cc, "cost_center_id", "inner").join(
        div, "division_id", "inner"
    )


def approved_budget(budget: DataFrame, version: str = APPROVED) -> DataFrame:
    """Budget rows of one version, matched exactly (case and blanks matter)."""
    return budget.where(F.col("budget_version") == F.lit(version))


def attach_budget(ledger: DataFrame, budget: DataFrame, version: str = APPROVED, also: Sequence[str] = ()) -> DataFrame:
    """Left-join budget rows of ``version`` on account code, cost center name and month.

    ``also`` names columns of both tables that have to be equal as well.

    The version test sits in the join's right side, so unbudgeted ledger rows
    survive with NULL budget columns, and each matching budget row repeats the
    ledger row. The budget is a fact table, so it is not forced to broadcast.
    """
    b = approved_budget(budget, version).select(
        F.col("account_code").alias("__b_account_code"),
        F.col("cost_center_name").alias("__b_cost_center_name"),
        F.col("budget_month").alias("__b_month"),
        "budget_amount",
        "forecast_amount",
        "budget_version",
        *[F.col(c).alias(f"__b_{c}") for c in also],
    )
    cond = (
        (F.col("account_code") == F.col("__b_account_code"))
        & (F.col("cost_center_name") == F.col("__b_cost_center_name"))
        & (F.col("period_month") == F.col("__b_month"))
    )
    for c in also:
        cond = cond & (F.col(c) == F.col(f"__b_{c}"))
    return ledger.join(b, cond, "left").drop("__b_account_code", "__b_cost_center_name", "__b_month", *[f"__b_{c}" for c in also])


def slice_period(df: DataFrame, date_col: str, start=None, end=None) -> DataFrame:
    """Rows whose date lies in the inclusive range; a NULL date is outside any range."""
    cond = F.col(date_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end))
    return df.where(cond)


def payables(finance: DataFrame, source: str = "AP") -> DataFrame:
    """Accounts-payable lines (source system exactly ``AP``); the invoice amount is the net."""
    return finance.where(F.col("source_system") == F.lit(source)).withColumn(
        "invoice_amount", F.col("net_amount")
    )


def receivables(finance: DataFrame) -> DataFrame:
    """Receivable lines: account type exactly Asset and group exactly Receivables."""
    return finance.where(
        (F.col("account_type") == F.lit("Asset")) & (F.col("account_group") == F.lit("Receivables"))
    ).withColumn("outstanding_amount", F.col("net_amount"))


def join_dimension_as(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, prefix: str, columns: Sequence[str]
) -> DataFrame:
    """Use one dimension through one of several relationships, prefixing its columns.

    Call once per relationship (for example the posting and the invoice
    calendar); each call is one left join on that relationship's key.
    """
    d = dim.select(
        F.col(dim_key).alias(f"__{prefix}_key"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
    )
    return fact.join(d, F.col(fact_key) == F.col(f"__{prefix}_key"), "left").drop(f"__{prefix}_key")
