"""The three governed datasets: finance, risk and operations.

Each builder takes the source tables and returns one lazy DataFrame with the
dataset's columns in order. ``ledgerlens.operators.windows`` computes their windows, so hot keys
(one risk category, one large plant, the busiest account) never land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import period_month
from ledgerlens.operators.ledger import attach_budget, ledger_star, with_key_calendar
from ledgerlens.operators.windows import Lookup, ordered_windows, rank_desc_by_value

FINANCE_COLUMNS = [
    "journal_id", "posting_date", "account_code", "account_name", "account_type",
    "account_group", "cost_center_name", "department", "division", "region",
    "fiscal_year", "fiscal_quarter", "period_month", "debit_amount", "credit_amount",
    "net_amount", "source_system", "batch_id", "budget_amount", "forecast_amount",
    "budget_version", "net_amount_prior_month", "net_amount_ytd", "budget_ytd",
]

RISK_COLUMNS = [
    "risk_event_id", "event_date", "risk_category", "risk_subcategory", "severity",
    "probability_score", "impact_amount", "status", "owner", "division", "region",
    "fiscal_year", "fiscal_quarter", "event_month", "cumulative_open_events", "severity_rank",
]

OPERATIONS_COLUMNS = [
    "operation_id", "operation_type", "operation_date", "product_name", "product_line",
    "facility_name", "facility_type", "division", "fiscal_year", "operation_month",
    "quantity", "unit_cost", "total_cost", "status", "quality_score", "defect_count",
    "quality_score_3m_avg", "defects_ytd",
]

FINANCE_KEYS = ["account_code", "cost_center_name"]
# Rows are ordered by journal id within a month; rows repeated by the budget join
# share a journal id, so the budget columns break those ties deterministically.
FINANCE_ORDER = ["period_month", "journal_id", "budget_amount", "forecast_amount", "budget_version"]


def finance_base(gl, accounts, cost_centers, divisions, budget) -> DataFrame:
    """Posted ledger star with the approved budget attached, before windows."""
    return attach_budget(ledger_star(gl, accounts, cost_centers, divisions), budget)


def finance_windows(rows: DataFrame, gl, accounts, cost_centers, divisions, budget) -> DataFrame:
    """Prior-row net and fiscal year-to-date net and budget beside ``rows``, which are ``finance_base`` of the tables.

    Without its budget columns (``ledger_star``) the budget is attached here, by the tasks that sort the rows.
    The windows run over one row order per account and cost center. A month may hold lines of two fiscal
    years; their sums stay apart, the order doesn't change. ``rows`` may hold fewer columns than the base.
    """
    attached = "budget_amount" in rows.columns
    with_windows = ordered_windows(
        rows,
        FINANCE_KEYS,
        FINANCE_ORDER,
        sums={"net_amount_ytd": F.col("net_amount"), "budget_ytd": F.col("budget_amount")},
        lags={"net_amount_prior_month": "net_amount"},
        reset=["fiscal_year"],
        sample=lambda share: finance_base(gl.sample(share), accounts, cost_centers, divisions, budget),
        lookup=None if attached else Lookup(budget, "budget_month", lambda lines, budgets, also: attach_budget(lines, budgets, also=also)),
    )
    return with_windows.withColumns({c: F.col(c).cast("decimal(25,2)") for c in ("net_amount_ytd", "budget_ytd")})


def has_each_once(dimension: DataFrame, key: str) -> bool:
    """Whether no two rows of ``dimension`` have the same ``key``; rows without one don't count."""
    return dimension.groupBy(key).agg(F.count(key).alias("rows")).where("rows > 1").isEmpty()


def finance_dataset(gl, accounts, cost_centers, divisions, budget) -> DataFrame:
    """The governed finance dataset: 24 columns, one row per posted line and budget match.

    Names that no window needs are looked up after the windows, so that narrow lines are shuffled and sorted.
    Those of a dimension that repeats an id stay with their lines, as an id doesn't tell which row a line was joined to.
    """
    named = [
        (accounts, "account_id", ["account_name", "account_type", "account_group"]),
        (cost_centers, "cost_center_id", ["department"]),
        (divisions, "division_id", ["division", "region"]),
    ]
    later = [(dimension, key, names) for dimension, key, names in named if has_each_once(dimension, key)]
    lines = ledger_star(gl, accounts, cost_centers, divisions).drop(*[name for _, _, names in later for name in names])
    rows = finance_windows(lines, gl, accounts, cost_centers, divisions, budget)
    for dimension, key, names in later:
        rows = rows.join(dimension.select(key, *names), key)
    return rows.select(*FINANCE_COLUMNS)


def risk_base(events: DataFrame, divisions: DataFrame) -> DataFrame:
    """Risk events with a real date key joined to their division, before windows."""
    div = divisions.select("division_id", "division", "region")
    return (
        with_key_calendar(events)
        .join(div, "division_id", "inner")
        .withColumn("event_month", period_month("event_date"))
    )


def risk_dataset(events: DataFrame, divisions: DataFrame) -> DataFrame:
    """The governed risk dataset: running open-event count and monthly impact rank per category."""
    ranked = rank_desc_by_value(
        risk_base(events, divisions), ["risk_category", "event_month"], "impact_amount", "severity_rank"
    )
    counted = ordered_windows(
        ranked,
        ["risk_category"],
        ["event_date", "risk_event_id"],
        sums={"cumulative_open_events": F.when(F.col("status") == F.lit("Open"), 1).otherwise(0).cast("bigint")},
        sample=lambda share: risk_base(events.sample(share), divisions),
    )
    return counted.select(*RISK_COLUMNS)


def operations_base(ops, products, facilities, divisions) -> DataFrame:
    """Operations joined to product, facility and division with a real date key."""
    prod = products.select("product_id", "product_name", "product_line")
    fac = facilities.select("facility_id", "facility_name", "facility_type")
    div = divisions.select("division_id", "division")
    return (
        with_key_calendar(ops)
        .join(prod, "product_id", "inner")
        .join(fac, "facility_id", "inner")
        .join(div, "division_id", "inner")
        .withColumn("operation_month", period_month("operation_date"))
    )


def operations_dataset(ops, products, facilities, divisions) -> DataFrame:
    """The governed operations dataset with the 3-row quality average and defects to date."""
    rows = operations_base(ops, products, facilities, divisions)
    summed = ordered_windows(
        rows,
        ["facility_name"],
        ["operation_month", "operation_id"],
        sums={"defects_ytd": F.col("defect_count").cast("bigint")},
        trailing_means={"quality_score_3m_avg": ("quality_score", 3)},
        reset=["fiscal_year"],
    )
    return summed.select(
        *[c for c in OPERATIONS_COLUMNS if c != "defects_ytd"],
        F.col("defects_ytd").cast("bigint").alias("defects_ytd"),
    )


def finance_from(wh) -> DataFrame:
    return finance_dataset(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines)


def risk_from(wh) -> DataFrame:
    return risk_dataset(wh.risk_events, wh.divisions)


def operations_from(wh) -> DataFrame:
    return operations_dataset(wh.operations_log, wh.products, wh.facilities, wh.divisions)


def ledger_star_from(wh) -> DataFrame:
    return ledger_star(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions)
