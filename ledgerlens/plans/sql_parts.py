"""Shared pieces of the SQL statements of the jobs' results, used to test the jobs.

Each statement gives a job's result in plain DuckDB SQL over the
warehouse tables (registered as views under their table names). The pieces
here are the common CTEs: the date-key calendar, the posted ledger star and
the three governed datasets written as ordinary SQL windows.
"""

from __future__ import annotations


def fiscal_year_sql(d: str) -> str:
    return f"CAST(year({d}) + CASE WHEN month({d}) > 6 THEN 1 ELSE 0 END AS INTEGER)"


def fiscal_quarter_sql(d: str) -> str:
    return f"CAST((month({d}) + 5) % 12 // 3 + 1 AS INTEGER)"


def keyed_calendar_sql(table: str, name: str) -> str:
    """CTE ``name``: every row of ``table`` plus ``calendar_date`` read from ``date_key``."""
    return f"""{name} AS (
  SELECT *, CASE WHEN year(_d) * 10000 + month(_d) * 100 + day(_d) = date_key THEN _d END AS calendar_date
  FROM (SELECT *, CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS _d
        FROM {table})
)"""


GL_CALENDAR_CTE = keyed_calendar_sql("gl_entries", "gl_cal")

POSTED_STAR_CTE = f"""{GL_CALENDAR_CTE},
posted_star AS (
  SELECT g.journal_id, g.posting_date, g.date_key, g.account_id, g.account_code, g.cost_center_id,
         g.division_id, g.debit_amount, g.credit_amount, g.net_amount, g.source_system, g.batch_id,
         g.vendor_id, g.invoice_date, a.account_name, a.account_type, a.account_group,
         c.cost_center_name, c.department, c.business_function, d.division, d.region,
         {fiscal_year_sql('g.calendar_date')} AS fiscal_year,
         {fiscal_quarter_sql('g.calendar_date')} AS fiscal_quarter,
         CAST(date_trunc('month', g.posting_date) AS DATE) AS period_month
  FROM gl_cal g
  JOIN accounts a ON a.account_id = g.account_id
  JOIN cost_centers c ON c.cost_center_id = g.cost_center_id
  JOIN divisions d ON d.division_id = g.division_id
  WHERE g.is_reversed = false AND g.is_template = false AND g.calendar_date IS NOT NULL
)"""

_FIN_ORDER = (
    "period_month, journal_id, budget_amount NULLS FIRST, forecast_amount NULLS FIRST, "
    "budget_version NULLS FIRST"
)

FINANCE_CTE = f"""{POSTED_STAR_CTE},
finance_rows AS (
  SELECT s.*, b.budget_amount, b.forecast_amount, b.budget_version
  FROM posted_star s
  LEFT JOIN (SELECT * FROM budget_lines WHERE budget_version = 'APPROVED') b
    ON b.account_code = s.account_code AND b.cost_center_name = s.cost_center_name
   AND b.budget_month = s.period_month
),
finance_seq AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_code, cost_center_name ORDER BY {_FIN_ORDER}) AS _seq
  FROM finance_rows
),
finance AS (
  SELECT journal_id, posting_date, account_code, account_name, account_type, account_group,
         cost_center_name, department, division, region, fiscal_year, fiscal_quarter, period_month,
         debit_amount, credit_amount, net_amount, source_system, batch_id, budget_amount,
         forecast_amount, budget_version,
         LAG(net_amount) OVER (PARTITION BY account_code, cost_center_name ORDER BY _seq)
           AS net_amount_prior_month,
         CAST(SUM(net_amount) OVER (PARTITION BY account_code, cost_center_name, fiscal_year
           ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2))
           AS net_amount_ytd,
         CAST(SUM(budget_amount) OVER (PARTITION BY account_code, cost_center_name, fiscal_year
           ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2))
           AS budget_ytd
  FROM finance_seq
)"""

RISK_CTE = f"""{keyed_calendar_sql('risk_events', 'risk_cal')},
risk AS (
  SELECT r.risk_event_id, r.event_date, r.risk_category, r.risk_subcategory, r.severity,
         r.probability_score, r.impact_amount, r.status, r.owner, d.division, d.region,
         {fiscal_year_sql('r.calendar_date')} AS fiscal_year,
         {fiscal_quarter_sql('r.calendar_date')} AS fiscal_quarter,
         CAST(date_trunc('month', r.event_date) AS DATE) AS event_month,
         CAST(SUM(CASE WHEN r.status = 'Open' THEN 1 ELSE 0 END) OVER (
           PARTITION BY r.risk_category ORDER BY r.event_date, r.risk_event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_open_events,
         CAST(RANK() OVER (PARTITION BY r.risk_category, date_trunc('month', r.event_date)
           ORDER BY r.impact_amount DESC NULLS LAST) AS INTEGER) AS severity_rank
  FROM risk_cal r
  JOIN divisions d ON d.division_id = r.division_id
  WHERE r.calendar_date IS NOT NULL
)"""

OPERATIONS_CTE = f"""{keyed_calendar_sql('operations_log', 'ops_cal')},
ops_rows AS (
  SELECT o.*, p.product_name, p.product_line, f.facility_name, f.facility_type, d.division,
         {fiscal_year_sql('o.calendar_date')} AS fiscal_year,
         CAST(date_trunc('month', o.operation_date) AS DATE) AS operation_month
  FROM ops_cal o
  JOIN products p ON p.product_id = o.product_id
  JOIN facilities f ON f.facility_id = o.facility_id
  JOIN divisions d ON d.division_id = o.division_id
  WHERE o.calendar_date IS NOT NULL
),
ops_seq AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY facility_name ORDER BY operation_month, operation_id) AS _seq
  FROM ops_rows
),
operations AS (
  SELECT operation_id, operation_type, operation_date, product_name, product_line, facility_name,
         facility_type, division, fiscal_year, operation_month, quantity, unit_cost, total_cost,
         status, quality_score, defect_count,
         CAST(AVG(quality_score) OVER (PARTITION BY facility_name ORDER BY _seq
           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS quality_score_3m_avg,
         CAST(SUM(defect_count) OVER (PARTITION BY facility_name, fiscal_year ORDER BY _seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS defects_ytd
  FROM ops_seq
)"""

FINANCE_COLUMNS_SQL = (
    "journal_id, posting_date, account_code, account_name, account_type, account_group, "
    "cost_center_name, department, division, region, fiscal_year, fiscal_quarter, period_month, "
    "debit_amount, credit_amount, net_amount, source_system, batch_id, budget_amount, "
    "forecast_amount, budget_version, net_amount_prior_month, net_amount_ytd, budget_ytd"
)
