"""Ledger jobs: posting filter, calendar, trial balance, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import date_from_key, fiscal_quarter, fiscal_year, period_month
from ledgerlens.functions.rules import expected_net
from ledgerlens.operators.ledger import posted_entries, with_key_calendar
from ledgerlens.operators.reconcile import first_reason
from ledgerlens.plans.sql_parts import GL_CALENDAR_CTE, fiscal_quarter_sql, fiscal_year_sql
from ledgerlens.sources.schemas import GL_ENTRIES
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.warehouse import Warehouse, output_path

GL_COLUMNS = GL_ENTRIES.fieldNames()

POSTED_LEDGER_ENTRIES_SQL = (
    f"SELECT {', '.join(GL_COLUMNS)} FROM gl_entries WHERE is_reversed = false AND is_template = false"
)

LEDGER_CALENDAR_SQL = f"""WITH {GL_CALENDAR_CTE}
SELECT journal_id, date_key, calendar_date,
       {fiscal_year_sql('calendar_date')} AS fiscal_year,
       {fiscal_quarter_sql('calendar_date')} AS fiscal_quarter,
       CAST(date_trunc('month', posting_date) AS DATE) AS period_month
FROM gl_cal"""

TRIAL_BALANCE_SQL = f"""WITH {GL_CALENDAR_CTE}
SELECT {fiscal_year_sql('g.calendar_date')} AS fiscal_year, a.account_id, a.account_code,
       a.account_name, a.account_type,
       SUM(g.debit_amount) AS total_debit, SUM(g.credit_amount) AS total_credit,
       SUM(g.net_amount) AS total_net, COUNT(*) AS line_count
FROM gl_cal g JOIN accounts a ON a.account_id = g.account_id
WHERE g.is_reversed = false AND g.is_template = false AND g.calendar_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

LEDGER_QUARANTINE_SQL = f"""WITH {GL_CALENDAR_CTE}
SELECT journal_id, reason FROM (
  SELECT g.journal_id, CASE
    WHEN g.is_reversed IS NULL OR g.is_template IS NULL THEN 'null_flag'
    WHEN g.calendar_date IS NULL THEN 'bad_date_key'
    WHEN a.account_id IS NULL THEN 'unknown_account'
    WHEN c.cost_center_id IS NULL THEN 'unknown_cost_center'
    WHEN d.division_id IS NULL THEN 'unknown_division'
    WHEN g.net_amount IS NULL OR g.debit_amount IS NULL OR g.credit_amount IS NULL
      OR g.net_amount <> g.debit_amount - g.credit_amount THEN 'net_mismatch'
  END AS reason
  FROM gl_cal g
  LEFT JOIN accounts a ON a.account_id = g.account_id
  LEFT JOIN cost_centers c ON c.cost_center_id = g.cost_center_id
  LEFT JOIN divisions d ON d.division_id = g.division_id
) WHERE reason IS NOT NULL"""

LEDGER_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM gl_entries"

NET_AMOUNT_CONSISTENCY_SQL = """SELECT journal_id, debit_amount, credit_amount, net_amount,
       debit_amount - credit_amount AS expected_net
FROM gl_entries
WHERE net_amount IS DISTINCT FROM (debit_amount - credit_amount)"""


def posted_ledger_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines that are neither reversed nor templates, all columns unchanged."""
    return posted_entries(Warehouse(spark, base_dir).gl_entries)


def ledger_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ledger line's date key as a calendar date, fiscal year and quarter, and period month."""
    gl = Warehouse(spark, base_dir).gl_entries
    cal = date_from_key("date_key")
    return gl.select(
        "journal_id",
        "date_key",
        cal.alias("calendar_date"),
        fiscal_year(cal).alias("fiscal_year"),
        fiscal_quarter(cal).alias("fiscal_quarter"),
        period_month("posting_date").alias("period_month"),
    )


def trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted debit, credit and net per account and fiscal year, with the account's details."""
    wh = Warehouse(spark, base_dir)
    rows = with_key_calendar(posted_entries(wh.gl_entries)).select(
        "account_id", "fiscal_year", "debit_amount", "credit_amount", "net_amount"
    )
    # Aggregate by account id first, then attach the small account dimension.
    totals = rows.groupBy("fiscal_year", "account_id").agg(
        F.sum("debit_amount").alias("total_debit"),
        F.sum("credit_amount").alias("total_credit"),
        F.sum("net_amount").alias("total_net"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
    )
    acc = wh.accounts.select("account_id", "account_code", "account_name", "account_type")
    return totals.join(acc, "account_id", "inner").select(
        "fiscal_year", "account_id", "account_code", "account_name", "account_type",
        "total_debit", "total_credit", "total_net", "line_count",
    )


def quarantine_rules(gl: DataFrame, accounts: DataFrame, cost_centers: DataFrame, divisions: DataFrame):
    """Ledger lines tagged with the first validation rule they break (NULL when clean).

    Dimension membership comes from left joins to the keys of each (small,
    unique-keyed) dimension, so no line is multiplied.
    """
    tagged = (
        gl.withColumn("__cal", date_from_key("date_key"))
        .join(accounts.select("account_id", F.lit(True).alias("__acc")), "account_id", "left")
        .join(cost_centers.select("cost_center_id", F.lit(True).alias("__cc")), "cost_center_id", "left")
        .join(divisions.select("division_id", F.lit(True).alias("__div")), "division_id", "left")
    )
    net_bad = (
        F.col("net_amount").isNull()
        | F.col("debit_amount").isNull()
        | F.col("credit_amount").isNull()
        | (F.col("net_amount") != expected_net())
    )
    rules = [
        ("null_flag", F.col("is_reversed").isNull() | F.col("is_template").isNull()),
        ("bad_date_key", F.col("__cal").isNull()),
        ("unknown_account", F.col("__acc").isNull()),
        ("unknown_cost_center", F.col("__cc").isNull()),
        ("unknown_division", F.col("__div").isNull()),
        ("net_mismatch", net_bad),
    ]
    reason = first_reason(rules, default="__clean")
    return tagged.withColumn("reason", F.when(reason != "__clean", reason)).select(*GL_COLUMNS, "reason")


def validate_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw ledger lines into a validated table and a quarantine table.

    One pass tags every line and writes it once, partitioned by outcome:
    ``valid`` lines are the validated ledger, ``quarantined`` ones the
    quarantine table (with the reason). Returns both, read back.
    """
    wh = Warehouse(spark, base_dir)
    root = root or output_path(spark, "ledger_validation", base_dir)
    tagged = quarantine_rules(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    stored = write_table(tagged.withColumn("outcome", outcome), root, partition_by=["outcome"])
    valid = stored.where(F.col("outcome") == "valid").select(*GL_COLUMNS)
    quarantined = stored.where(F.col("outcome") == "quarantined").select(*GL_COLUMNS, "reason")
    return valid, quarantined


def ledger_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw ledger lines: clean rows go to the validated ledger table, each bad row
    to the quarantine table with the first rule it breaks. Returns (journal_id, reason)."""
    _, quarantined = validate_ledger(spark, base_dir)
    return quarantined.select("journal_id", "reason")


def net_amount_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines whose net amount is not debit minus credit (NULL-safe comparison)."""
    gl = Warehouse(spark, base_dir).gl_entries
    exp = expected_net()
    return gl.where(~F.col("net_amount").eqNullSafe(exp)).select(
        "journal_id", "debit_amount", "credit_amount", "net_amount", exp.alias("expected_net")
    )
