"""Data-quality reports that explain reconciliation gaps before they reach a check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_year
from ledgerlens.sources.warehouse import Warehouse

# Budget versions as the planning system defines them.
CANONICAL_BUDGET_VERSIONS = ("ORIGINAL", "APPROVED", "REFORECAST", "DRAFT")

# Load delay buckets: upper bound in whole days (inclusive) and label; beyond the last is "91+".
LOAD_DELAY_BUCKETS = ((1, "0-1"), (7, "2-7"), (30, "8-30"), (90, "31-90"))
LOAD_DELAY_OVERFLOW = "91+"

DUPLICATE_LEDGER_DELIVERIES_SQL = """SELECT journal_id, COUNT(*) AS copies, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at
FROM gl_entries GROUP BY journal_id HAVING COUNT(*) > 1"""

LEDGER_LOAD_DELAY_SQL = """WITH d AS (
  SELECT CAST(year(posting_date) + CASE WHEN month(posting_date) > 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         CAST(floor((epoch(loaded_at) - epoch(CAST(posting_date AS TIMESTAMP))) / 86400) AS BIGINT) AS days
  FROM gl_entries)
SELECT fiscal_year,
       CASE WHEN days IS NULL THEN NULL WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7'
            WHEN days <= 30 THEN '8-30' WHEN days <= 90 THEN '31-90' ELSE '91+' END AS delay_bucket,
       COUNT(*) AS line_count, MAX(days) AS max_delay_days
FROM d GROUP BY 1, 2"""

BUDGET_VERSION_VARIANTS_SQL = """SELECT budget_version,
       CASE WHEN upper(trim(budget_version)) IN ('ORIGINAL', 'APPROVED', 'REFORECAST', 'DRAFT')
            THEN upper(trim(budget_version)) END AS canonical_version,
       COUNT(*) AS row_count, SUM(budget_amount) AS budget_total
FROM budget_lines
WHERE budget_version NOT IN ('ORIGINAL', 'APPROVED', 'REFORECAST', 'DRAFT')
GROUP BY 1, 2"""


def duplicate_ledger_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal ids delivered more than once, with copies and first and last load time.

    Re-delivered lines inflate a source count that reads the raw table; this
    lists them so a record-count gap can be explained line by line.
    """
    gl = Warehouse(spark, base_dir).gl_entries
    return (
        gl.groupBy("journal_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def load_delay_days() -> F.Column:
    """Whole days from the posting date (UTC midnight) to the load time; time-zone independent."""
    seconds = F.unix_seconds(F.col("loaded_at")) - F.unix_date(F.col("posting_date")).cast("bigint") * 86400
    return F.floor(seconds / 86400).cast("bigint")


def ledger_load_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines per fiscal year of posting and load-delay bucket, with the longest delay.

    Late loads move lines across a refresh cut-off; this shows how many lines
    each daily refresh would still be missing.
    """
    gl = Warehouse(spark, base_dir).gl_entries
    days = load_delay_days()
    bucket = None
    for limit, label in LOAD_DELAY_BUCKETS:
        cond = F.col("days") <= limit
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = F.when(F.col("days").isNull(), F.lit(None).cast("string")).otherwise(bucket.otherwise(LOAD_DELAY_OVERFLOW))
    return (
        gl.select(fiscal_year("posting_date").alias("fiscal_year"), days.alias("days"))
        .groupBy("fiscal_year", bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.max("days").alias("max_delay_days"))
    )


def budget_version_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget rows whose version is not spelled exactly as one of the four versions.

    The approved-budget join matches 'APPROVED' exactly, so 'Approved' and
    'approved ' rows are silently left out; this lists each variant with the
    version it most likely means (NULL when none) and the budget it carries.
    """
    budget = Warehouse(spark, base_dir).budget_lines
    cleaned = F.upper(F.trim(F.col("budget_version")))
    canonical = F.when(cleaned.isin(*CANONICAL_BUDGET_VERSIONS), cleaned)
    return (
        budget.where(~F.col("budget_version").isin(*CANONICAL_BUDGET_VERSIONS))
        .groupBy("budget_version", canonical.alias("canonical_version"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("budget_amount").alias("budget_total"))
    )
