"""Risk and operations reports over the governed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_year
from ledgerlens.functions.rules import severity_sort_order
from ledgerlens.operators.datasets import operations_base, risk_base
from ledgerlens.operators.measures import aggregate_measures, level_measure, weighted_score
from ledgerlens.operators.windows import (
    UNBOUNDED,
    CURRENT,
    fiscal_ytd,
    monthly_totals,
    rank_desc_by_value,
    rolling_months_mean,
)
from ledgerlens.plans.sql_parts import OPERATIONS_CTE, RISK_CTE, fiscal_year_sql
from ledgerlens.sources.warehouse import Warehouse

# Legacy subject areas recovered as slices of the consolidated datasets:
# (subject area, dataset, column, exact value).
SUBJECT_AREA_SLICES = (
    ("Risk - Credit", "risk", "risk_category", "Credit"),
    ("Risk - Operational", "risk", "risk_category", "Operational"),
    ("Operations - Inventory", "operations", "operation_type", "inventory"),
    ("Operations - Shipping", "operations", "operation_type", "shipping"),
    ("Operations - Production", "operations", "operation_type", "production"),
    ("Operations - Quality", "operations", "operation_type", "quality"),
)


def subject_area_rows(risk: DataFrame, operations: DataFrame, subject_area: str) -> DataFrame:
    """Rows of the consolidated dataset that make up one legacy risk or operations subject area."""
    for area, dataset, column, value in SUBJECT_AREA_SLICES:
        if area == subject_area:
            rows = risk if dataset == "risk" else operations
            return rows.where(F.col(column) == F.lit(value))
    raise KeyError(f"not a risk or operations subject area: {subject_area!r}")


FACILITY_QUALITY_3M_SQL = f"""WITH {OPERATIONS_CTE},
m AS (SELECT facility_name, operation_month, SUM(quality_score) AS s, COUNT(quality_score) AS c
      FROM ops_rows GROUP BY 1, 2)
SELECT a.facility_name, a.operation_month,
       CAST(SUM(b.s) AS DOUBLE) / NULLIF(SUM(b.c), 0) AS avg_quality_3m
FROM m a JOIN m b ON b.facility_name = a.facility_name
 AND b.operation_month BETWEEN CAST(a.operation_month - INTERVAL 2 MONTH AS DATE) AND a.operation_month
GROUP BY 1, 2"""

OPERATIONS_MEASURES_SQL = f"""WITH {OPERATIONS_CTE}
SELECT operation_type, fiscal_year, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       SUM(total_cost) AS total_cost, CAST(SUM(defect_count) AS BIGINT) AS defects,
       CAST(AVG(quality_score) AS DOUBLE) AS avg_quality, COUNT(*) AS operations
FROM ops_rows GROUP BY 1, 2"""

FACILITY_WEIGHTED_QUALITY_SQL = f"""WITH {OPERATIONS_CTE}
SELECT facility_name, fiscal_year,
       SUM(CASE WHEN quality_score IS NOT NULL AND quantity IS NOT NULL
                THEN CAST(quality_score AS DOUBLE) * quantity END)
         / NULLIF(CAST(SUM(CASE WHEN quality_score IS NOT NULL THEN quantity END) AS DOUBLE), 0)
         AS weighted_quality,
       CAST(SUM(CASE WHEN quality_score IS NOT NULL THEN quantity END) AS BIGINT) AS weight_total
FROM ops_rows GROUP BY 1, 2"""

RISK_SEVERITY_ORDER_SQL = f"""WITH {RISK_CTE}
SELECT risk_event_id, severity,
       CAST(CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
                          WHEN 'Low' THEN 4 END AS INTEGER) AS sort_order
FROM risk"""

SUBJECT_AREA_SLICES_SQL = f"""WITH {RISK_CTE}, {OPERATIONS_CTE},
slices(subject_area) AS (VALUES ('Risk - Credit'), ('Risk - Operational'), ('Operations - Inventory'),
  ('Operations - Shipping'), ('Operations - Production'), ('Operations - Quality')),
tagged AS (
  SELECT CASE risk_category WHEN 'Credit' THEN 'Risk - Credit'
                            WHEN 'Operational' THEN 'Risk - Operational' END AS subject_area,
         impact_amount AS amount FROM risk
  UNION ALL
  SELECT CASE operation_type WHEN 'inventory' THEN 'Operations - Inventory'
                             WHEN 'shipping' THEN 'Operations - Shipping'
                             WHEN 'production' THEN 'Operations - Production'
                             WHEN 'quality' THEN 'Operations - Quality' END, total_cost FROM ops_rows
)
SELECT s.subject_area, COUNT(t.subject_area) AS row_count, SUM(t.amount) AS amount
FROM slices s LEFT JOIN tagged t ON t.subject_area = s.subject_area
GROUP BY s.subject_area"""

OPEN_RISK_EXPOSURE_MONTHLY_SQL = f"""WITH {RISK_CTE},
m AS (SELECT risk_category, event_month, COUNT(*) AS events,
             COUNT(*) FILTER (WHERE status = 'Open') AS open_events,
             SUM(impact_amount) FILTER (WHERE status = 'Open') AS open_impact
      FROM risk GROUP BY 1, 2)
SELECT *, CAST(SUM(open_events) OVER (PARTITION BY risk_category ORDER BY event_month) AS BIGINT)
  AS cumulative_open
FROM m"""

TOP_RISK_EVENTS_MONTHLY_SQL = f"""WITH {RISK_CTE}
SELECT risk_category, event_month, risk_event_id, impact_amount, severity_rank
FROM risk WHERE severity_rank <= 3"""

DEFECTS_FISCAL_YTD_MONTHLY_SQL = f"""WITH {OPERATIONS_CTE},
m AS (SELECT facility_name, operation_month, {fiscal_year_sql('operation_month')} AS fiscal_year,
             CAST(SUM(defect_count) AS BIGINT) AS month_defects
      FROM ops_rows GROUP BY 1, 2, 3)
SELECT *, CAST(SUM(month_defects) OVER (PARTITION BY facility_name, fiscal_year ORDER BY operation_month)
  AS BIGINT) AS ytd_defects
FROM m"""


def _ops(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return operations_base(wh.operations_log, wh.products, wh.facilities, wh.divisions)


def _risk(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return risk_base(wh.risk_events, wh.divisions)


def facility_quality_3m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average quality per facility over the current and two preceding calendar months."""
    monthly = monthly_totals(
        _ops(spark, base_dir), ["facility_name"], "operation_month",
        {"__sum": F.sum("quality_score"), "__cnt": F.count("quality_score")},
    )
    return rolling_months_mean(
        monthly, ["facility_name"], "operation_month", "__sum", "__cnt", "avg_quality_3m", months=3
    ).select("facility_name", "operation_month", "avg_quality_3m")


def operations_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operations measures by their declared rules per operation type and fiscal year."""
    agg = aggregate_measures(
        _ops(spark, base_dir),
        ["operation_type", "fiscal_year"],
        {
            "total_quantity": ("SUM", "quantity"),
            "total_cost": ("SUM", "total_cost"),
            "defects": ("SUM", "defect_count"),
            "avg_quality": ("AVG", "quality_score"),
            "operations": ("COUNT", F.lit(1)),
        },
    )
    return agg.select(
        "operation_type", "fiscal_year",
        F.col("total_quantity").cast("bigint").alias("total_quantity"), "total_cost",
        F.col("defects").cast("bigint").alias("defects"),
        F.col("avg_quality").cast("double").alias("avg_quality"),
        F.col("operations").cast("bigint").alias("operations"),
    )


def facility_weighted_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity-weighted quality score per facility and fiscal year."""
    return weighted_score(
        _ops(spark, base_dir), ["facility_name", "fiscal_year"], "quality_score", "quantity",
        "weighted_quality", "weight_total",
    )


def risk_severity_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events with the business sort order of their severity (Critical first, unknown last)."""
    return _risk(spark, base_dir).select(
        "risk_event_id", "severity", severity_sort_order("severity").alias("sort_order")
    )


def subject_area_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and amount of each legacy risk and operations subject area, six rows always."""
    def tag(df: DataFrame, dataset: str, amount: str) -> DataFrame:
        expr = None
        for area, ds, col, value in SUBJECT_AREA_SLICES:
            if ds != dataset:
                continue
            cond = F.col(col) == F.lit(value)
            expr = F.when(cond, area) if expr is None else expr.when(cond, area)
        return df.select(expr.alias("subject_area"), F.col(amount).alias("amount"))

    tagged = tag(_risk(spark, base_dir), "risk", "impact_amount").unionByName(
        tag(_ops(spark, base_dir), "operations", "total_cost")
    )
    per_area = tagged.where(F.col("subject_area").isNotNull()).groupBy("subject_area").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount")
    )
    areas = spark.createDataFrame([(a,) for a, *_ in SUBJECT_AREA_SLICES], "subject_area string")
    return areas.join(per_area, "subject_area", "left").select(
        "subject_area",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("amount").cast("decimal(25,2)").alias("amount"),
    )


def open_risk_exposure_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, open events and open impact per category and month, with a cumulative open count."""
    is_open = F.col("status") == F.lit("Open")
    monthly = monthly_totals(
        _risk(spark, base_dir), ["risk_category"], "event_month",
        {
            "events": F.count(F.lit(1)).cast("bigint"),
            "open_events": F.count_if(is_open).cast("bigint"),
            "open_impact": F.sum(F.when(is_open, F.col("impact_amount"))),
        },
    )
    running = Window.partitionBy("risk_category").orderBy("event_month").rowsBetween(UNBOUNDED, CURRENT)
    return monthly.withColumn("cumulative_open", F.sum("open_events").over(running).cast("bigint"))


def top_risk_events_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest-impact events per category and month, ties included."""
    ranked = rank_desc_by_value(
        _risk(spark, base_dir), ["risk_category", "event_month"], "impact_amount", "severity_rank", top=3
    )
    return ranked.select(
        "risk_category", "event_month", "risk_event_id", "impact_amount", "severity_rank"
    )


def defects_fiscal_ytd_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defects per facility and month with the fiscal year-to-date total over calendar months."""
    monthly = monthly_totals(
        _ops(spark, base_dir), ["facility_name"], "operation_month",
        {"month_defects": F.sum("defect_count").cast("bigint")},
    ).withColumn("fiscal_year", fiscal_year("operation_month"))
    return fiscal_ytd(monthly, ["facility_name"], "operation_month", {"ytd_defects": "month_defects"}).select(
        "facility_name", "operation_month", "fiscal_year", "month_defects",
        F.col("ytd_defects").cast("bigint").alias("ytd_defects"),
    )


PRODUCT_QUALITY_VS_LINE_SQL = f"""WITH {OPERATIONS_CTE},
rated AS (SELECT * FROM operations WHERE quality_score IS NOT NULL),
per_line AS (SELECT product_line, fiscal_year, avg(CAST(quality_score AS DOUBLE)) AS line_avg_quality FROM rated GROUP BY 1, 2)
SELECT r.product_line, r.product_name, r.fiscal_year, count(*) AS rated_operations,
       avg(CAST(r.quality_score AS DOUBLE)) AS avg_quality, any_value(l.line_avg_quality) AS line_avg_quality
FROM rated r JOIN per_line l ON l.product_line IS NOT DISTINCT FROM r.product_line AND l.fiscal_year = r.fiscal_year
GROUP BY 1, 2, 3"""


def product_quality_vs_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average quality of each product beside that of all rated operations of its product line and fiscal year."""
    return level_measure(
        _ops(spark, base_dir).where(F.col("quality_score").isNotNull()),
        ["product_line", "product_name", "fiscal_year"], ["product_line", "fiscal_year"], F.col("quality_score"),
        "avg_quality", "line_avg_quality", rule="AVG", count_name="rated_operations",
    )
