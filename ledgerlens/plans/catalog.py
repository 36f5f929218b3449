"""Migration inventory and legacy-catalog jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerlens.functions.rules import classify_subject_area
from ledgerlens.operators import catalog as C
from ledgerlens.operators import inventory as I
from ledgerlens.operators.profile import logical_sources_of, read_physical_model
from ledgerlens.plans.datasets import DATASET_DICTIONARY_SQL, PUBLISHED, column_counts
from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.sinks import export_report, read_export
from ledgerlens.sources.warehouse import Warehouse, output_path

STATUS_REPORT_SCHEMA = StructType(
    [
        StructField("status", StringType(), True),
        StructField("report_count", LongType(), True),
        StructField("pct", DoubleType(), True),
    ]
)

MIGRATION_STATUS_REPORT_SQL = """WITH s AS (
  SELECT CASE WHEN status IS NULL OR status = '' THEN 'unknown' ELSE status END AS status FROM report_inventory)
SELECT status, COUNT(*) AS report_count,
       round(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM report_inventory), 1) AS pct
FROM s GROUP BY 1"""

DATASET_BREAKDOWN_SQL = """SELECT CASE WHEN target_dataset IS NULL OR target_dataset = '' THEN 'unmapped'
            ELSE target_dataset END AS target_dataset, COUNT(*) AS report_count
FROM report_inventory GROUP BY 1"""

UNMAPPED_REPORTS_SQL = """WITH u AS (
  SELECT COALESCE(report_name, 'unnamed') AS report_name, COALESCE(subject_area, 'unknown') AS subject_area
  FROM report_inventory WHERE target_dataset IS NULL OR target_dataset = '')
SELECT report_name, subject_area, (SELECT COUNT(*) FROM u) AS unmapped_total
FROM u ORDER BY report_name, subject_area LIMIT 10"""

MIGRATION_PROGRESS_SQL = """SELECT CASE GROUPING(target_dataset, subject_area) WHEN 0 THEN 'subject_area'
            WHEN 1 THEN 'dataset' ELSE 'overall' END AS level,
       target_dataset, subject_area,
       COUNT(*) FILTER (WHERE status = 'migrated') AS migrated, COUNT(*) AS total,
       round(COUNT(*) FILTER (WHERE status = 'migrated') * 100.0 / COUNT(*), 1) AS pct
FROM report_inventory GROUP BY ROLLUP (target_dataset, subject_area)"""

CONSOLIDATION_SUMMARY_SQL = """WITH p AS (
  SELECT DISTINCT target_dataset, subject_area FROM column_map
  WHERE subject_area IS NOT NULL AND target_dataset IS NOT NULL)
SELECT target_dataset, COUNT(*) AS subject_areas, CAST(NULL AS BIGINT) AS datasets FROM p GROUP BY 1
UNION ALL
SELECT NULL, COUNT(DISTINCT subject_area), COUNT(DISTINCT target_dataset) FROM p"""

_FAMILY_SQL = """CASE WHEN {c} IN ('Finance - GL', 'Finance - AP', 'Finance - AR', 'Finance - Budget') THEN 'Finance'
     WHEN {c} IN ('Risk - Credit', 'Risk - Operational') THEN 'Risk'
     WHEN {c} IN ('Operations - Inventory', 'Operations - Shipping', 'Operations - Production',
                  'Operations - Quality') THEN 'Operations'
     ELSE 'Other' END"""

SUBJECT_AREA_CLASSIFICATION_SQL = f"""SELECT report_name, subject_area, {_FAMILY_SQL.format(c='subject_area')} AS family
FROM report_inventory"""

SUBJECT_AREA_COLUMN_INVENTORY_SQL = f"""SELECT subject_area, presentation_table,
       {_FAMILY_SQL.format(c='subject_area')} AS family, COUNT(*) AS column_count
FROM column_map GROUP BY 1, 2"""

PRESENTATION_COLUMN_MAPPING_SQL = """WITH p AS (
  SELECT DISTINCT subject_area, presentation_column, target_column FROM column_map
  WHERE target_column IS NOT NULL AND NOT starts_with(target_column, '('))
SELECT subject_area, presentation_column, target_column,
       COUNT(*) OVER (PARTITION BY subject_area, presentation_column) > 1
       OR COUNT(*) OVER (PARTITION BY subject_area, target_column) > 1 AS conflict
FROM p"""

NORMALIZED_PRESENTATION_NAMES_SQL = """WITH n AS (
  SELECT DISTINCT presentation_column,
         replace(replace(lower(presentation_column), ' ', '_'), '/', '_') AS normalized_name
  FROM column_map WHERE presentation_column IS NOT NULL)
SELECT presentation_column, normalized_name, COUNT(*) OVER (PARTITION BY normalized_name) > 1 AS collides
FROM n"""

PRESENTATION_COLUMN_LISTING_SQL = """SELECT subject_area, presentation_table, presentation_column, logical_column,
       data_type FROM column_map"""


def status_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Reports per migration status with share of the inventory, exported as headed CSV.

    Returns the exported report read back with its declared schema, so what
    the caller sees is exactly what the file holds.
    """
    report = I.status_breakdown(Warehouse(spark, base_dir).report_inventory)
    path = path or output_path(spark, "exports/migration_status_report", base_dir)
    ordered = report.coalesce(1).sortWithinPartitions(F.desc("report_count"), "status")
    return read_export(spark, export_report(ordered, path), STATUS_REPORT_SCHEMA)


def migration_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migration status report: reports per status and share, most common first, as CSV."""
    return status_report(spark, base_dir)


def dataset_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventoried reports per target dataset; absent targets count as unmapped."""
    return I.dataset_breakdown(Warehouse(spark, base_dir).report_inventory)


def unmapped_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten unmapped reports with the smallest names, with the number of unmapped reports."""
    return I.unmapped_reports(Warehouse(spark, base_dir).report_inventory, limit=10)


def migration_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrated and total reports per dataset and subject area, per dataset and overall."""
    return I.migration_progress(Warehouse(spark, base_dir).report_inventory)


def consolidation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy subject areas feeding each target dataset, and the overall reduction."""
    return I.consolidation_summary(Warehouse(spark, base_dir).column_map)


def subject_area_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family (Finance, Risk, Operations, Other) of each report's subject area, by exact name."""
    reports = Warehouse(spark, base_dir).report_inventory
    return reports.select("report_name", "subject_area", classify_subject_area("subject_area").alias("family"))


def subject_area_column_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column count per legacy subject area and presentation table, with the family."""
    return C.subject_area_inventory(Warehouse(spark, base_dir).column_map)


def presentation_column_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject area, presentation column to dataset column, skipping placeholders."""
    return C.column_renames(Warehouse(spark, base_dir).column_map)


def normalized_presentation_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy presentation column names normalised into dataset field names."""
    return C.normalized_names(Warehouse(spark, base_dir).column_map)


def presentation_column_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user-facing legacy column with subject area, table, logical column and type."""
    return C.presentation_columns(Warehouse(spark, base_dir).column_map)


#: Tables whose schemas and data the model listings read, and the fact tables among them.
MODEL_TABLES = (
    "accounts", "budget_lines", "column_map", "cost_centers", "divisions", "facilities", "gl_entries", "operations_log",
    "products", "report_inventory", "risk_events", "user_grants",
)
FACT_TABLES = ("budget_lines", "gl_entries", "operations_log", "risk_events")


def _model_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    wh = Warehouse(spark, base_dir)
    return {name: wh.table(name) for name in MODEL_TABLES}


def physical_column_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column of the warehouse's tables with its type, and whether it holds NULLs."""
    return C.physical_columns(*read_physical_model(_model_tables(spark, base_dir), "warehouse", "parquet"))


def logical_source_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tables behind each fact table, found by the ids that they share."""
    return C.logical_sources(logical_sources_of(_model_tables(spark, base_dir), list(FACT_TABLES)))


PHYSICAL_COLUMN_LISTING_SQL = "\nUNION ALL ".join(
    f"""SELECT 'warehouse' AS schema_name, '{name}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
  coalesce(bool_or({field.name} IS NULL), false) AS nullable, 'parquet' AS connection_pool, {place} AS ordinal_position FROM {name}"""
    for name in MODEL_TABLES for place, field in enumerate(TABLE_SCHEMAS[name].fields, 1)
)


LEGACY_COLUMN_COVERAGE_SQL = f"""WITH served AS ({DATASET_DICTIONARY_SQL}),
wanted AS (SELECT DISTINCT subject_area, presentation_column, data_type, target_dataset, target_column FROM column_map)
SELECT w.*, CASE
    WHEN w.target_dataset IS NULL OR w.target_column IS NULL THEN 'no_target'
    WHEN starts_with(w.target_column, '(') THEN 'placeholder'
    WHEN s.column_name IS NULL THEN 'missing'
    WHEN NOT coalesce(CASE w.data_type WHEN 'VARCHAR' THEN s.data_type = 'string' WHEN 'DATE' THEN s.data_type = 'date'
      WHEN 'INTEGER' THEN s.data_type IN ('int', 'bigint') WHEN 'DECIMAL' THEN s.data_type LIKE 'decimal%' OR s.data_type = 'double' END, false) THEN 'wrong_type'
    WHEN s.filled_rows = 0 THEN 'empty' ELSE 'served' END AS result,
  CASE WHEN NOT starts_with(w.target_column, '(') THEN s.filled_rows END AS filled_rows
FROM wanted w LEFT JOIN served s ON s.dataset = w.target_dataset AND s.column_name = w.target_column"""


def legacy_column_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each legacy report column, whether the datasets serve it: column present, type fitting, values filled."""
    wh = Warehouse(spark, base_dir)
    served = reduce(DataFrame.unionByName, [
        column_counts(build(wh).select(*columns)).select(F.lit(label).alias("target_dataset"), F.col("column_name").alias("target_column"), F.col("data_type").alias("served_type"), "filled_rows")
        for label, (build, columns) in PUBLISHED.items()
    ])
    wanted = wh.column_map.select("subject_area", "presentation_column", "data_type", "target_dataset", "target_column").distinct()
    kind, served_type = F.col("data_type"), F.col("served_type")
    fits = (
        ((kind == "VARCHAR") & (served_type == "string")) | ((kind == "DATE") & (served_type == "date"))
        | ((kind == "INTEGER") & served_type.isin("int", "bigint"))
        | ((kind == "DECIMAL") & (served_type.startswith("decimal") | (served_type == "double")))
    )
    result = (
        F.when(F.col("target_dataset").isNull() | F.col("target_column").isNull(), "no_target")
        .when(F.col("target_column").startswith("("), "placeholder")
        .when(served_type.isNull(), "missing")
        .when(~F.coalesce(fits, F.lit(False)), "wrong_type")
        .when(F.col("filled_rows") == 0, "empty")
        .otherwise("served")
    )
    return wanted.join(served, ["target_dataset", "target_column"], "left").select(
        "subject_area", "presentation_column", "data_type", "target_dataset", "target_column", result.alias("result"), "filled_rows"
    )
