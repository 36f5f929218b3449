"""Jobs that build, store and refresh the three governed datasets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import datasets as D
from ledgerlens.plans.sql_parts import FINANCE_COLUMNS_SQL, FINANCE_CTE, OPERATIONS_CTE, RISK_CTE
from ledgerlens.sources.sinks import publish_table, refresh_datasets, write_table
from ledgerlens.sources.warehouse import Warehouse, output_path, source_key

FINANCE_DATASET_SQL = f"WITH {FINANCE_CTE} SELECT * FROM finance"
RISK_DATASET_SQL = f"WITH {RISK_CTE} SELECT * FROM risk"
OPERATIONS_DATASET_SQL = f"WITH {OPERATIONS_CTE} SELECT * FROM operations"

FINANCE_BUDGET_ZERO_FILLED_SQL = f"""WITH {FINANCE_CTE}
SELECT {FINANCE_COLUMNS_SQL.replace('budget_amount, forecast_amount,',
  'COALESCE(budget_amount, 0.00) AS budget_amount, COALESCE(forecast_amount, 0.00) AS forecast_amount,')}
FROM finance"""

REFRESH_AS_OF = dt.date(2025, 1, 1)

DATASET_REFRESH_SNAPSHOT_SQL = f"""WITH {FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE}
SELECT 'Finance' AS dataset, fiscal_year, COUNT(*) AS row_count, DATE '2025-01-01' AS as_of
FROM finance GROUP BY fiscal_year
UNION ALL
SELECT 'Risk', fiscal_year, COUNT(*), DATE '2025-01-01' FROM risk GROUP BY fiscal_year
UNION ALL
SELECT 'Operations', fiscal_year, COUNT(*), DATE '2025-01-01' FROM operations GROUP BY fiscal_year"""


def _stored(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a dataset under the shared storage root, partitioned by fiscal year, and read it back."""
    return write_table(df, output_path(spark, f"datasets/{name}", base_dir), partition_by=["fiscal_year"])


def finance_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Governed finance dataset: posted ledger lines flattened with account, cost center,
    division, fiscal calendar and approved budget, plus prior-row and year-to-date windows.
    Stored as the finance table partitioned by fiscal year."""
    return _stored(spark, base_dir, "finance", D.finance_from(Warehouse(spark, base_dir)))


def risk_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Governed risk dataset: events with division and fiscal calendar, running open-event
    count per category and monthly impact rank. Stored partitioned by fiscal year."""
    return _stored(spark, base_dir, "risk", D.risk_from(Warehouse(spark, base_dir)))


def operations_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Governed operations dataset: operations with product, facility, division and fiscal
    year, the 3-row rolling quality average and fiscal year-to-date defects per facility.
    Stored partitioned by fiscal year."""
    return _stored(spark, base_dir, "operations", D.operations_from(Warehouse(spark, base_dir)))


def fill_missing_budget(df: DataFrame, cols=("budget_amount", "forecast_amount")) -> DataFrame:
    """NULL budget and forecast amounts become 0.00; every other column is unchanged."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def finance_budget_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finance dataset as loaded for reporting: missing budget and forecast become zero.
    ``budget_ytd`` keeps its dataset value, so it can stay NULL beside a 0.00 budget."""
    return fill_missing_budget(D.finance_from(Warehouse(spark, base_dir)))


def refresh_snapshots(spark: SparkSession, base_dir: str, as_of: dt.date, root: str | None = None) -> DataFrame:
    """Store full snapshots of the three datasets under ``as_of``; report rows per fiscal year.

    The three become current together, or none does. A rerun for the same ``as_of`` replaces that
    snapshot; other dates stay. The report counts the stored rows.
    """
    wh = Warehouse(spark, base_dir)
    built = {"finance": D.finance_from(wh), "risk": D.risk_from(wh), "operations": D.operations_from(wh)}
    stored = refresh_datasets(built, root or output_path(spark, "snapshots", base_dir), as_of)
    return reduce(DataFrame.unionByName, [
        df.groupBy("fiscal_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name.title()).alias("dataset"), "fiscal_year", "row_count", F.lit(as_of).alias("as_of"))
        for name, df in stored.items()
    ])


def dataset_refresh_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily refresh for 2025-01-01: store dated snapshots of the finance, risk and operations
    datasets and report rows written per dataset and fiscal year."""
    return refresh_snapshots(spark, base_dir, REFRESH_AS_OF)


#: The published datasets: how each is built, and its columns in order.
PUBLISHED = {
    "Finance": (D.finance_from, D.FINANCE_COLUMNS),
    "Risk": (D.risk_from, D.RISK_COLUMNS),
    "Operations": (D.operations_from, D.OPERATIONS_COLUMNS),
}


def publish_datasets(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Store the three datasets and publish each in Spark's catalog; returns the names they can be read by."""
    wh = Warehouse(spark, base_dir)
    return {
        label: publish_table(build(wh), output_path(spark, f"published/{label.lower()}", base_dir), f"{label.lower()}_{source_key(base_dir)}")
        for label, (build, _) in PUBLISHED.items()
    }


def column_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, row_count, filled_rows) for each column of ``df``; zeros if it is empty."""
    columns = list(enumerate(df.schema.fields, 1))
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(f.name) for _, f in columns]).alias("filled"))
    return totals.select("row_count", F.inline(F.arrays_zip(
        F.array(*[F.lit(f.name) for _, f in columns]).alias("column_name"),
        F.array(*[F.lit(i) for i, _ in columns]).alias("position"),
        F.array(*[F.lit(f.dataType.simpleString()) for _, f in columns]).alias("data_type"),
        F.col("filled").alias("filled_rows"),
    ))).select("column_name", "position", "data_type", "row_count", "filled_rows")


def column_fill(df: DataFrame) -> DataFrame:
    """``column_counts`` with ``distinct_values``, the number of different values; floating-point columns have none.

    Values are first made distinct where they are read, so a value that fills half a column is shuffled once per task.
    A task reads one column only, and keeps the different values of no other.
    """
    exact = [(i, f.name) for i, f in enumerate(df.schema.fields, 1) if f.dataType.typeName() not in ("double", "float")]
    values = reduce(DataFrame.union, [df.select(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in exact])
    distinct = values.where("value IS NOT NULL").distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values"))
    counted = F.when(F.col("position").isin([i for i, _ in exact]), F.coalesce("distinct_values", F.lit(0)))
    return column_counts(df).join(distinct, "position", "left").select(
        "column_name", "position", "data_type", "row_count", "filled_rows", counted.cast("bigint").alias("distinct_values")
    )


def dataset_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data dictionary: each column of the three published datasets with its type and how far it is filled."""
    names = publish_datasets(spark, base_dir)
    return reduce(DataFrame.unionByName, [
        column_fill(spark.table(names[label]).select(*columns)).select(F.lit(label).alias("dataset"), "*")
        for label, (_, columns) in PUBLISHED.items()
    ])


DATASET_DICTIONARY_SQL = f"WITH {FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{label}' AS dataset, '{column}' AS column_name, {position} AS position,
  replace(replace(lower(any_value(typeof({column}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
  count(*) AS row_count, count({column}) AS filled_rows,
  {'NULL' if column == 'quality_score_3m_avg' else f'count(DISTINCT {column})'} AS distinct_values
FROM {label.lower()}"""
    for label, (_, columns) in PUBLISHED.items() for position, column in enumerate(columns, 1)
)
