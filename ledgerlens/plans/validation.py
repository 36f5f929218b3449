"""Validation jobs: record counts, totals, measures, dimensions, freshness and the suite.

Each job compares a source table with the governed dataset built from it.
Sides are aggregated by Spark and only result rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import date_from_key
from ledgerlens.functions.checks import DEFAULT_TOLERANCE_PCT
from ledgerlens.operators import reconcile as R
from ledgerlens.operators.datasets import finance_base, ledger_star, operations_base, risk_base
from ledgerlens.operators.ledger import approved_budget, posted_entries, slice_period, with_key_calendar
from ledgerlens.plans.sql_parts import (
    FINANCE_CTE,
    GL_CALENDAR_CTE,
    OPERATIONS_CTE,
    RISK_CTE,
    fiscal_year_sql,
)
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.warehouse import Warehouse, output_path

DATASETS = ("Finance", "Risk", "Operations")
PERIOD_START = dt.date(2020, 7, 1)
PERIOD_END = dt.date(2024, 6, 30)
FRESHNESS_AS_OF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
FRESHNESS_MAX_HOURS = 24


@dataclass
class DatasetPair:
    """One governed dataset and the source it is reconciled against."""

    name: str
    source: DataFrame
    target: DataFrame
    measure: str
    date_col: str
    measures: tuple[str, ...]


class DatasetPairs(Mapping):
    """Dataset pairs by name, each built on first use, so a missing table fails only the datasets that need it."""

    def __init__(self, builders: dict[str, Callable[[], DatasetPair]]):
        self._builders = builders
        self._built: dict[str, DatasetPair] = {}

    def __getitem__(self, name: str) -> DatasetPair:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def dataset_pairs(wh: Warehouse) -> DatasetPairs:
    """Source and target rows of each dataset.

    Targets are the dataset rows before their windows: windows add columns but
    never change which rows exist, so counts, totals and dimension values are
    the same and the window shuffles are skipped.
    """
    return DatasetPairs({
        "Finance": lambda: DatasetPair(
            "Finance", posted_entries(wh.gl_entries),
            finance_base(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines), "net_amount", "posting_date",
            ("debit_amount", "credit_amount", "net_amount"),
        ),
        "Risk": lambda: DatasetPair(
            "Risk", wh.risk_events, risk_base(wh.risk_events, wh.divisions), "impact_amount", "event_date",
            ("probability_score", "impact_amount"),
        ),
        "Operations": lambda: DatasetPair(
            "Operations", wh.operations_log,
            operations_base(wh.operations_log, wh.products, wh.facilities, wh.divisions),
            "total_cost", "operation_date",
            ("quantity", "unit_cost", "total_cost", "quality_score", "defect_count"),
        ),
    })


# --------------------------------------------------------------------------- SQL

_SIDES_SQL = f"""{FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE},
posted AS (SELECT * FROM gl_entries WHERE is_reversed = false AND is_template = false)"""

DATASET_RECORD_COUNTS_SQL = f"""WITH {_SIDES_SQL}
SELECT 'source' AS side, 'Finance' AS dataset, COUNT(*) AS row_count FROM posted
UNION ALL SELECT 'source', 'Risk', COUNT(*) FROM risk_events
UNION ALL SELECT 'source', 'Operations', COUNT(*) FROM operations_log
UNION ALL SELECT 'target', 'Finance', COUNT(*) FROM finance
UNION ALL SELECT 'target', 'Risk', COUNT(*) FROM risk
UNION ALL SELECT 'target', 'Operations', COUNT(*) FROM operations"""

DATASET_NOT_EMPTY_SQL = f"""WITH {_SIDES_SQL},
c AS (SELECT 'Finance' AS dataset, COUNT(*) AS n FROM finance
      UNION ALL SELECT 'Risk', COUNT(*) FROM risk
      UNION ALL SELECT 'Operations', COUNT(*) FROM operations)
SELECT 'not_empty' AS check_name, dataset, n > 0 AS passed, CAST(NULL AS DOUBLE) AS source_value,
       CAST(n AS DOUBLE) AS target_value, CAST(NULL AS DOUBLE) AS variance_pct,
       CAST(NULL AS VARCHAR) AS detail
FROM c"""


def _count_check_sql(where_fin: str, where_risk: str, where_ops: str) -> str:
    return f"""WITH {_SIDES_SQL},
s AS (SELECT 'Finance' AS dataset, COUNT(*) AS n FROM posted {where_fin.format(p='posting_date')}
      UNION ALL SELECT 'Risk', COUNT(*) FROM risk_events {where_risk}
      UNION ALL SELECT 'Operations', COUNT(*) FROM operations_log {where_ops}),
t AS (SELECT 'Finance' AS dataset, COUNT(*) AS n FROM finance {where_fin.format(p='posting_date')}
      UNION ALL SELECT 'Risk', COUNT(*) FROM risk {where_risk}
      UNION ALL SELECT 'Operations', COUNT(*) FROM operations {where_ops})
SELECT s.dataset, s.n AS source_rows, t.n AS target_rows, s.n - t.n AS difference,
       round(abs(s.n - t.n) * 100.0 / NULLIF(s.n, 0), 4) AS variance_pct,
       CASE WHEN s.n = 0 AND t.n <> 0 THEN 'FAIL'
            WHEN abs(s.n - t.n) * 100 <= 1.0 * s.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM s JOIN t USING (dataset)"""


LEDGER_COUNT_RECONCILIATION_SQL = _count_check_sql("", "", "")
PERIOD_COUNT_RECONCILIATION_SQL = _count_check_sql(
    "WHERE {p} BETWEEN DATE '2020-07-01' AND DATE '2024-06-30'",
    "WHERE event_date BETWEEN DATE '2020-07-01' AND DATE '2024-06-30'",
    "WHERE operation_date BETWEEN DATE '2020-07-01' AND DATE '2024-06-30'",
)

LEDGER_FISCAL_YEAR_TOTALS_SQL = f"""WITH {FINANCE_CTE}
SELECT 'source' AS side, {fiscal_year_sql('calendar_date')} AS fiscal_year,
       SUM(debit_amount) AS total_debit, SUM(credit_amount) AS total_credit, SUM(net_amount) AS total_net
FROM gl_cal WHERE is_reversed = false AND is_template = false AND calendar_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'target', fiscal_year, SUM(debit_amount), SUM(credit_amount), SUM(net_amount)
FROM finance GROUP BY 2"""

CONTROL_TOTALS_SQL = f"""WITH {_SIDES_SQL}
SELECT 'Finance' AS dataset, CAST(fiscal_year AS VARCHAR) AS group_value, SUM(net_amount) AS total,
       COUNT(*) AS row_count FROM finance GROUP BY 2
UNION ALL SELECT 'Risk', risk_category, SUM(impact_amount), COUNT(*) FROM risk GROUP BY 2
UNION ALL SELECT 'Operations', operation_type, SUM(total_cost), COUNT(*) FROM operations GROUP BY 2"""

DIVISION_YEAR_VARIANCE_SQL = f"""WITH {FINANCE_CTE},
s AS (SELECT {fiscal_year_sql('g.calendar_date')} AS fiscal_year, d.division, SUM(g.net_amount) AS source_total
      FROM gl_cal g JOIN divisions d ON d.division_id = g.division_id
      WHERE g.is_reversed = false AND g.is_template = false AND g.calendar_date IS NOT NULL
      GROUP BY 1, 2),
t AS (SELECT fiscal_year, division, SUM(net_amount) AS target_total FROM finance GROUP BY 1, 2),
j AS (SELECT COALESCE(s.fiscal_year, t.fiscal_year) AS fiscal_year, COALESCE(s.division, t.division) AS division,
             s.source_total, t.target_total
      FROM s FULL JOIN t ON s.fiscal_year IS NOT DISTINCT FROM t.fiscal_year
                        AND s.division IS NOT DISTINCT FROM t.division)
SELECT fiscal_year, division, source_total, target_total, source_total - target_total AS difference,
       round(abs(CAST(source_total AS DOUBLE) - CAST(target_total AS DOUBLE)) * 100
             / NULLIF(abs(CAST(source_total AS DOUBLE)), 0), 4) AS variance_pct,
       CASE WHEN (source_total IS NULL) <> (target_total IS NULL) THEN 'FAIL'
            WHEN source_total = 0 AND target_total <> 0 THEN 'FAIL'
            WHEN abs(source_total - target_total) * 100 > 1.0 * abs(source_total) THEN 'FAIL'
            ELSE 'PASS' END AS status
FROM j"""


def _profile_sql(dataset: str, table: str, measures: tuple[str, ...]) -> str:
    parts = []
    for m in measures:
        for stat, expr in (
            ("sum", f"CAST(SUM({m}) AS DOUBLE)"),
            ("avg", f"CAST(SUM({m}) AS DOUBLE) / NULLIF(COUNT({m}), 0)"),
            ("min", f"CAST(MIN({m}) AS DOUBLE)"),
            ("max", f"CAST(MAX({m}) AS DOUBLE)"),
        ):
            parts.append(f"SELECT '{dataset}' AS dataset, '{m}' AS measure, '{stat}' AS stat, {expr} AS v FROM {table}")
    return "\nUNION ALL ".join(parts)


_FIN_M = ("debit_amount", "credit_amount", "net_amount")
_RISK_M = ("probability_score", "impact_amount")
_OPS_M = ("quantity", "unit_cost", "total_cost", "quality_score", "defect_count")

MEASURE_PROFILE_COMPARISON_SQL = f"""WITH {_SIDES_SQL},
s AS ({_profile_sql('Finance', 'posted', _FIN_M)}
      UNION ALL {_profile_sql('Risk', 'risk_events', _RISK_M)}
      UNION ALL {_profile_sql('Operations', 'operations_log', _OPS_M)}),
t AS ({_profile_sql('Finance', 'finance', _FIN_M)}
      UNION ALL {_profile_sql('Risk', 'risk', _RISK_M)}
      UNION ALL {_profile_sql('Operations', 'operations', _OPS_M)})
SELECT s.dataset, s.measure, s.stat, s.v AS source_value, t.v AS target_value,
       abs(s.v - t.v) * 100 / NULLIF(abs(s.v), 0) AS variance_pct,
       CASE WHEN (s.v IS NULL) <> (t.v IS NULL) THEN 'FAIL'
            WHEN s.v = 0 AND t.v <> 0 THEN 'FAIL'
            WHEN abs(s.v - t.v) * 100 > 1.0 * abs(s.v) THEN 'FAIL' ELSE 'PASS' END AS status
FROM s JOIN t USING (dataset, measure, stat)"""

DIMENSION_VALUE_LISTS_SQL = """SELECT DISTINCT 'division' AS dimension, division AS value1, CAST(NULL AS VARCHAR) AS value2
FROM divisions
UNION SELECT DISTINCT 'account', account_code, account_name FROM accounts
UNION SELECT DISTINCT 'cost_center', cost_center_name, NULL FROM cost_centers"""

DIVISION_ROW_COVERAGE_SQL = f"""WITH {FINANCE_CTE}
SELECT division, COUNT(*) AS row_count FROM finance GROUP BY 1"""

DIMENSION_VALUE_DIFF_SQL = f"""WITH {_SIDES_SQL},
s AS (SELECT DISTINCT 'division' AS dimension, division AS value FROM divisions
      UNION SELECT 'cost_center', cost_center_name FROM cost_centers
      UNION SELECT 'account_code', account_code FROM accounts
      UNION SELECT 'risk_subcategory', risk_subcategory FROM risk_events
      UNION SELECT 'facility', facility_name FROM facilities),
t AS (SELECT DISTINCT 'division' AS dimension, division AS value FROM finance
      UNION SELECT 'cost_center', cost_center_name FROM finance
      UNION SELECT 'account_code', account_code FROM finance
      UNION SELECT 'risk_subcategory', risk_subcategory FROM risk
      UNION SELECT 'facility', facility_name FROM operations)
SELECT dimension, value, 'missing_in_target' AS kind
FROM (SELECT * FROM s WHERE value IS NOT NULL EXCEPT SELECT * FROM t)
UNION ALL
SELECT dimension, value, 'extra_in_target'
FROM (SELECT * FROM t WHERE value IS NOT NULL EXCEPT SELECT * FROM s)"""

LEDGER_FRESHNESS_SQL = """WITH n AS (
  SELECT 'gl_entries' AS table_name, CAST(MAX(loaded_at) AS TIMESTAMP) AS newest FROM gl_entries
  UNION ALL SELECT 'budget_lines', CAST(MAX(loaded_at) AS TIMESTAMP) FROM budget_lines
  UNION ALL SELECT 'risk_events', CAST(MAX(reported_at) AS TIMESTAMP) FROM risk_events)
SELECT table_name, newest,
       COALESCE(newest >= TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 24 HOUR, false) AS passed
FROM n"""

COUNT_GAP_ATTRIBUTION_SQL = f"""WITH {GL_CALENDAR_CTE}
SELECT reason, COUNT(*) AS row_count FROM (
  SELECT CASE
    WHEN g.is_reversed THEN 'reversed'
    WHEN g.is_template THEN 'template'
    WHEN g.is_reversed IS NULL OR g.is_template IS NULL THEN 'null_flag'
    WHEN g.calendar_date IS NULL THEN 'bad_date_key'
    WHEN a.account_id IS NULL OR c.cost_center_id IS NULL OR d.division_id IS NULL THEN 'orphan_dimension'
    ELSE 'kept' END AS reason
  FROM gl_cal g
  LEFT JOIN accounts a ON a.account_id = g.account_id
  LEFT JOIN cost_centers c ON c.cost_center_id = g.cost_center_id
  LEFT JOIN divisions d ON d.division_id = g.division_id
) GROUP BY 1"""


def _integrity_sql(name: str, fact: str, fact_keys: list[str], dim: str, dim_keys: list[str]) -> str:
    dk = ", ".join(dim_keys)
    on = " AND ".join(f"f.{a} = m.{b}" for a, b in zip(fact_keys, dim_keys))
    return f"""SELECT '{name}' AS relationship, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE COALESCE(m.c, 0) = 0) AS dropped_rows,
       COUNT(*) FILTER (WHERE m.c >= 2) AS multiplied_rows,
       CAST(COALESCE(SUM(CASE WHEN m.c >= 2 THEN m.c - 1 END), 0) AS BIGINT) AS extra_rows
FROM {fact} f LEFT JOIN (SELECT {dk}, COUNT(*) AS c FROM {dim} GROUP BY {dk}) m ON {on}"""


JOIN_INTEGRITY_SQL = f"""WITH {FINANCE_CTE},
approved AS (SELECT * FROM budget_lines WHERE budget_version = 'APPROVED')
{_integrity_sql('gl_entries.account_id', 'gl_entries', ['account_id'], 'accounts', ['account_id'])}
UNION ALL {_integrity_sql('gl_entries.cost_center_id', 'gl_entries', ['cost_center_id'], 'cost_centers', ['cost_center_id'])}
UNION ALL {_integrity_sql('gl_entries.division_id', 'gl_entries', ['division_id'], 'divisions', ['division_id'])}
UNION ALL {_integrity_sql('risk_events.division_id', 'risk_events', ['division_id'], 'divisions', ['division_id'])}
UNION ALL {_integrity_sql('operations_log.product_id', 'operations_log', ['product_id'], 'products', ['product_id'])}
UNION ALL {_integrity_sql('operations_log.facility_id', 'operations_log', ['facility_id'], 'facilities', ['facility_id'])}
UNION ALL {_integrity_sql('operations_log.division_id', 'operations_log', ['division_id'], 'divisions', ['division_id'])}
UNION ALL {_integrity_sql('finance.budget', 'posted_star', ['account_code', 'cost_center_name', 'period_month'],
                          'approved', ['account_code', 'cost_center_name', 'budget_month'])}"""

_DIMENSION_SIDES = {
    ("Finance", "finance"): {"division": "divisions", "account_code": "accounts", "cost_center_name": "cost_centers"},
    ("Risk", "risk"): {"division": "divisions", "risk_category": "risk_events", "risk_subcategory": "risk_events"},
    ("Operations", "operations"): {"division": "divisions", "facility_name": "facilities", "operation_type": "operations_log"},
}


def _dimension_check_sql(dataset: str, target: str, dimension: str, source: str) -> str:
    only = "SELECT COUNT(*) FROM (SELECT {d} FROM {a} WHERE {d} IS NOT NULL EXCEPT SELECT {d} FROM {b})"
    missing = only.format(d=dimension, a=source, b=target)
    extra = only.format(d=dimension, a=target, b=source)
    return f"""SELECT '{dataset}' AS dataset, '{dimension}' AS dimension,
  (SELECT COUNT(DISTINCT {dimension}) FROM {source}) AS source_values,
  (SELECT COUNT(DISTINCT {dimension}) FROM {target}) AS target_values,
  (SELECT COUNT({dimension}) FROM {source}) AS source_rows, (SELECT COUNT({dimension}) FROM {target}) AS target_rows,
  ({missing}) AS missing_values, ({extra}) AS extra_values, ({missing}) = 0 AND ({extra}) = 0 AS passed"""


DIMENSION_VALUES_BY_DATASET_SQL = f"WITH {_SIDES_SQL}\n" + "\nUNION ALL ".join(
    _dimension_check_sql(dataset, target, dimension, source)
    for (dataset, target), dimensions in _DIMENSION_SIDES.items() for dimension, source in dimensions.items()
)

_SUITE_SQL_BODY = f"""{_SIDES_SQL},
s AS (SELECT 'Finance' AS dataset, COUNT(*) AS n, SUM(net_amount) AS total FROM posted
      UNION ALL SELECT 'Risk', COUNT(*), SUM(impact_amount) FROM risk_events
      UNION ALL SELECT 'Operations', COUNT(*), SUM(total_cost) FROM operations_log),
t AS (SELECT 'Finance' AS dataset, COUNT(*) AS n, SUM(net_amount) AS total FROM finance
      UNION ALL SELECT 'Risk', COUNT(*), SUM(impact_amount) FROM risk
      UNION ALL SELECT 'Operations', COUNT(*), SUM(total_cost) FROM operations),
sd AS (SELECT DISTINCT division FROM divisions WHERE division IS NOT NULL),
td AS (SELECT DISTINCT 'Finance' AS dataset, division FROM finance WHERE division IS NOT NULL
       UNION SELECT DISTINCT 'Risk', division FROM risk WHERE division IS NOT NULL
       UNION SELECT DISTINCT 'Operations', division FROM operations WHERE division IS NOT NULL),
dims AS (SELECT ds.dataset, (SELECT COUNT(*) FROM sd) AS s_n,
                (SELECT COUNT(*) FROM td WHERE td.dataset = ds.dataset) AS t_n,
                (SELECT COUNT(*) FROM td JOIN sd USING (division) WHERE td.dataset = ds.dataset) AS both_n
         FROM (VALUES ('Finance'), ('Risk'), ('Operations')) ds(dataset)),
results AS (
  SELECT 'record_count' AS check_name, s.dataset,
         NOT (s.n = 0 AND t.n <> 0) AND abs(s.n - t.n) * 100 <= 1.0 * s.n AS passed,
         CAST(s.n AS DOUBLE) AS source_value, CAST(t.n AS DOUBLE) AS target_value,
         round(abs(s.n - t.n) * 100.0 / NULLIF(s.n, 0), 4) AS variance_pct, CAST(NULL AS VARCHAR) AS detail
  FROM s JOIN t USING (dataset)
  UNION ALL
  SELECT 'aggregate_total', s.dataset,
         CASE WHEN (s.total IS NULL) <> (t.total IS NULL) THEN false
              WHEN s.total IS NULL THEN true
              WHEN s.total = 0 AND t.total <> 0 THEN false
              ELSE abs(s.total - t.total) * 100 <= 1.0 * abs(s.total) END,
         CAST(s.total AS DOUBLE), CAST(t.total AS DOUBLE),
         abs(CAST(s.total AS DOUBLE) - CAST(t.total AS DOUBLE)) * 100 / NULLIF(abs(CAST(s.total AS DOUBLE)), 0),
         NULL
  FROM s JOIN t USING (dataset)
  UNION ALL
  SELECT 'dimension_values', dataset, s_n = t_n AND both_n = s_n, CAST(s_n AS DOUBLE), CAST(t_n AS DOUBLE),
         NULL, NULL FROM dims
  UNION ALL
  SELECT 'not_empty', dataset, n > 0, NULL, CAST(n AS DOUBLE), NULL, NULL FROM t
)"""

VALIDATION_SUITE_SQL = f"WITH {_SUITE_SQL_BODY} SELECT * FROM results"

VALIDATION_SCORECARD_SQL = f"""WITH {_SUITE_SQL_BODY},
per_check AS (SELECT check_name, COUNT(*) AS total, COUNT(*) FILTER (WHERE passed) AS passed FROM results GROUP BY 1),
per_ds AS (SELECT dataset, bool_and(COALESCE(passed, false)) AS ok FROM results GROUP BY 1),
overall AS (SELECT 'all_checks' AS check_name, COUNT(*) AS total, COUNT(*) FILTER (WHERE ok) AS passed FROM per_ds)
SELECT check_name, total, passed, total - passed AS failed, round(passed * 100.0 / total, 1) AS pass_rate
FROM (SELECT * FROM per_check UNION ALL SELECT * FROM overall)"""


# ---------------------------------------------------------------------- jobs


def _counts(pairs: dict[str, DatasetPair], side: str, date_range=None) -> DataFrame:
    frames = {}
    for name, p in pairs.items():
        df = p.source if side == "source" else p.target
        if date_range is not None:
            df = slice_period(df, p.date_col, *date_range)
        frames[name] = df
    return R.record_counts(frames)


def dataset_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled row counts of each source fact and each governed dataset."""
    pairs = dataset_pairs(Warehouse(spark, base_dir))
    return (
        _counts(pairs, "source").select(F.lit("source").alias("side"), "dataset", "row_count")
        .unionByName(_counts(pairs, "target").select(F.lit("target").alias("side"), "dataset", "row_count"))
    )


def _count_reconciliation(spark: SparkSession, base_dir: str, date_range=None) -> DataFrame:
    pairs = dataset_pairs(Warehouse(spark, base_dir))
    s = _counts(pairs, "source", date_range).withColumnRenamed("row_count", "source_rows")
    t = _counts(pairs, "target", date_range).withColumnRenamed("row_count", "target_rows")
    return R.compare_counts(s.join(t, "dataset", "inner"))


def ledger_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-count check: each dataset's rows must match its source within 1 percent."""
    return _count_reconciliation(spark, base_dir)


def period_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-count check with both sides cut to 2020-07-01..2024-06-30 (inclusive)."""
    return _count_reconciliation(spark, base_dir, (PERIOD_START, PERIOD_END))


def ledger_fiscal_year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total debit, credit and net per fiscal year on the posted ledger and on the finance dataset."""
    wh = Warehouse(spark, base_dir)
    sums = [F.sum(c).alias(f"total_{c.split('_')[0]}") for c in ("debit_amount", "credit_amount", "net_amount")]
    source = with_key_calendar(posted_entries(wh.gl_entries)).groupBy("fiscal_year").agg(*sums)
    target = dataset_pairs(wh)["Finance"].target.groupBy("fiscal_year").agg(*sums)
    cols = ["fiscal_year", "total_debit", "total_credit", "total_net"]
    return source.select(F.lit("source").alias("side"), *cols).unionByName(
        target.select(F.lit("target").alias("side"), *cols)
    )


def control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net by fiscal year, impact by risk category and cost by operation type on the datasets."""
    pairs = dataset_pairs(Warehouse(spark, base_dir))
    parts = []
    for name, group, measure in (
        ("Finance", "fiscal_year", "net_amount"),
        ("Risk", "risk_category", "impact_amount"),
        ("Operations", "operation_type", "total_cost"),
    ):
        parts.append(
            pairs[name].target.groupBy(F.col(group).cast("string").alias("group_value")).agg(
                F.sum(measure).cast("decimal(25,2)").alias("total"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
            ).select(F.lit(name).alias("dataset"), "group_value", "total", "row_count")
        )
    return R.union_all(parts)


def division_year_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted ledger net against finance dataset net per fiscal year and division, 1% tolerance."""
    wh = Warehouse(spark, base_dir)
    source = with_key_calendar(posted_entries(wh.gl_entries)).join(
        wh.divisions.select("division_id", "division"), "division_id", "inner"
    )
    target = dataset_pairs(wh)["Finance"].target
    return R.compare_totals(source, target, ["fiscal_year", "division"], "net_amount").select(
        "fiscal_year", "division", "source_total", "target_total",
        F.col("difference").cast("decimal(26,2)").alias("difference"), "variance_pct", "status",
    )


def measure_profile_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, avg, min and max of every numeric measure compared between source and dataset."""
    pairs = dataset_pairs(Warehouse(spark, base_dir))
    return R.union_all(
        [
            R.compare_measures(p.source, p.target, p.measures).select(F.lit(name).alias("dataset"), "*")
            for name, p in pairs.items()
        ]
    )


def dimension_value_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of the source dimensions: divisions, account code and name, cost centers."""
    wh = Warehouse(spark, base_dir)
    none = F.lit(None).cast("string")
    return (
        wh.divisions.select(F.lit("division").alias("dimension"), F.col("division").alias("value1"), none.alias("value2"))
        .unionByName(wh.accounts.select(F.lit("account").alias("dimension"), F.col("account_code").alias("value1"),
                                        F.col("account_name").alias("value2")))
        .unionByName(wh.cost_centers.select(F.lit("cost_center").alias("dimension"),
                                            F.col("cost_center_name").alias("value1"), none.alias("value2")))
        .distinct()
    )


def division_row_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per division in the finance dataset, to spot divisions a join or filter lost."""
    return R.dimension_coverage(dataset_pairs(Warehouse(spark, base_dir))["Finance"].target, "division")


def _tagged_values(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(dimension, value) rows for several columns of one frame, from a single scan."""
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value")) for dim, col in columns.items()])
    return df.select(F.inline(pairs)).distinct()


def dimension_value_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of each source dimension missing from, or extra in, the dataset carrying it."""
    wh = Warehouse(spark, base_dir)
    pairs = dataset_pairs(wh)
    source = R.union_all([
        _tagged_values(wh.divisions, {"division": "division"}),
        _tagged_values(wh.cost_centers, {"cost_center": "cost_center_name"}),
        _tagged_values(wh.accounts, {"account_code": "account_code"}),
        _tagged_values(wh.risk_events, {"risk_subcategory": "risk_subcategory"}),
        _tagged_values(wh.facilities, {"facility": "facility_name"}),
    ])
    target = R.union_all([
        _tagged_values(pairs["Finance"].target,
                       {"division": "division", "cost_center": "cost_center_name", "account_code": "account_code"}),
        _tagged_values(pairs["Risk"].target, {"risk_subcategory": "risk_subcategory"}),
        _tagged_values(pairs["Operations"].target, {"facility": "facility_name"}),
    ])
    s = source.where(F.col("value").isNotNull()).select("dimension", "value", F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target.where(F.col("value").isNotNull()).select("dimension", "value", F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    sides = s.unionByName(t).groupBy("dimension", "value").agg(F.max("__s").alias("__s"), F.max("__t").alias("__t"))
    return sides.where(F.col("__s") != F.col("__t")).select(
        "dimension", "value",
        F.when(F.col("__s") == 1, "missing_in_target").otherwise("extra_in_target").alias("kind"),
    )


def dimension_values_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and dimension, distinct values and rows of the source table and of the dataset, and whether the values agree.

    Each table is read once and counted per value before anything is compared.
    Members that no row uses count as missing.
    """
    wh = Warehouse(spark, base_dir)
    pairs = dataset_pairs(wh)
    sources = {
        "Finance": [(wh.divisions, ["division"]), (wh.accounts, ["account_code"]), (wh.cost_centers, ["cost_center_name"])],
        "Risk": [(wh.divisions, ["division"]), (wh.risk_events, ["risk_category", "risk_subcategory"])],
        "Operations": [(wh.divisions, ["division"]), (wh.facilities, ["facility_name"]), (wh.operations_log, ["operation_type"])],
    }

    def counted(df: DataFrame, dataset: str, dimensions: list[str], side: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
        return (
            df.select(F.inline(values)).where(F.col("value").isNotNull()).groupBy("dimension", "value").count()
            .select(F.lit(dataset).alias("dataset"), "dimension", "value",
                    *[(F.col("count") if s == side else F.lit(0).cast("bigint")).alias(s) for s in ("source", "target")])
        )

    checks = [(dataset, dimension) for dataset, tables in sources.items() for _, names in tables for dimension in names]
    sides = [counted(df, dataset, names, "source") for dataset, tables in sources.items() for df, names in tables]
    sides += [counted(pairs[name].target, name, [d for n, d in checks if n == name], "target") for name in sources]
    values = R.union_all(sides).groupBy("dataset", "dimension", "value").agg(
        F.sum("source").alias("source"), F.sum("target").alias("target")
    )
    has_source, has_target = F.col("source") > 0, F.col("target") > 0
    found = values.groupBy("dataset", "dimension").agg(
        F.count_if(has_source).alias("source_values"),
        F.count_if(has_target).alias("target_values"),
        F.sum("source").alias("source_rows"),
        F.sum("target").alias("target_rows"),
        F.count_if(has_source & ~has_target).alias("missing_values"),
        F.count_if(has_target & ~has_source).alias("extra_values"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in found.columns[2:]]
    every = spark.createDataFrame(checks, "dataset string, dimension string")
    return every.join(found, ["dataset", "dimension"], "left").select("dataset", "dimension", *counts).withColumn(
        "passed", (F.col("missing_values") == 0) & (F.col("extra_values") == 0)
    )


def ledger_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded table's newest load time must be within 24 hours of 2025-03-01 00:00 UTC."""
    wh = Warehouse(spark, base_dir)
    return R.check_freshness(
        {
            "gl_entries": (wh.gl_entries, "loaded_at"),
            "budget_lines": (wh.budget_lines, "loaded_at"),
            "risk_events": (wh.risk_events, "reported_at"),
        },
        FRESHNESS_AS_OF,
        FRESHNESS_MAX_HOURS,
    )


def count_gap_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute each raw ledger line to the first reason it is excluded from the dataset, or kept."""
    wh = Warehouse(spark, base_dir)
    gl = (
        wh.gl_entries.select("is_reversed", "is_template", "date_key", "account_id", "cost_center_id", "division_id")
        .join(wh.accounts.select("account_id", F.lit(True).alias("__acc")), "account_id", "left")
        .join(wh.cost_centers.select("cost_center_id", F.lit(True).alias("__cc")), "cost_center_id", "left")
        .join(wh.divisions.select("division_id", F.lit(True).alias("__div")), "division_id", "left")
    )
    rules = [
        ("reversed", F.col("is_reversed") == F.lit(True)),
        ("template", F.col("is_template") == F.lit(True)),
        ("null_flag", F.col("is_reversed").isNull() | F.col("is_template").isNull()),
        ("bad_date_key", date_from_key("date_key").isNull()),
        ("orphan_dimension", F.col("__acc").isNull() | F.col("__cc").isNull() | F.col("__div").isNull()),
    ]
    return R.explain_count_gap(gl, rules)


def join_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fact-to-dimension join, fact rows the join would drop or multiply."""
    wh = Warehouse(spark, base_dir)
    star = ledger_star(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions)

    def by_id(fact: str, **dims: DataFrame) -> list[tuple]:
        return [(f"{fact}.{key}", dim, [key], [key]) for key, dim in dims.items()]

    return R.union_all([
        R.check_joins_integrity(wh.gl_entries, by_id(
            "gl_entries", account_id=wh.accounts, cost_center_id=wh.cost_centers, division_id=wh.divisions)),
        R.check_joins_integrity(wh.risk_events, by_id("risk_events", division_id=wh.divisions)),
        R.check_joins_integrity(wh.operations_log, by_id(
            "operations_log", product_id=wh.products, facility_id=wh.facilities, division_id=wh.divisions)),
        R.check_join_integrity(
            star, approved_budget(wh.budget_lines),
            ["account_code", "cost_center_name", "period_month"],
            ["account_code", "cost_center_name", "budget_month"], "finance.budget",
        ),
    ])


class _Lazy:
    """A value computed on first use; an error is kept and raised to every later caller."""

    def __init__(self, fn: Callable[[], object]):
        self._fn = fn
        self._done = False
        self._value = None
        self._error: Exception | None = None

    def get(self):
        if not self._done:
            try:
                self._value = self._fn()
            except Exception as exc:
                self._error = exc
            self._done = True
        if self._error is not None:
            raise self._error
        return self._value


def run_checks(
    pairs: Mapping[str, DatasetPair],
    dimension_table: DataFrame | Callable[[], DataFrame],
    dimension: str = "division",
    only: str | None = None,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
) -> list[tuple]:
    """Record-count, aggregate, dimension and not-empty checks for each dataset, isolated.

    Per dataset one source aggregate and one target aggregate (grouped by the
    dimension, so it carries the count, the total and the dimension's values)
    are computed with Spark; each check then judges those small results
    inside its own ``try``, so one failure never stops the others. Tables are
    read there too; ``dimension_table`` may be a function that reads it.
    """
    if only is not None and only not in pairs:
        raise KeyError(f"unknown dataset {only!r}")
    names = [only] if only else list(pairs)
    dimension_rows = dimension_table if callable(dimension_table) else lambda: dimension_table
    ref = _Lazy(lambda: {r[0] for r in dimension_rows().where(F.col(dimension).isNotNull())
                         .select(dimension).distinct().collect()})
    rows = []
    for name in names:
        src = _Lazy(lambda n=name: pairs[n].source.agg(F.count(F.lit(1)), F.sum(pairs[n].measure)).collect()[0])
        tgt = _Lazy(lambda n=name: pairs[n].target.groupBy(dimension).agg(
            F.count(F.lit(1)).alias("n"), F.sum(pairs[n].measure).alias("total")).collect())

        def target_count(tgt=tgt):
            return sum(r["n"] for r in tgt.get())

        def target_total(tgt=tgt):
            totals = [r["total"] for r in tgt.get() if r["total"] is not None]
            return sum(totals) if totals else None

        def record_count(name=name, src=src, target_count=target_count):
            s, t = src.get()[0], target_count()
            passed = not (s == 0 and t != 0) and abs(s - t) * 100 <= tolerance_pct * s
            var = round(abs(s - t) * 100.0 / s, 4) if s else None
            return R.check_result("record_count", name, passed, s, t, var)

        def aggregate_total(name=name, src=src, target_total=target_total):
            s, t = src.get()[1], target_total()
            if (s is None) != (t is None):
                passed = False
            elif s is None:
                passed = True
            elif s == 0 and t != 0:
                passed = False
            else:
                passed = abs(s - t) * 100 <= Decimal(str(tolerance_pct)) * abs(s)
            var = abs(float(s) - float(t)) * 100 / abs(float(s)) if s not in (None, 0) and t is not None else None
            return R.check_result("aggregate_total", name, passed, s, t, var)

        def dimension_values(name=name, tgt=tgt):
            expected = ref.get()
            seen = {r[dimension] for r in tgt.get() if r[dimension] is not None}
            return R.check_result("dimension_values", name, seen == expected, len(expected), len(seen))

        def not_empty(name=name, target_count=target_count):
            n = target_count()
            return R.check_result("not_empty", name, n > 0, None, n)

        for check_name, fn in (
            ("record_count", record_count),
            ("aggregate_total", aggregate_total),
            ("dimension_values", dimension_values),
            ("not_empty", not_empty),
        ):
            rows.append(R.run_isolated(check_name, name, fn))
    return rows


def validation_results(
    spark: SparkSession, base_dir: str, only: str | None = None, tolerance_pct: float = DEFAULT_TOLERANCE_PCT
) -> DataFrame:
    """Run the check suite and write the check results table; returns it read back."""
    wh = Warehouse(spark, base_dir)
    rows = run_checks(dataset_pairs(wh), lambda: wh.divisions, only=only, tolerance_pct=tolerance_pct)
    return write_table(R.results_frame(spark, rows), output_path(spark, "validation_results", base_dir))


def validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation run over all three datasets into one result table (errors become failed rows)."""
    return validation_results(spark, base_dir)


def validation_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard over the validation results: per check and datasets passing every check."""
    return R.validation_scorecard(validation_results(spark, base_dir))


def dataset_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke check that each governed dataset has rows, as validation result records.

    Each dataset is counted inside its own ``try``: a dataset that fails to
    build yields a failed row with the error message, the others are unaffected.
    """
    wh = Warehouse(spark, base_dir)
    builders = {
        "Finance": lambda: dataset_pairs(wh)["Finance"].target,
        "Risk": lambda: risk_base(wh.risk_events, wh.divisions),
        "Operations": lambda: operations_base(wh.operations_log, wh.products, wh.facilities, wh.divisions),
    }
    rows = []
    for name, build in builders.items():
        def check(name=name, build=build):
            n = build().count()
            return R.check_result("not_empty", name, n > 0, None, n)

        rows.append(R.run_isolated("not_empty", name, check))
    return R.results_frame(spark, rows)

