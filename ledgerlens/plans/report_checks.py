"""Validation of every inventoried report against the source data it shows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import datasets as D
from ledgerlens.operators.ledger import posted_entries
from ledgerlens.plans.sql_parts import FINANCE_CTE, OPERATIONS_CTE, RISK_CTE
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.warehouse import Warehouse, output_path

#: Subject area of a report, and the rows of its dataset that it shows, as a condition that both sides can test.
SLICES = {
    "finance": {
        "Finance - GL": "true",
        "Finance - AP": "source_system = 'AP'",
        "Finance - AR": "account_type = 'Asset' AND account_group = 'Receivables'",
    },
    "risk": {"Risk - Credit": "risk_category = 'Credit'", "Risk - Operational": "risk_category = 'Operational'"},
    "operations": {
        f"Operations - {name}": f"operation_type = '{name.lower()}'" for name in ("Inventory", "Shipping", "Production", "Quality")
    },
}
AMOUNTS = {"finance": "net_amount", "risk": "impact_amount", "operations": "total_cost"}


def _slices_sql(tables: dict[str, str], side: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{area}' AS subject_area, count(*) AS {side}_rows, CAST(coalesce(sum({AMOUNTS[dataset]}), 0) AS DECIMAL(25,2)) AS {side}_amount FROM {tables[dataset]} WHERE {rows}"
        for dataset, areas in SLICES.items() for area, rows in areas.items()
    )


REPORT_RECONCILIATION_SQL = f"""WITH {FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE},
posted AS (SELECT g.*, a.account_type, a.account_group FROM gl_entries g LEFT JOIN accounts a ON a.account_id = g.account_id
           WHERE g.is_reversed = false AND g.is_template = false),
s AS ({_slices_sql({"finance": "posted", "risk": "risk_events", "operations": "operations_log"}, "source")}),
t AS ({_slices_sql({"finance": "finance", "risk": "risk", "operations": "operations"}, "target")})
SELECT r.report_name, r.subject_area, s.source_rows, t.target_rows, s.source_amount, t.target_amount,
  CASE WHEN s.subject_area IS NULL THEN 'no_slice'
       WHEN 100 * abs(source_rows - target_rows) <= source_rows AND 100 * abs(source_amount - target_amount) <= abs(source_amount) THEN 'passed'
       ELSE 'failed' END AS result
FROM report_inventory r LEFT JOIN s ON s.subject_area = r.subject_area LEFT JOIN t ON t.subject_area = r.subject_area"""


def slice_totals(datasets: dict[str, DataFrame], side: str) -> DataFrame:
    """(subject_area, rows, amount) of every slice; each dataset is read once for all of its slices."""
    def totals(dataset: str, df: DataFrame) -> DataFrame:
        def of(area: str, rows: str) -> Column:
            amount = F.sum(F.when(F.expr(rows), F.col(AMOUNTS[dataset])))
            return F.struct(
                F.lit(area).alias("subject_area"), F.count_if(F.expr(rows)).alias(f"{side}_rows"),
                F.coalesce(amount, F.lit(0)).cast("decimal(25,2)").alias(f"{side}_amount"),
            )

        return df.agg(F.array(*[of(*slice_) for slice_ in SLICES[dataset].items()]).alias("slices")).select(F.inline("slices"))

    return reduce(DataFrame.unionByName, [totals(name, df) for name, df in datasets.items()])


def reconcile_reports(reports: DataFrame, source: dict[str, DataFrame], target: dict[str, DataFrame], tolerance_pct: int = 1) -> DataFrame:
    """One row per report with rows and amount of its slice on both sides, and whether each differs by ``tolerance_pct`` percent at most.

    Reports of subject areas without a slice, or without a subject area, say ``no_slice``.
    """
    totals = slice_totals(source, "source").join(slice_totals(target, "target"), "subject_area")

    def near(measure: str) -> Column:
        s, t = F.col(f"source_{measure}"), F.col(f"target_{measure}")
        return 100 * F.abs(s - t) <= tolerance_pct * F.abs(s)

    result = F.when(F.col("source_rows").isNull(), "no_slice").when(near("rows") & near("amount"), "passed").otherwise("failed")
    return reports.select("report_name", "subject_area").join(F.broadcast(totals), "subject_area", "left").select(
        "report_name", "subject_area", "source_rows", "target_rows", "source_amount", "target_amount", result.alias("result")
    )


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every inventoried report checked against its source rows; the results are stored as a table."""
    wh = Warehouse(spark, base_dir)
    accounts = wh.accounts.select("account_id", "account_type", "account_group")
    source = {
        "finance": posted_entries(wh.gl_entries).join(accounts, "account_id", "left"),
        "risk": wh.risk_events,
        "operations": wh.operations_log,
    }
    target = {
        "finance": D.finance_base(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines),
        "risk": D.risk_base(wh.risk_events, wh.divisions),
        "operations": D.operations_base(wh.operations_log, wh.products, wh.facilities, wh.divisions),
    }
    return write_table(reconcile_reports(wh.report_inventory, source, target), output_path(spark, "report_checks", base_dir))
