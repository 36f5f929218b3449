"""Columns and references read from schemas and data, and measures fixed at a coarser level."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators.catalog import physical_columns
from ledgerlens.operators.measures import level_measure
from ledgerlens.operators.profile import find_references, read_physical_model
from ledgerlens.plans import catalog, report_checks
from ledgerlens.plans.datasets import column_fill


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up tables: orders refer to shops; their small counts are shop numbers too, but no reference."""
    return {
        "shops": spark.range(1, 101).select("id", F.concat(F.lit("Shop "), "id").alias("name")),
        "codes": spark.createDataFrame([(1, 5), (1, 6), (None, 7)], "code int, other int"),
        "orders": spark.range(1000).select(
            F.when(F.col("id") > 10, F.when(F.col("id") < 400, 7).otherwise(F.col("id") % 90 + 1)).alias("shop"),
            (F.col("id") % 5 + 1).alias("items"),
            F.col("id").cast("decimal(15,2)").alias("amount"),
        ),
        "nothing": spark.createDataFrame([], "shop long, day date"),
    }


def test_references_are_found_and_chance_matches_refused(tables):
    found = {(r["table"], r["column"]): r for r in find_references(tables).collect()}
    assert set(found) == {("orders", "shop")}
    link = found["orders", "shop"]
    assert (link["key_table"], link["key_column"], link["matched"], link["complete"]) == ("shops", "id", 1.0, False)


def test_found_references_are_the_known_ids_of_the_fact_tables(spark):
    found = catalog.logical_source_map(spark, data_dir("sf0.01")).where("join_expression IS NOT NULL").collect()
    assert {r["join_expression"] for r in found} == {
        f"{fact}.{key} = {dim}.{key}"
        for fact, keys in {
            "gl_entries": {"account_id": "accounts", "cost_center_id": "cost_centers", "division_id": "divisions"},
            "risk_events": {"division_id": "divisions"},
            "operations_log": {"product_id": "products", "facility_id": "facilities", "division_id": "divisions"},
        }.items()
        for key, dim in keys.items()
    }


def test_a_column_is_nullable_if_it_holds_a_null(tables):
    rows = physical_columns(*read_physical_model(tables, "main", "files")).collect()
    listed = {(r["table_name"], r["column_name"]): (r["data_type"], r["nullable"], r["ordinal_position"]) for r in rows}
    assert listed["orders", "shop"] == ("bigint", True, 1) and listed["orders", "amount"] == ("decimal(15,2)", False, 3)
    assert listed["codes", "code"] == ("int", True, 1) and listed["nothing", "day"] == ("date", False, 2)
    assert len(listed) == 9


def test_the_average_of_a_level_is_that_of_its_rows(spark):
    rows = spark.createDataFrame(
        [("d", "a", 1.0), ("d", "a", 1.0), ("d", "a", 1.0), ("d", "b", 9.0), ("d", "b", None), ("e", "c", None)], "department string, center string, v double"
    )
    fixed = level_measure(rows, ["department", "center"], ["department"], F.col("v"), "own", "whole", rule="AVG", count_name="n")
    assert {tuple(r) for r in fixed.collect()} == {("d", "a", 3, 1.0, 3.0), ("d", "b", 1, 9.0, 3.0), ("e", "c", 0, None, None)}
    with pytest.raises(ValueError):
        level_measure(rows, ["center"], [], F.col("v"), "a", "b", rule="MEDIAN")


def test_a_report_fails_when_its_own_slice_differs(spark):
    """Made-up sides: payables lose a line on the way, the general ledger as a whole stays within a percent."""
    ledger = spark.range(200).select(
        F.when(F.col("id") < 10, "AP").otherwise("GL").alias("source_system"), F.lit("Asset").alias("account_type"),
        F.lit("Cash").alias("account_group"), F.lit(-5).cast("decimal(15,2)").alias("net_amount"), "id",
    )
    none = {"risk": spark.createDataFrame([], "risk_category string, impact_amount decimal(15,2)"),
            "operations": spark.createDataFrame([], "operation_type string, total_cost decimal(15,2)")}
    reports = spark.createDataFrame([("whole", "Finance - GL"), ("bills", "Finance - AP"), ("open", "Finance - AR"), ("other", "Sales"), ("void", None)], "report_name string, subject_area string")
    checked = report_checks.reconcile_reports(reports, {"finance": ledger, **none}, {"finance": ledger.where("id > 0"), **none})
    assert {r["report_name"]: r["result"] for r in checked.collect()} == {
        "whole": "passed", "bills": "failed", "open": "passed", "other": "no_slice", "void": "no_slice"}


def test_different_values_are_found_one_column_at_a_time(spark, tmp_path):
    spark.range(50).selectExpr("id AS a", "id % 3 AS b", "CAST(NULL AS string) AS c").write.parquet(f"{tmp_path}/rows")
    filled = column_fill(spark.read.parquet(f"{tmp_path}/rows"))
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert all(f"ReadSchema: struct<{column}>" in plan for column in ("a:bigint", "b:bigint", "c:string"))
    assert {r["column_name"]: (r["filled_rows"], r["distinct_values"]) for r in filled.collect()} == {"a": (50, 50), "b": (50, 3), "c": (0, 0)}
