"""Injected faults must make the checks fail, and the clean comparison must pass."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators import reconcile as R
from ledgerlens.operators.ledger import posted_entries, slice_period
from ledgerlens.plans import validation as V
from ledgerlens.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.01"))


def _status(counts_df, dataset="Finance"):
    return R.compare_counts(counts_df).where(F.col("dataset") == dataset).collect()[0]["status"]


def _count_pair(spark, source, target):
    n_s, n_t = source.count(), target.count()
    return spark.createDataFrame([("Finance", n_s, n_t)], "dataset string, source_rows bigint, target_rows bigint")


def test_clean_finance_counts_pass(spark, wh):
    pairs = V.dataset_pairs(wh)
    assert _status(_count_pair(spark, pairs["Finance"].source, pairs["Finance"].target)) == "PASS"


def test_source_keeping_reversed_rows_fails_and_gap_names_it(spark, wh):
    target = V.dataset_pairs(wh)["Finance"].target
    keeps_reversed = wh.gl_entries.where(F.coalesce(F.col("is_template"), F.lit(True)) == F.lit(False))
    assert _status(_count_pair(spark, keeps_reversed, target)) == "FAIL"
    reasons = {r["reason"]: r["row_count"] for r in V.count_gap_attribution(spark, data_dir("sf0.01")).collect()}
    assert reasons["reversed"] > 0 and sum(reasons.values()) == wh.gl_entries.count()


def test_date_cutoff_fails_then_passes_on_a_common_period(spark, wh):
    pairs = V.dataset_pairs(wh)
    cutoff = dt.date(2021, 8, 31)
    short_target = pairs["Finance"].target.where(F.col("posting_date") <= F.lit(cutoff))
    assert _status(_count_pair(spark, pairs["Finance"].source, short_target)) == "FAIL"
    both = _count_pair(
        spark,
        slice_period(pairs["Finance"].source, "posting_date", None, cutoff),
        slice_period(short_target, "posting_date", None, cutoff),
    )
    assert _status(both) == "PASS"


def test_dimension_diff_lists_one_sided_values(spark, wh):
    risk = V.dataset_pairs(wh)["Risk"].target
    target = risk.where(~F.col("risk_subcategory").isin("Sovereign", "Settlement"))
    missing = R.compare_dimensions(wh.risk_events, target, "risk_subcategory").collect()
    assert {(r["value"], r["kind"]) for r in missing} >= {
        ("Sovereign", "missing_in_target"), ("Settlement", "missing_in_target")}
    extra_cc = V.dataset_pairs(wh)["Finance"].target.select("cost_center_name").unionByName(
        spark.createDataFrame([("CC9999 Phantom",)], "cost_center_name string"))
    extra = R.compare_dimensions(wh.cost_centers, extra_cc, "cost_center_name").where(
        F.col("kind") == "extra_in_target").collect()
    assert [r["value"] for r in extra] == ["CC9999 Phantom"]


def test_duplicated_budget_row_multiplies_ledger_rows(spark, wh):
    star = V.ledger_star(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions)
    approved = wh.budget_lines.where(F.col("budget_version") == "APPROVED")
    used = star.select("account_code", "cost_center_name", F.col("period_month").alias("budget_month")).distinct()
    one = approved.join(used, ["account_code", "cost_center_name", "budget_month"], "left_semi").limit(1)
    doubled = approved.unionByName(one)
    keys = (["account_code", "cost_center_name", "period_month"], ["account_code", "cost_center_name", "budget_month"])
    before = R.check_join_integrity(star, approved, *keys, "finance.budget").collect()[0]
    after = R.check_join_integrity(star, doubled, *keys, "finance.budget").collect()[0]
    assert after["extra_rows"] > before["extra_rows"]
    assert after["multiplied_rows"] > before["multiplied_rows"]
    assert after["fact_rows"] == before["fact_rows"]


def test_keyed_variance_hand_cases(spark):
    src = spark.createDataFrame(
        [("a", 100.0), ("b", 100.0), ("c", -100.0), ("d", 0.0), ("e", 0.0), ("f", 100.0)], "k string, v double")
    tgt = spark.createDataFrame(
        [("a", 101.0), ("b", 101.01), ("c", -200.0), ("d", 5.0), ("e", 0.0), ("g", 1.0)], "k string, v double")
    got = {r["k"]: r["status"] for r in R.compare_totals(src, tgt, ["k"], "v").collect()}
    assert got == {"a": "PASS", "b": "FAIL", "c": "FAIL", "d": "FAIL", "e": "PASS", "f": "FAIL", "g": "FAIL"}
    plain = {r["k"]: r["status"] for r in R.compare_totals(src, tgt, ["k"], "v", strict=False).collect()}
    assert plain == {"a": "PASS", "b": "FAIL", "c": "PASS", "d": "PASS", "e": "PASS"}


def test_reconciling_a_table_with_itself_passes(spark, wh):
    posted = posted_entries(wh.gl_entries)
    rows = R.compare_measures(posted, posted, ["debit_amount", "credit_amount", "net_amount"]).collect()
    assert rows and all(r["status"] == "PASS" for r in rows)


def test_check_errors_become_failed_rows(spark, wh):
    """A dataset that fails at run time yields failed rows; the other datasets are unaffected."""
    pairs = V.dataset_pairs(wh)
    broken = pairs["Risk"]
    broken.target = broken.target.withColumn("impact_amount", F.lit("not a number").cast("decimal(15,2)"))
    rows = V.run_checks(pairs, wh.divisions)
    by_key = {(r[0], r[1]): r for r in rows}
    assert by_key[("aggregate_total", "Risk")][2] is False
    assert by_key[("aggregate_total", "Risk")][6].startswith("error:")
    assert by_key[("not_empty", "Finance")][2] is True
    assert len(rows) == 12


def test_not_empty_results_follow_counts(spark):
    ok = R.run_isolated("not_empty", "Finance", lambda: R.check_result("not_empty", "Finance", 15000 > 0, None, 15000))
    empty = R.run_isolated("not_empty", "Finance", lambda: R.check_result("not_empty", "Finance", 0 > 0, None, 0))

    def timeout():
        raise TimeoutError("timeout")

    failed = R.run_isolated("not_empty", "Finance", timeout)
    assert ok[2] is True and empty[2] is False
    assert failed[2] is False and "timeout" in failed[6]


def test_run_checks_for_one_dataset_and_unknown_name(spark, wh):
    rows = V.run_checks(V.dataset_pairs(wh), wh.divisions, only="Operations")
    assert {r[1] for r in rows} == {"Operations"} and len(rows) == 4
    with pytest.raises(KeyError):
        V.run_checks(V.dataset_pairs(wh), wh.divisions, only="Payroll")


def test_scorecard_counts_datasets_passing_every_check(spark):
    results = R.results_frame(spark, [
        R.check_result("record_count", "Finance", True), R.check_result("not_empty", "Finance", True),
        R.check_result("record_count", "Risk", False), R.check_result("not_empty", "Risk", None),
    ])
    got = {r["check_name"]: tuple(r)[1:] for r in R.validation_scorecard(results).collect()}
    assert got["record_count"] == (2, 1, 1, 50.0)
    assert got["not_empty"] == (2, 1, 1, 50.0)
    assert got["all_checks"] == (2, 1, 1, 50.0)


def test_a_missing_table_fails_only_the_checks_that_need_it(spark, scratch_dir):
    import os

    for name in os.listdir(data_dir("sf0.001")):
        if name != "risk_events.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), os.path.join(scratch_dir, name))
    rows = V.validation_results(spark, scratch_dir).collect()
    assert len(rows) == 12
    assert {r["dataset"] for r in rows if (r["detail"] or "").startswith("error")} == {"Risk"}
    assert {r["dataset"] for r in V.dataset_not_empty(spark, scratch_dir).collect() if not r["passed"]} == {"Risk"}


def test_joins_of_one_fact_share_a_scan(spark, wh):
    joins = [("a", wh.accounts, ["account_id"], ["account_id"]), ("d", wh.divisions, ["division_id"], ["division_id"])]
    plan = R.check_joins_integrity(wh.gl_entries, joins)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 3


def test_join_integrity_hand_counted(spark):
    fact = spark.createDataFrame([(1, 1), (1, 2), (2, None), (9, 2)], "a int, b int")
    a = spark.createDataFrame([(1,), (1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    found = R.check_joins_integrity(fact, [("to a", a, ["a"], ["k"]), ("to b", b, ["b"], ["k"])]).collect()
    assert [tuple(r) for r in found] == [("to a", 4, 1, 2, 4), ("to b", 4, 1, 0, 0)]
