"""Windows cut into parts equal plain windows; hand-computed finance and quality cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import datasets as D
from ledgerlens.operators.windows import (
    Lookup,
    fiscal_ytd,
    monthly_totals,
    ordered_windows,
    prior_calendar_month,
    rank_desc_by_value,
    rolling_months_mean,
    tasks_for,
)
from ledgerlens.sources import schemas


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows with one hot key (a third of all rows), a NULL key, ties, repeats and gaps."""
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        month = dt.date(2020 + rng.randrange(3), rng.choice([1, 2, 3, 5, 7, 11]), 1)
        value = None if rng.random() < 0.1 else Decimal(rng.randrange(-50, 500))
        rid = f"r{rng.randrange(400):04d}"
        rows.append((key, month, rid, value))
    rows += rows[:40]  # exact repeats
    return spark.createDataFrame(rows, "k string, m date, id string, v decimal(15,2)").repartition(7)


def _collect(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


#: One task for each key, and so few rows for a task that most keys are cut into many parts.
WHOLE_AND_CUT = pytest.mark.parametrize("rows_per_task", [1_000_000, 60, 7])


@WHOLE_AND_CUT
def test_running_sums_match_the_plain_window(skewed, rows_per_task):
    got = ordered_windows(skewed, ["k"], ["m", "id", "v"], sums={"s": F.col("v")}, rows_per_task=rows_per_task)
    plain = skewed.withColumn(
        "s", F.sum("v").over(
            Window.partitionBy("k").orderBy("m", "id", "v").rowsBetween(Window.unboundedPreceding, 0))
    )
    # Exact repeats tie in any order, so rows are compared as a multiset.
    cols = ["k", "m", "id", "v", "s"]
    assert _collect(got, cols) == _collect(plain, cols)


@WHOLE_AND_CUT
def test_sums_that_restart_keep_the_row_order_of_the_other_windows(skewed, rows_per_task):
    """Each month holds rows of three years here, so the year must not decide the order."""
    rows = skewed.dropDuplicates(["k", "m", "id"]).withColumn("y", F.abs(F.hash("id")) % 3)
    got = ordered_windows(
        rows, ["k"], ["m", "id"], sums={"s": F.col("v")}, lags={"p": "v"}, trailing_means={"a": ("v", 4)},
        reset=["y"], rows_per_task=rows_per_task,
    )
    order = Window.partitionBy("k").orderBy("m", "id")
    plain = rows.select(
        "*",
        F.sum("v").over(Window.partitionBy("k", "y").orderBy("m", "id").rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.lag("v").over(order).alias("p"),
        F.avg(F.col("v").cast("double")).over(order.rowsBetween(-3, 0)).alias("a"),
    )
    cols = ["k", "m", "id", "v", "s", "p", F.round("a", 9)]
    assert _collect(got, cols) == _collect(plain, cols)


@WHOLE_AND_CUT
def test_rank_matches_plain_window(skewed, rows_per_task):
    got = rank_desc_by_value(skewed, ["k", "m"], "v", "r", rows_per_task=rows_per_task)
    plain = skewed.withColumn("r", F.rank().over(Window.partitionBy("k", "m").orderBy(F.col("v").desc_nulls_last())))
    cols = ["k", "m", "id", "v", "r"]
    assert _collect(got, cols) == _collect(plain, cols)


def test_one_month_of_distinct_values_is_ranked_by_several_tasks(spark):
    rows = spark.range(3000).select((F.col("id") < 0).alias("k"), F.col("id").cast("decimal(15,2)").alias("v"))
    ranked = rank_desc_by_value(rows, ["k"], "v", "r", rows_per_task=200)
    assert ranked.where(F.col("r") != 3000 - F.col("v")).count() == 0
    # The part is a key of the window, so its rows go to a task of their own.
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(k" in line and "__part" in line for line in plan.splitlines())


def test_what_a_part_inherits_is_not_shuffled_with_its_rows(skewed):
    got = ordered_windows(skewed, ["k"], ["m", "id", "v"], sums={"s": F.col("v")}, lags={"p": "v"}, rows_per_task=60)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")


def test_a_key_of_half_a_million_rows_is_sorted_by_several_tasks(spark):
    rows = spark.range(600_000).select((F.col("id") < 0).alias("k"), "id")
    got = ordered_windows(rows, ["k"], ["id"], sums={"s": F.lit(1)})
    assert "__part" in got._jdf.queryExecution().optimizedPlan().toString()
    assert got.where(F.col("s") != F.col("id") + 1).count() == 0


def test_tasks_sort_few_rows_however_many_keys_there_are(spark):
    rows = spark.range(8000).select((F.col("id") % 400).alias("k"), "id")
    got = ordered_windows(rows, ["k"], ["id"], sums={"s": F.lit(1)}, rows_per_task=1000)
    tasks = got.select("s", F.spark_partition_id().alias("task")).groupBy("task").count()
    assert tasks.agg(F.max("count")).first()[0] < 4000


def test_a_larger_table_is_sorted_by_more_tasks_than_there_are_shuffle_partitions(spark):
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(most * 4000).select((F.col("id") < 0).alias("k"), "id")
    got = ordered_windows(rows, ["k"], ["id"], sums={"s": F.lit(1)}, rows_per_task=1000)
    tasks = got.select("s", F.spark_partition_id().alias("task")).groupBy("task").count()
    assert tasks.agg(F.max("count")).first()[0] < 4000


def test_readers_of_a_large_table_need_not_gather_its_rows_in_memory(spark):
    """Spark writes a shuffle straight to disk for up to 200 tasks; 240 would hold 50 rows each here."""
    rows = spark.range(12_000).select((F.col("id") % 600).alias("k"), "id")
    got = ordered_windows(rows, ["k"], ["id"], sums={"s": F.lit(1)}, rows_per_task=50)
    tasks = got.select((F.col("s") != F.floor(F.col("id") / 600) + 1).alias("wrong"), F.spark_partition_id().alias("task"))
    last, wrong = tasks.agg(F.max("task"), F.count_if("wrong")).first()
    assert 100 < last < 200 and wrong == 0
    assert [tasks_for(n) for n in (1, 200, 2000, 5000)] == [1, 200, 200, 500]


def test_cut_windows_survive_repartitioning(skewed):
    def sums(df):
        return ordered_windows(df, ["k"], ["m", "id", "v"], sums={"s": F.col("v")}, rows_per_task=60)

    a, b = sums(skewed.repartition(1)), sums(skewed.repartition(13, "id"))
    assert _collect(a, a.columns) == _collect(b, b.columns)


def _with_targets(rows, targets, also=()):
    t = targets.select(F.col("k").alias("tk"), "tm", "goal", *[F.col(c).alias(f"t{c}") for c in also])
    same = (F.col("k") == F.col("tk")) & (F.col("m") == F.col("tm"))
    for c in also:
        same = same & (F.col(c) == F.col(f"t{c}"))
    return rows.join(t, same, "left").drop("tk", "tm", *[f"t{c}" for c in also])


@pytest.fixture(scope="module")
def targets(spark):
    """Months with no, one and two lines, one line that is there twice, and lines without a key."""
    lines = [(k, dt.date(2020 + y, m, 1), Decimal(10 * m + n)) for k in ("hot", "a", None) for y in range(3) for m in (1, 2, 3, 7) for n in range(m % 3)]
    return spark.createDataFrame([*lines, lines[0], ("b", None, Decimal(1))], "k string, tm date, goal decimal(15,2)")


@pytest.mark.parametrize("rows_per_task", [1_000_000, 700, 300, 60, 7])
def test_windows_over_rows_joined_on_the_way_match_the_plain_window(skewed, targets, rows_per_task):
    order = ["m", "id", "v", "goal"]
    got = ordered_windows(
        skewed, ["k"], order, sums={"s": F.col("v"), "g": F.col("goal")}, lags={"p": "v"}, rows_per_task=rows_per_task,
        lookup=Lookup(targets, "tm", _with_targets),
    )
    by_key = Window.partitionBy("k").orderBy(*order)
    running = by_key.rowsBetween(Window.unboundedPreceding, 0)
    plain = _with_targets(skewed, targets).select(
        "*", F.sum("v").over(running).alias("s"), F.sum("goal").over(running).alias("g"), F.lag("v").over(by_key).alias("p"))
    assert got.columns == plain.columns
    assert _collect(got, got.columns) == _collect(plain, plain.columns)


@pytest.mark.parametrize("repeats", [1, 40])
def test_a_month_that_matches_many_lines_is_still_cut(spark, repeats):
    rows = spark.range(400).select(F.lit("k").alias("k"), F.lit(dt.date(2024, 1, 1)).alias("m"), (F.col("id") % 4).alias("id"))
    lines = spark.range(repeats).select(F.lit("k").alias("k"), F.lit(dt.date(2024, 1, 1)).alias("tm"), F.col("id").alias("goal"))
    got = ordered_windows(rows, ["k"], ["m", "id", "goal"], sums={"s": F.lit(1)}, rows_per_task=60, lookup=Lookup(lines, "tm", _with_targets))
    assert sorted(r["s"] for r in got.collect()) == [*range(1, 400 * repeats + 1)]


def test_ledger_lines_are_shuffled_once_for_their_budget_and_their_windows(spark, monkeypatch):
    gl, *dims, budget = _finance_case(spark)
    many = gl.crossJoin(spark.range(300)).withColumn("journal_id", F.concat("journal_id", F.col("id").cast("string")))
    many = many.withColumn("account_code", (F.col("id") % 100).cast("string")).drop("id")
    monkeypatch.setattr(D, "ordered_windows", partial(ordered_windows, rows_per_task=100))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = D.finance_dataset(many, *[F.broadcast(d) for d in dims], budget)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_key = [line for line in plan.splitlines() if "Exchange " in line and ("(account_code" in line or "budget" in line or "__task" in line)]
    assert len(by_key) == 2 and all("__task" in line for line in by_key)  # the ledger, the budget


def _finance_case(spark):
    """One account and cost center; approved budgets for May, July and August, a draft for June.

    The ledger lines and budgets are made up for the test.
    """
    gl = [
        ("j1", dt.date(2024, 5, 10), Decimal("100")),
        ("j2", dt.date(2024, 5, 20), Decimal("50")),
        ("j3", dt.date(2024, 6, 5), Decimal("30")),
        ("j4", dt.date(2024, 8, 1), Decimal("20")),
    ]
    gl_rows = [
        (j, d, int(d.strftime("%Y%m%d")), 1, "4000", 10, 100, n, Decimal("0"), n, "GL", "B1", False, False,
         None, None, "memo", dt.datetime(2024, 9, 1))
        for j, d, n in gl
    ]
    budget_rows = [
        ("4000", "CC Ten", dt.date(2024, 5, 1), "APPROVED", Decimal("200"), None, dt.datetime(2024, 1, 1)),
        ("4000", "CC Ten", dt.date(2024, 6, 1), "DRAFT", Decimal("999"), None, dt.datetime(2024, 1, 1)),
        ("4000", "CC Ten", dt.date(2024, 7, 1), "APPROVED", Decimal("70"), None, dt.datetime(2024, 1, 1)),
        ("4000", "CC Ten", dt.date(2024, 8, 1), "APPROVED", Decimal("40"), None, dt.datetime(2024, 1, 1)),
    ]
    return (
        spark.createDataFrame(gl_rows, schemas.GL_ENTRIES),
        spark.createDataFrame([(1, "4000", "Sales", "Revenue", "General")], schemas.ACCOUNTS),
        spark.createDataFrame([(10, "CC Ten", "Sales Dept", "Commercial")], schemas.COST_CENTERS),
        spark.createDataFrame([(100, "Northern", "North America")], schemas.DIVISIONS),
        spark.createDataFrame(budget_rows, schemas.BUDGET_LINES),
    )


def test_finance_windows_hand_computed(spark):
    got = D.finance_dataset(*_finance_case(spark)).select(
        "journal_id", "net_amount_prior_month", "net_amount_ytd", "budget_ytd"
    ).orderBy("journal_id").collect()
    as_float = [tuple(None if v is None else (v if isinstance(v, str) else float(v)) for v in r) for r in got]
    assert as_float == [
        ("j1", None, 100.0, 200.0),
        ("j2", 100.0, 150.0, 400.0),
        ("j3", 50.0, 180.0, 400.0),
        ("j4", 30.0, 20.0, 40.0),
    ]


def test_names_of_a_line_are_looked_up_after_its_windows(spark, monkeypatch):
    """One account is there twice, another has two names under one id, and a third has none."""
    gl, _, cc, div, budget = _finance_case(spark)
    ids = F.when(F.col("journal_id") == "j1", 1).when(F.col("journal_id") == "j2", 2).when(F.col("journal_id") == "j3", 3)
    accounts = [(1, "4000", "Sales", "Revenue", "General"), (1, "4000", "Sales", "Revenue", "General"),
                (2, "4000", "Fees", "Revenue", None), (2, "4000", "Rent", "Revenue", None), (3, "4000", None, "Revenue", "General")]
    sorted_columns = []
    monkeypatch.setattr(D, "ordered_windows", lambda rows, *a, **b: sorted_columns.extend(rows.columns) or ordered_windows(rows, *a, **b))
    got = D.finance_dataset(gl.withColumn("account_id", ids), spark.createDataFrame(accounts, schemas.ACCOUNTS.simpleString()), cc, div, budget)
    found = sorted((r["journal_id"], r["account_name"] or "", r["region"]) for r in got.collect())
    assert found == [("j1", "Sales", "North America")] * 2 + [("j2", "Fees", "North America"), ("j2", "Rent", "North America"), ("j3", "", "North America")]
    assert sorted(int(r["net_amount_ytd"]) for r in got.collect()) == [100, 200, 250, 300, 330]
    assert "account_name" in sorted_columns  # an account id doesn't tell its name here
    assert not {"department", "division", "region"} & set(sorted_columns)


def test_calendar_month_windows_hand_computed(spark):
    gl, acc, cc, div, budget = _finance_case(spark)
    star = D.ledger_star(gl, acc, cc, div)
    monthly = monthly_totals(star, ["account_code"], "period_month", {"month_net": F.sum("net_amount")})
    prior = prior_calendar_month(monthly, ["account_code"], "period_month", "month_net", "prior")
    ytd = fiscal_ytd(monthly, ["account_code"], "period_month", {"ytd": "month_net"})
    assert [(r[0].month, None if r[1] is None else float(r[1])) for r in
            prior.select("period_month", "prior").orderBy("period_month").collect()] == [(5, None), (6, 150.0), (8, None)]
    assert [float(r[0]) for r in ytd.orderBy("period_month").select("ytd").collect()] == [150.0, 180.0, 20.0]


def test_quality_windows_hand_computed(spark):
    rows = [("o1", dt.date(2024, 1, 3), Decimal("90")), ("o2", dt.date(2024, 1, 9), Decimal("70")),
            ("o3", dt.date(2024, 2, 1), Decimal("50")), ("o4", dt.date(2024, 5, 1), Decimal("30"))]
    df = spark.createDataFrame(
        [("Plant A", dt.date(d.year, d.month, 1), i, q) for i, d, q in rows],
        "facility_name string, operation_month date, operation_id string, quality_score decimal(15,2)",
    )
    by_rows = ordered_windows(df, ["facility_name"], ["operation_month", "operation_id"],
                              trailing_means={"avg3": ("quality_score", 3)})
    assert [r[0] for r in by_rows.orderBy("operation_id").select("avg3").collect()] == [90.0, 80.0, 70.0, 50.0]
    monthly = monthly_totals(df, ["facility_name"], "operation_month",
                             {"s": F.sum("quality_score"), "c": F.count("quality_score")})
    by_months = rolling_months_mean(monthly, ["facility_name"], "operation_month", "s", "c", "avg3m")
    assert [r[0] for r in by_months.orderBy("operation_month").select("avg3m").collect()] == [80.0, 70.0, 30.0]


@WHOLE_AND_CUT
def test_many_copies_of_one_row_spread_over_parts(spark, rows_per_task):
    rows = [("k", dt.date(2024, m, 1), "same", 1.0) for m in (1, 2) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, m date, id string, v double")
    got = ordered_windows(
        df, ["k"], ["m", "id"], sums={"s": F.col("v")}, lags={"p": "v"}, trailing_means={"a": ("v", 3)},
        rows_per_task=rows_per_task,
    )
    assert sorted(r["s"] for r in got.collect()) == [float(n) for n in range(1, 601)]
    assert got.where("p is null").count() == 1 and {r["a"] for r in got.collect()} == {1.0}


def test_a_month_with_two_fiscal_years_keeps_one_row_order(spark):
    """The date key decides the fiscal year and the posting date the month, so one month can hold two."""
    gl, *dims = _finance_case(spark)
    lines = [("J1", 20240710, 1), ("J2", 20240110, 2), ("J3", 20240712, 3)]
    rows = [
        (j, dt.date(2024, 7, 10), key, 1, "4000", 10, 100, Decimal(n), Decimal(0), Decimal(n), "GL", "B1", False, False,
         None, None, "memo", dt.datetime(2024, 9, 1))
        for j, key, n in lines
    ]
    got = D.finance_dataset(spark.createDataFrame(rows, gl.schema), *dims).orderBy("journal_id")
    found = [(r["fiscal_year"], r["net_amount_prior_month"], r["net_amount_ytd"]) for r in got.collect()]
    assert found == [(2025, None, 1), (2024, 1, 2), (2025, 2, 4)]


def test_a_month_with_two_fiscal_years_keeps_one_row_order_of_operations(spark):
    days = [("O1", 20240710, "10", 1), ("O2", 20240110, "20", 2), ("O3", 20240712, "60", 4)]
    ops = spark.createDataFrame(
        [(i, "quality", dt.date(2024, 7, 10), key, 1, 1, 100, 1, None, None, "done", Decimal(q), d) for i, key, q, d in days],
        schemas.OPERATIONS_LOG,
    )
    got = D.operations_dataset(
        ops,
        spark.createDataFrame([(1, "Pump", "Water")], schemas.PRODUCTS),
        spark.createDataFrame([(1, "Plant A", "Plant", None)], schemas.FACILITIES),
        spark.createDataFrame([(100, "Northern", "EMEA")], schemas.DIVISIONS),
    ).orderBy("operation_id")
    assert [(r["quality_score_3m_avg"], r["defects_ytd"]) for r in got.collect()] == [(10.0, 1), (15.0, 2), (30.0, 5)]


def test_a_replaced_table_is_seen_in_the_same_session(spark, scratch_dir):
    path = f"{scratch_dir}/rows"

    def last_total(value):
        df = spark.createDataFrame([("k", dt.date(2024, m, 1), f"i{m}", value) for m in (1, 2, 3)], "k string, m date, id string, v double")
        df.write.mode("overwrite").parquet(path)
        rows = ordered_windows(spark.read.parquet(path), ["k"], ["m", "id"], sums={"s": F.col("v")})
        return rows.agg(F.max("s")).first()[0]

    assert (last_total(1.0), last_total(5.0)) == (3.0, 15.0)
