"""Reconciliation checks between a source and a governed dataset.

Every check aggregates each side with Spark (partial aggregation on the
executors, one shuffle to merge) and brings only result rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ledgerlens.functions.checks import DEFAULT_TOLERANCE_PCT, pass_fail, variance_pct, within_tolerance
from ledgerlens.operators.measures import full_join_on

CHECK_RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), True),
        StructField("dataset", StringType(), True),
        StructField("passed", BooleanType(), True),
        StructField("source_value", DoubleType(), True),
        StructField("target_value", DoubleType(), True),
        StructField("variance_pct", DoubleType(), True),
        StructField("detail", StringType(), True),
    ]
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def record_counts(named: dict[str, DataFrame], label: str = "dataset") -> DataFrame:
    """One labelled row count per table or dataset."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
         for name, df in named.items()]
    )


def compare_counts(
    counts: DataFrame, tolerance_pct: float = DEFAULT_TOLERANCE_PCT, key: str = "dataset"
) -> DataFrame:
    """Judge (key, source_rows, target_rows) rows: counts must agree within the tolerance."""
    s, t = F.col("source_rows"), F.col("target_rows")
    return counts.select(
        key,
        s.cast("bigint").alias("source_rows"),
        t.cast("bigint").alias("target_rows"),
        (s - t).cast("bigint").alias("difference"),
        variance_pct(s, t).alias("variance_pct"),
        pass_fail(within_tolerance(s, t, tolerance_pct)).alias("status"),
    )


def compare_totals(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    measure: str,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    strict: bool = True,
) -> DataFrame:
    """Keyed variance check: both totals per key, difference, variance_pct and status.

    Strict mode matches keys null-safely with a full join and fails one-sided
    groups; ``strict=False`` keeps only keys on both sides and lets a zero or
    negative source pass, as a plain SQL variance report does. Largest
    variance first.
    """
    s = source.groupBy(*keys).agg(F.sum(measure).alias("source_total"))
    t = target.groupBy(*keys).agg(F.sum(measure).alias("target_total"))
    if strict:
        joined = full_join_on(s, t, keys)
    else:
        joined = s.join(t, list(keys), "inner")
    st, tt = F.col("source_total"), F.col("target_total")
    return joined.select(
        *keys,
        "source_total",
        "target_total",
        (st - tt).alias("difference"),
        variance_pct(st, tt).alias("variance_pct"),
        pass_fail(within_tolerance(st, tt, tolerance_pct, strict=strict)).alias("status"),
    )


STATS = ("sum", "avg", "min", "max")


def measure_profile(df: DataFrame, measures: Sequence[str], value_col: str) -> DataFrame:
    """Sum, avg, min and max of each measure as doubles, as (measure, stat, value) rows.

    One wide aggregate scans the table once; ``stack`` turns it into rows. The
    average is the exact decimal sum divided by the count in double precision.
    """
    aggs = []
    for m in measures:
        c = F.col(m)
        aggs += [
            F.sum(c).cast("double").alias(f"{m}__sum"),
            F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias(f"{m}__avg"),
            F.min(c).cast("double").alias(f"{m}__min"),
            F.max(c).cast("double").alias(f"{m}__max"),
        ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{m}', '{st}', `{m}__{st}`" for m in measures for st in STATS)
    return wide.selectExpr(f"stack({len(measures) * len(STATS)}, {pairs}) as (measure, stat, {value_col})")


def compare_measures(
    source: DataFrame,
    target: DataFrame,
    measures: Sequence[str],
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
) -> DataFrame:
    """Compare every stat of every measure between the two sides within the tolerance."""
    s = measure_profile(source, measures, "source_value")
    t = measure_profile(target, measures, "target_value")
    sv, tv = F.col("source_value"), F.col("target_value")
    return s.join(t, ["measure", "stat"], "full").select(
        "measure",
        "stat",
        "source_value",
        "target_value",
        variance_pct(sv, tv, digits=None).alias("variance_pct"),
        pass_fail(within_tolerance(sv, tv, tolerance_pct)).alias("status"),
    )


def dimension_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values (or value tuples) of dimension columns."""
    return df.select(*columns).distinct()


def dimension_coverage(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of a dimension column, to spot values a join or filter lost."""
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def compare_dimensions(source: DataFrame, target: DataFrame, column: str, value_col: str = "value") -> DataFrame:
    """Distinct non-NULL values on one side only: ``missing_in_target`` or ``extra_in_target``.

    Both sides are reduced to distinct values, tagged, and grouped once.
    """
    s = source.where(F.col(column).isNotNull()).select(F.col(column).alias(value_col), F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target.where(F.col(column).isNotNull()).select(F.col(column).alias(value_col), F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    sides = s.unionByName(t).groupBy(value_col).agg(F.max("__s").alias("__s"), F.max("__t").alias("__t"))
    return sides.where(F.col("__s") != F.col("__t")).select(
        value_col,
        F.when(F.col("__s") == 1, "missing_in_target").otherwise("extra_in_target").alias("kind"),
    )


def check_freshness(
    tables: dict[str, tuple[DataFrame, str]],
    as_of: dt.datetime,
    max_hours: int = 24,
) -> DataFrame:
    """Per table, the newest load time and whether it is within ``max_hours`` of ``as_of``.

    An empty table (no non-NULL time) fails; a newest time after ``as_of`` passes.
    """
    limit = F.lit(as_of - dt.timedelta(hours=max_hours))
    rows = [
        df.agg(F.max(col).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
        for name, (df, col) in tables.items()
    ]
    newest = F.col("newest")
    return union_all(rows).select(
        "table_name", newest, (newest.isNotNull() & (newest >= limit)).alias("passed")
    )


def first_reason(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """Name of the first rule whose condition holds, else ``default``."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def explain_count_gap(df: DataFrame, rules: Sequence[tuple[str, Column]], kept: str = "kept") -> DataFrame:
    """Attribute every row to the first exclusion rule it meets, or to ``kept``, and count."""
    return (
        df.select(first_reason(rules, kept).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def check_joins_integrity(
    fact: DataFrame, joins: Sequence[tuple[str, DataFrame, Sequence[str], Sequence[str]]]
) -> DataFrame:
    """Fact rows each join would drop (no match) or multiply (several matches), in one pass over the fact.

    ``joins`` has (relationship, dimension, fact keys, dimension keys). Each dimension
    is reduced to one row per key with its multiplicity before the join, so
    the check never materialises the multiplied rows. NULL keys never match.
    """
    rows = fact.select(*dict.fromkeys(key for _, _, fact_keys, _ in joins for key in fact_keys))
    totals, results = [F.count(F.lit(1)).alias("fact_rows")], []
    for i, (relationship, dim, fact_keys, dim_keys) in enumerate(joins):
        names = [f"__d{i}_{j}" for j in range(len(dim_keys))]
        matches = dim.groupBy(*[F.col(d).alias(n) for d, n in zip(dim_keys, names)]).agg(F.count(F.lit(1)).alias(f"__m{i}"))
        rows = rows.join(matches, reduce(lambda a, b: a & b, [F.col(f) == F.col(n) for f, n in zip(fact_keys, names)]), "left")
        m = F.coalesce(F.col(f"__m{i}"), F.lit(0))
        totals += [
            F.count_if(m == 0).alias(f"dropped_{i}"),
            F.count_if(m >= 2).alias(f"multiplied_{i}"),
            F.coalesce(F.sum(F.when(m >= 2, m - 1)), F.lit(0)).alias(f"extra_{i}"),
        ]
        results.append(F.struct(
            F.lit(relationship).alias("relationship"),
            F.col("fact_rows"),
            *[F.col(f"{kind}_{i}").alias(f"{kind}_rows") for kind in ("dropped", "multiplied", "extra")],
        ))
    return rows.agg(*totals).select(F.inline(F.array(*results)))


def check_join_integrity(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    relationship: str,
) -> DataFrame:
    """``check_joins_integrity`` for a single join."""
    return check_joins_integrity(fact, [(relationship, dim, fact_keys, dim_keys)])


def check_result(
    check_name: str,
    dataset: str,
    passed: bool | None,
    source_value: float | None = None,
    target_value: float | None = None,
    variance: float | None = None,
    detail: str | None = None,
) -> tuple:
    """One row of the check result table."""
    def as_float(v):
        return None if v is None else float(v)

    return (check_name, dataset, passed, as_float(source_value), as_float(target_value), as_float(variance), detail)


def run_isolated(check_name: str, dataset: str, fn: Callable[[], tuple]) -> tuple:
    """Evaluate one check; an error becomes a failed result holding the message."""
    try:
        return fn()
    except Exception as exc:  # one failing check must never stop the rest
        return check_result(check_name, dataset, False, detail=f"error: {type(exc).__name__}: {exc}")


def results_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """The check result table from evaluated result rows."""
    return spark.createDataFrame(list(rows), CHECK_RESULT_SCHEMA)


def validation_scorecard(results: DataFrame, all_name: str = "all_checks") -> DataFrame:
    """Total, passed, failed and pass rate per check, plus datasets passing every check."""
    ok = F.coalesce(F.col("passed"), F.lit(False))

    def score(total: Column, passed: Column) -> list[Column]:
        return [
            total.cast("bigint").alias("total"),
            passed.cast("bigint").alias("passed"),
            (total - passed).cast("bigint").alias("failed"),
            F.round(F.try_divide(passed * 100.0, total.cast("double")), 1).alias("pass_rate"),
        ]

    per_check = (
        results.groupBy("check_name")
        .agg(F.count(F.lit(1)).alias("__n"), F.count_if(ok).alias("__p"))
        .select("check_name", *score(F.col("__n"), F.col("__p")))
    )
    per_dataset = results.groupBy("dataset").agg(F.bool_and(ok).alias("__all"))
    overall = per_dataset.agg(F.count(F.lit(1)).alias("__n"), F.count_if("__all").alias("__p")).select(
        F.lit(all_name).alias("check_name"), *score(F.col("__n"), F.col("__p"))
    )
    return per_check.unionByName(overall)
