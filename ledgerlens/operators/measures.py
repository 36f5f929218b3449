"""Measures with declared aggregation rules, grain-safe joins, hierarchies and budgets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _mean(column: str | Column) -> Column:
    """The average as a double; the average of a decimal would be rounded."""
    return F.avg((F.col(column) if isinstance(column, str) else column).cast("double"))


AGGREGATIONS = {
    "SUM": F.sum,
    "AVG": _mean,
    "COUNT": F.count,
    "MIN": F.min,
    "MAX": F.max,
}


def measure(rule: str, column: str | Column) -> Column:
    """Aggregate ``column`` by its declared rule (SUM, AVG, COUNT, MIN or MAX); no default."""
    try:
        fn = AGGREGATIONS[rule.upper()]
    except KeyError:
        raise ValueError(f"unknown aggregation rule {rule!r}") from None
    return fn(column)


def aggregate_measures(
    df: DataFrame, by: Sequence[str], measures: dict[str, tuple[str, str | Column]]
) -> DataFrame:
    """Group by ``by`` and apply each measure's declared rule (``name -> (rule, column)``)."""
    return df.groupBy(*by).agg(*[measure(rule, col).alias(name) for name, (rule, col) in measures.items()])


def full_join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, NULL matching NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(r, cond, "full")
    others = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys], *others)


def join_at_grain(
    left: DataFrame,
    right: DataFrame,
    grain: Sequence[str],
    left_measures: dict[str, Column],
    right_measures: dict[str, Column],
) -> DataFrame:
    """Aggregate each side to ``grain`` before joining, so neither side is double counted.

    Both aggregates run with map-side partial aggregation; only one row per
    key and side is shuffled into the null-safe full join.
    """
    lagg = left.groupBy(*grain).agg(*[e.alias(n) for n, e in left_measures.items()])
    ragg = right.groupBy(*grain).agg(*[e.alias(n) for n, e in right_measures.items()])
    return full_join_on(lagg, ragg, grain)


def level_measure(
    df: DataFrame,
    by: Sequence[str],
    level: Sequence[str],
    value: Column,
    fine_name: str,
    level_name: str,
    rule: str = "SUM",
    count_name: str | None = None,
) -> DataFrame:
    """A measure at grain ``by`` beside the same measure fixed at the coarser ``level``.

    The data is aggregated to ``by`` first; the coarser measure is a window over that aggregate, so the
    window only sees one row per fine group. An average (``rule`` AVG) carries its sum and count from one level
    to the next: the coarser average is that of the single rows, not of the finer averages. ``count_name`` adds
    the number of non-NULL values of the fine group.
    """
    coarse = Window.partitionBy(*level)
    fine = df.groupBy(*by).agg(F.sum(value).alias("__sum"), F.count(value).alias("__count"))
    if rule.upper() == "SUM":
        measures = [F.col("__sum").alias(fine_name), F.sum("__sum").over(coarse).alias(level_name)]
    elif rule.upper() == "AVG":
        def mean(total: Column, count: Column) -> Column:
            return F.when(count > 0, total.cast("double") / count)

        measures = [
            mean(F.col("__sum"), F.col("__count")).alias(fine_name),
            mean(F.sum("__sum").over(coarse), F.sum("__count").over(coarse)).alias(level_name),
        ]
    else:
        raise ValueError(f"no rule {rule!r} for a measure fixed at a level")
    counts = [F.col("__count").alias(count_name)] if count_name else []
    return fine.select(*by, *counts, *measures)


def hierarchy_rollup(
    df: DataFrame,
    levels: Sequence[str],
    level_names: Sequence[str],
    measures: dict[str, Column],
    total_name: str = "total",
) -> DataFrame:
    """Subtotals down a drill path with a grand total, labelled by level.

    ``levels`` runs from the top of the hierarchy down; ``level_names`` names
    the top level first. A NULL in a grouped column stays a real value, told
    apart from a rolled-up column by the label.
    """
    n = len(levels)
    rolled = df.rollup(*levels).agg(*[e.alias(k) for k, e in measures.items()], F.grouping_id().alias("__gid"))
    label = None
    # grouping_id has bit (n - 1 - i) set when levels[i] is rolled up.
    for depth in range(n, -1, -1):
        gid = (1 << (n - depth)) - 1
        name = level_names[depth - 1] if depth > 0 else total_name
        label = F.when(F.col("__gid") == gid, name) if label is None else label.when(F.col("__gid") == gid, name)
    return rolled.select(label.alias("level"), *levels, *measures.keys())


def weighted_score(
    df: DataFrame, by: Sequence[str], value: str, weight: str, out: str, weight_out: str
) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per group over rows having both, as a double.

    Groups whose rows all lack a value or weight still appear, with NULL.
    """
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value).cast("double") * F.col(weight)))
    den = F.sum(F.when(both, F.col(weight)))
    return df.groupBy(*by).agg(
        F.try_divide(num, F.nullif(den.cast("double"), F.lit(0.0))).alias(out),
        den.cast("bigint").alias(weight_out),
    )


def effective_budget(
    budget: DataFrame,
    keys: Sequence[str] = ("account_code", "cost_center_name", "budget_month"),
    precedence: Sequence[str] = ("APPROVED", "ORIGINAL"),
    amounts: Sequence[str] = ("budget_amount", "forecast_amount"),
) -> DataFrame:
    """Budget in force per key: the first version of ``precedence`` present, summed.

    Exact repeats of a row (equal in every column) count once. The chosen version per key comes from
    a grouped minimum of the version's rank, so no window sorts a whole key.
    """
    rank = None
    for i, version in enumerate(precedence):
        cond = F.col("budget_version") == F.lit(version)
        rank = F.when(cond, i) if rank is None else rank.when(cond, i)
    rows = (
        budget.where(F.col("budget_version").isin(*precedence))
        .distinct()
        .select(*keys, "budget_version", *amounts)
        .withColumn("__rank", rank)
    )
    per_version = rows.groupBy(*keys, "__rank", "budget_version").agg(
        *[F.sum(a).alias(a) for a in amounts]
    )
    chosen = per_version.groupBy(*keys).agg(F.min("__rank").alias("__rank"))
    return per_version.join(chosen, [*keys, "__rank"], "left_semi").select(*keys, "budget_version", *amounts)
