"""Window operators that stay parallel when one partition key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. The reporting windows partition by a risk category (two or three
values), a facility (one plant holds a large share of rows) or an account and
cost center (one account holds a tenth of the ledger), so at scale a plain
window would sort a large fraction of the table in a single task.

``ordered_windows`` first draws a small sample of the rows. A key with more rows than one task
should sort gets cut points from it, in sort order; a row's part is the number of cut points
before it. The sample also tells how many rows there are, so parts are dealt to so many tasks that
each sorts a bounded number of them, however large the table is. What a part inherits from the parts
before it (running totals, the last rows) comes from a partial aggregate with one row per part.
Whole rows are shuffled once, and the result equals the plain window. Keys of ordinary size are
one part, so a small table without hot keys has the plan of the plain window. A table that is joined on the
window keys (``Lookup``) is dealt to the same tasks, so the rows move once for the join and the windows.

The calendar-month operators at the end aggregate to one row per key and month
first and window over that small table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, MapType, StringType, StructField, StructType

from ledgerlens.functions.calendar import fiscal_year, month_index

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow
#: Rows that a task sorts on average, as long as ``DIRECT_TASKS`` tasks can sort the table so.
ROWS_PER_TASK = 100_000
#: Spark writes the rows of a shuffle straight to disk for so many tasks (spark.shuffle.sort.bypassMergeThreshold).
#: For more of them, each task that reads the table first gathers its rows in memory, which takes far more than sorting does.
DIRECT_TASKS = 200
#: How many times its usual rows a task sorts at most before a table is given more tasks than that.
FULLEST = 10
#: Parts that make up a task's rows. Parts are dealt by hash, so the smaller they are, the more alike are the tasks.
PARTS_PER_TASK = 10
#: Sampled rows between two cut points.
SAMPLED_PER_CUT = 20
#: Types whose values may be long.
LONG_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class Lookup(NamedTuple):
    """A table whose lines are left-joined to the rows of ``ordered_windows``.

    They have the window keys, and the first column of the row order under the name ``at``. ``join(rows, lines, also)``
    joins on these; the columns that ``also`` names are in both tables and have to be equal as well.
    """

    lines: DataFrame
    at: str
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def add_nullable(a: Column, b: Column) -> Column:
    """``a + b`` treating a NULL operand as absent; NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def join_back(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join values per key back to the rows of ``df`` on ``keys``, NULL matching NULL."""
    renamed = small.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[c for c in small.columns if c not in keys],
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys])
    return df.join(renamed, same, how).drop(*[f"__key_{k}" for k in keys])


def key_cuts(sample: DataFrame, keys: Sequence[str], order: Sequence[str], sampled_per_cut: int) -> tuple[list[Row], DataFrame, int]:
    """Sorted cut points of every key with at least ``sampled_per_cut`` sampled rows, and the number of all sampled rows.

    There is one cut point for each part, so their list is about as short as a list of tasks. Where no key
    has the rows of a whole task, none is cut.
    """
    in_key = Window.partitionBy(*keys).orderBy("__at")
    cut = F.when(F.col("__n") % sampled_per_cut == 0, F.col("__at"))
    by_key = (
        sample.select(*keys, F.struct(*order).alias("__at"))
        .withColumn("__n", F.row_number().over(in_key))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(cut)).alias("__cuts"), F.count(F.lit(1)).alias("__sampled"))
    )
    # Keys without cut points are summed up in one row, whose key is NULL.
    is_cut = F.size("__cuts") > 0
    rows = by_key.groupBy(F.when(is_cut, F.struct(*keys)).alias("__key")).agg(
        F.first(F.when(is_cut, F.col("__cuts")), ignorenulls=True).alias("__cuts"), F.sum("__sampled").alias("__sampled")
    ).collect()
    found = [row for row in rows if row["__key"] is not None]
    if all(row["__sampled"] < sampled_per_cut * PARTS_PER_TASK for row in found):
        found = []
    found = [Row(*keys, "__cuts")(*row["__key"], row["__cuts"]) for row in found]
    schema = by_key.drop("__sampled").schema
    return found, sample.sparkSession.createDataFrame(found, schema), sum(row["__sampled"] for row in rows)


def tasks_for(wanted: int) -> int:
    """Tasks that sort a table where ``wanted`` would sort the usual rows each: more than ``DIRECT_TASKS`` only once these are full."""
    return max(min(wanted, DIRECT_TASKS), -(-wanted // FULLEST))


def _dealt(df: DataFrame, part: Sequence[str], tasks: int) -> DataFrame:
    """``df`` with whole parts dealt to ``tasks`` tasks. Spark's number of shuffle partitions is no limit: it doesn't grow with the table."""
    return df.repartition(tasks, *part) if tasks > 1 and "__task" not in part else df


def _joined_where_sorted(df: DataFrame, lookup: Lookup, keys: Sequence[str], found: list[Row], cuts: DataFrame, tasks: int) -> DataFrame:
    """``df`` joined to ``lookup`` by the tasks that sort it. Windows over ``__task``, the keys and the part need no further shuffle."""
    lines, part, also = lookup.lines, [*keys], ["__task"]
    if found:
        lines, part, also = _lines_in_parts(lookup, keys, found, cuts), [*keys, "__part"], ["__task", "__in_part"]

    def dealt(table: DataFrame) -> DataFrame:
        table = table.withColumn("__task", F.pmod(F.hash(*part), F.lit(tasks)))
        if found:
            table = table.withColumn("__in_part", F.coalesce("__part", F.lit(-1)))
        return table.repartitionById(tasks, "__task")

    return lookup.join(dealt(df), dealt(lines), also).drop("__in_part")


def _lines_in_parts(lookup: Lookup, keys: Sequence[str], found: list[Row], cuts: DataFrame) -> DataFrame:
    """Lines of ``lookup`` with ``__part``. A line of a key with cut points goes to each part that may have rows for it."""
    spans = [
        (*[row[k] for k in keys], part << 32, low and low[0], high and high[0])
        for row in found
        for part, (low, high) in enumerate(zip([None, *row["__cuts"]], [*row["__cuts"], None]))
    ]
    at = cuts.schema["__cuts"].dataType.elementType[0].dataType
    schema = StructType([
        *[StructField(f"__key_{k}", cuts.schema[k].dataType) for k in keys],
        StructField("__part", LongType()), StructField("__low", at), StructField("__high", at),
    ])
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__key_{k}") for k in keys])
    above = F.col("__low").isNull() | (F.col(lookup.at) >= F.col("__low"))
    below = F.col("__high").isNull() | (F.col(lookup.at) <= F.col("__high"))
    parts = F.broadcast(cuts.sparkSession.createDataFrame(spans, schema))
    return lookup.lines.join(parts, same & above & below, "left").drop("__low", "__high", *[f"__key_{k}" for k in keys])


def _cuts_before(cuts: Column, at: Column, most: int) -> Column:
    """How many of the sorted ``cuts`` lie before ``at``, by halving steps."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])
    return F.reduce(
        steps, F.lit(0), lambda low, step: F.when(F.get(cuts, low + step - 1) < at, low + step).otherwise(low)
    )


def _piled(found: list[Row]) -> bool:
    """Whether rows at one place fill a whole part, so that two cut points are the same."""
    return any(a == b for row in found for a, b in zip(row["__cuts"], row["__cuts"][1:]))


def _in_parts(df: DataFrame, keys: Sequence[str], order: Sequence[str], found: list[Row], cuts: DataFrame, chunk: int) -> DataFrame:
    """``df`` with ``__part``: NULL for keys without cut points, else a number that rises in sort order.

    One row repeated so often that it fills several parts can't be cut by its values. Its copies are
    counted and dealt out again in chunks, each a part.
    """
    at = F.struct(*order)
    most = max(len(row["__cuts"]) for row in found)
    rows = join_back(df, F.broadcast(cuts), keys)
    number = F.shiftleft(_cuts_before(F.col("__cuts"), at, most).cast("long"), 32)
    rows = rows.withColumn("__part", F.when(F.col("__cuts").isNotNull(), number))
    if not _piled(found):
        return rows.drop("__cuts")
    piled = F.col("__cuts").isNotNull() & F.coalesce(
        F.get("__cuts", F.shiftright("__part", 32).cast("int") + 1) == at, F.lit(False)
    )
    others = rows.where(~piled).drop("__cuts")
    counted = rows.where(piled).drop("__cuts").groupBy(*others.columns).agg(F.count(F.lit(1)).alias("__copies"))
    chunks = counted.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / chunk))))
    return others.unionByName(
        chunks.repartition("__part", "__chunk")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(chunk), F.col("__copies") - F.col("__chunk") * chunk))))
        .withColumn("__part", F.col("__part") + F.col("__chunk") + 1)
        .select(*others.columns)
    )


def ordered_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column] | None = None,
    lags: dict[str, str] | None = None,
    trailing_means: dict[str, tuple[str, int]] | None = None,
    reset: Sequence[str] = (),
    sample: Callable[[float], DataFrame] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Windows over the rows of each key (NULL is a key too), all in one row order.

    - ``sums``: output -> value; the running sum up to and including the row, within rows that are
      equal in the ``reset`` columns (such as the fiscal year), wherever they stand in the order.
      NULL values are skipped; a sum is NULL until the first non-NULL value.
    - ``lags``: output -> column; the previous row's value (NULL on the first row).
    - ``trailing_means``: output -> (column, rows); the mean of the non-NULL
      values of this row and the ``rows - 1`` rows before it, as a double.

    ``order`` names columns sorted ascending with NULLs first. Rows that tie on all of them must be
    copies; they take consecutive positions, the same in every output. ``sample`` draws the given share
    of the rows of ``df``; pass one where they can be drawn before a costly join.

    The windows see the rows as ``lookup`` joins them. Its columns may end the order; ``sample`` has them too.
    """
    sums, lags, trailing_means = sums or {}, lags or {}, trailing_means or {}
    part = [*keys, "__part"]
    rows_per_part = max(1, rows_per_task // PARTS_PER_TASK)
    per_cut = min(SAMPLED_PER_CUT, rows_per_part)
    place = [c for c in order if c in df.columns] if lookup else order
    found, cuts, sampled = key_cuts((sample or df.sample)(per_cut / rows_per_part), keys, place, per_cut)
    # A task that joins its rows too sorts them once more, so it gets half as many.
    tasks = tasks_for(-(-sampled * (2 if lookup else 1) // (per_cut * PARTS_PER_TASK)))
    if lookup and (tasks < 2 or _piled(found)):
        # Spark deals a small table itself. Rows at one place that fill several parts are cut by what they are joined to.
        df, lookup = lookup.join(df, lookup.lines, []), None
        if found:
            found, cuts, _ = key_cuts((sample or df.sample)(per_cut / rows_per_part), keys, order, per_cut)

    if found:
        df = _in_parts(df, keys, place if lookup else order, found, cuts, rows_per_part)
    else:
        part = [*keys]
    if lookup:
        df, part = _joined_where_sorted(df, lookup, keys, found, cuts, tasks), ["__task", *part]
    columns = [c for c in df.columns if c not in ("__task", "__part")]

    # One sort fixes the row order; sums that restart follow it by position. The columns at which they restart
    # lead their sort, so that a table stored in partitions of these needs no further one.
    in_order = Window.partitionBy(*part).orderBy(*order)
    outputs = [F.row_number().over(in_order).alias("__position")]
    outputs += [F.lag(src).over(in_order).alias(out) for out, src in lags.items()]
    for out, (src, n) in trailing_means.items():
        frame, value = in_order.rowsBetween(1 - n, CURRENT), F.col(src).cast("double")
        outputs += [F.sum(value).over(frame).alias(f"__total_{out}"), F.count(value).over(frame).alias(f"__count_{out}")]
    running = Window.partitionBy(*reset, *part).orderBy("__position") if reset else in_order
    running = running.rowsBetween(UNBOUNDED, CURRENT)
    rows = _dealt(df, part, tasks).select("*", *outputs).select("*", *[F.sum(value).over(running).alias(out) for out, value in sums.items()])

    # What a part inherits joins its rows after they are shuffled and sorted, so that it isn't moved with each of them.
    results = {out: F.col(out) for out in [*sums, *lags]}
    means = {out: (F.col(f"__total_{out}"), F.col(f"__count_{out}")) for out in trailing_means}
    if found and sums:
        rows = join_back(rows, F.broadcast(_sums_before(df, keys, sums, reset)), [*keys, "__part", *reset])
        results |= {out: add_nullable(F.col(f"__before_{out}"), F.col(out)) for out in sums}
    if found and (lags or means):
        back = max([1, *[n - 1 for _, n in trailing_means.values()]])
        lagged = [*lags.values(), *[src for src, _ in trailing_means.values()]]
        rows = join_back(rows, F.broadcast(_rows_before(df, keys, part, order, lagged, back, tasks)), [*keys, "__part"])

        def before(src: str, j: int) -> Column:
            return F.get("__last", F.size("__last") - j)[f"__{src}"]

        results |= {out: F.when(F.col("__position") == 1, before(src, 1)).otherwise(F.col(out)) for out, src in lags.items()}
        for out, (src, n) in trailing_means.items():
            total, count = means[out]
            total = F.coalesce(total, F.lit(0.0))
            for j in range(1, n):  # the j-th row before the part counts for its first n - j rows
                earlier = F.when(F.col("__position") <= n - j, before(src, j).cast("double"))
                total, count = total + F.coalesce(earlier, F.lit(0.0)), count + earlier.isNotNull().cast("int")
            means[out] = total, count
    results |= {out: F.when(count > 0, total / count) for out, (total, count) in means.items()}
    return rows.select(*columns, *[value.alias(out) for out, value in results.items()])


def _sums_before(df: DataFrame, keys: Sequence[str], sums: dict[str, Column], reset: Sequence[str]) -> DataFrame:
    """``__before_...``: sums over the earlier parts of a key, one row per part and ``reset`` value."""
    totals = (
        df.where(F.col("__part").isNotNull())
        .groupBy(*keys, "__part", *reset)
        .agg(*[F.sum(value).alias(f"__before_{out}") for out, value in sums.items()])
    )
    earlier = Window.partitionBy(*keys, *reset).orderBy("__part").rowsBetween(UNBOUNDED, -1)
    return totals.select(*keys, "__part", *reset, *[F.sum(f"__before_{out}").over(earlier).alias(f"__before_{out}") for out in sums])


def _rows_before(df: DataFrame, keys: Sequence[str], part: Sequence[str], order: Sequence[str], lagged: Sequence[str], back: int, tasks: int) -> DataFrame:
    """``__last``: the ``back`` rows before each part, one row per part.

    Values that may be long are not shuffled to find these rows. They are looked up afterwards, for these rows alone.
    """
    from_end = F.row_number().over(Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order]))
    place = [*dict.fromkeys([*part, *order])]
    in_parts = df.where(F.col("__part").isNotNull())
    long = [c for c in dict.fromkeys(lagged) if c not in place and isinstance(df.schema[c].dataType, LONG_TYPES)]
    narrow = in_parts.select(*dict.fromkeys([*place, *[c for c in lagged if c not in long]]))
    ends = _dealt(narrow, part, tasks).withColumn("__from_end", from_end).where(F.col("__from_end") <= back)
    if long:  # rows at one place are copies, so any of them has the values
        values = join_back(in_parts.select(*place, *long), F.broadcast(ends.select(*place)), place, how="left_semi")
        ends = join_back(ends, F.broadcast(values.groupBy(*place).agg(*[F.first(c).alias(c) for c in long])), place)
    last = (
        ends.groupBy(*keys, "__part")
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("__from_end"), *[F.col(s).alias(f"__{s}") for s in dict.fromkeys(lagged)]))).alias("__last"))
    )
    parts = Window.partitionBy(*keys).orderBy("__part").rowsBetween(-back, -1)
    return last.select(*keys, "__part", F.flatten(F.collect_list("__last").over(parts)).alias("__last"))


def rank_desc_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    top: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """SQL ``RANK()`` of a numeric ``value`` descending within ``keys``, NULL values last.

    A row's rank is one plus the number of rows in its partition with a larger
    value (NULLs rank after every value). Rows are first counted per distinct
    value with a map-side partial aggregate. ``ordered_windows`` then adds these counts up, so a
    partition with more distinct values than one task should sort is ranked by several.
    With ``top`` only rows up to that rank stay; the values that reach it are found
    first, so the rows meet a table of at most ``top`` values per partition.
    """
    down = [F.col(value).isNull().alias("__none"), (-F.col(value)).alias("__down")]
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")).select("*", *down)
    upto = ordered_windows(
        counts, keys, ["__none", "__down"], sums={"__upto": F.col("__n")}, rows_per_task=rows_per_task,
        sample=lambda share: df.select(*keys, value).sample(share).distinct().select("*", *down),
    )
    ranks = upto.select(*keys, value, (F.col("__upto") - F.col("__n") + 1).cast("int").alias(out))
    if top is not None:
        ranks = ranks.where(F.col(out) <= top)
    return join_back(df, ranks, [*keys, value], how="left" if top is None else "inner")


# ---------------------------------------------------------------------------
# Calendar-month windows over monthly aggregates.


def monthly_totals(
    df: DataFrame, keys: Sequence[str], month: str, measures: dict[str, Column]
) -> DataFrame:
    """One row per key and month with each measure aggregated (partial aggregation first)."""
    return df.groupBy(*keys, month).agg(*[expr.alias(name) for name, expr in measures.items()])


def prior_calendar_month(
    monthly: DataFrame, keys: Sequence[str], month: str, value: str, out: str
) -> DataFrame:
    """``value`` of the immediately preceding calendar month of the same key; NULL after a gap."""
    idx = "__month_idx"
    w = Window.partitionBy(*keys).orderBy(idx).rangeBetween(-1, -1)
    with_idx = monthly.withColumn(idx, month_index(month))
    return with_idx.withColumn(out, F.sum(value).over(w)).drop(idx)


def fiscal_ytd(
    monthly: DataFrame,
    keys: Sequence[str],
    month: str,
    values: dict[str, str],
    year_col: str = "fiscal_year",
    year_end_month: int = 6,
) -> DataFrame:
    """Fiscal year-to-date sums per key over calendar months (``out -> monthly value``)."""
    with_year = monthly if year_col in monthly.columns else monthly.withColumn(
        year_col, fiscal_year(month, year_end_month)
    )
    w = Window.partitionBy(*keys, year_col).orderBy(month).rowsBetween(UNBOUNDED, CURRENT)
    return with_year.select("*", *[F.sum(src).over(w).alias(out) for out, src in values.items()])


def rolling_months_mean(
    monthly: DataFrame,
    keys: Sequence[str],
    month: str,
    sum_col: str,
    count_col: str,
    out: str,
    months: int = 3,
) -> DataFrame:
    """Mean over this and the previous ``months - 1`` calendar months from monthly sums and counts."""
    idx = "__month_idx"
    w = Window.partitionBy(*keys).orderBy(idx).rangeBetween(1 - months, 0)
    s = F.sum(F.col(sum_col).cast("double")).over(w)
    c = F.sum(count_col).over(w)
    return (
        monthly.withColumn(idx, month_index(month))
        .withColumn(out, F.when(c > 0, s / c))
        .drop(idx)
    )
