"""Analytics over the inventory of legacy reports being migrated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import blank_to_null


def _pct(part, whole):
    return F.round(F.try_divide(part * 100.0, whole.cast("double")), 1)


def status_breakdown(reports: DataFrame, absent: str = "unknown") -> DataFrame:
    """Reports per status and share of the whole inventory; NULL and '' are ``absent``.

    The share divides by a window total over the grouped table, which holds
    one row per status, so nothing but the counts is shuffled.
    """
    counts = reports.groupBy(F.coalesce(blank_to_null("status"), F.lit(absent)).alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("report_count")
    )
    total = F.sum("report_count").over(Window.partitionBy())
    return counts.select("status", "report_count", _pct(F.col("report_count"), total).alias("pct"))


def dataset_breakdown(reports: DataFrame, absent: str = "unmapped") -> DataFrame:
    """Reports per target dataset; NULL and '' are ``absent``."""
    return reports.groupBy(
        F.coalesce(blank_to_null("target_dataset"), F.lit(absent)).alias("target_dataset")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("report_count"))


def unmapped_reports(reports: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` unmapped reports with the smallest names, and the unmapped total.

    The list is a top-k report, so the limit is the feature: Spark keeps a
    bounded heap per partition (TakeOrderedAndProject) instead of sorting.
    """
    unmapped = reports.where(blank_to_null("target_dataset").isNull()).select(
        F.coalesce(F.col("report_name"), F.lit("unnamed")).alias("report_name"),
        F.coalesce(F.col("subject_area"), F.lit("unknown")).alias("subject_area"),
    )
    first = (
        unmapped.orderBy(F.col("report_name").asc(), F.col("subject_area").asc())
        .limit(limit)
        .withColumn("unmapped_total", F.lit(None).cast("bigint"))
    )
    total = unmapped.agg(F.count(F.lit(1)).cast("bigint").alias("unmapped_total")).select(
        F.lit(None).cast("string").alias("report_name"),
        F.lit(None).cast("string").alias("subject_area"),
        "unmapped_total",
    )
    # At most limit + 1 rows: the listed reports and the one total row.
    small = first.withColumn("__listed", F.lit(True)).unionByName(total.withColumn("__listed", F.lit(False)))
    return small.select(
        "report_name",
        "subject_area",
        F.max("unmapped_total").over(Window.partitionBy()).alias("unmapped_total"),
        "__listed",
    ).where("__listed").drop("__listed")


def migration_progress(reports: DataFrame, migrated: str = "migrated") -> DataFrame:
    """Migrated and total reports per dataset and subject area, per dataset, and overall."""
    rolled = reports.rollup("target_dataset", "subject_area").agg(
        F.count_if(F.col("status") == F.lit(migrated)).cast("bigint").alias("migrated"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, "subject_area")
        .when(F.col("__gid") == 1, "dataset")
        .otherwise("overall")
    )
    return rolled.select(
        level.alias("level"), "target_dataset", "subject_area", "migrated", "total",
        _pct(F.col("migrated"), F.col("total")).alias("pct"),
    )


def consolidation_summary(column_map: DataFrame) -> DataFrame:
    """Distinct subject areas per target dataset, and overall areas and datasets.

    Distinct (dataset, area) pairs are found first; both levels then count
    rows of that small table.
    """
    pairs = (
        column_map.where(F.col("subject_area").isNotNull() & F.col("target_dataset").isNotNull())
        .select("target_dataset", "subject_area")
        .distinct()
    )
    per_dataset = pairs.groupBy("target_dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("subject_areas")
    ).withColumn("datasets", F.lit(None).cast("bigint"))
    overall = pairs.agg(
        F.count_distinct("subject_area").cast("bigint").alias("subject_areas"),
        F.count_distinct("target_dataset").cast("bigint").alias("datasets"),
    ).select(F.lit(None).cast("string").alias("target_dataset"), "subject_areas", "datasets")
    return per_dataset.unionByName(overall)
