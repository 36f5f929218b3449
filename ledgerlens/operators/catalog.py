"""Queries over the legacy BI catalog: model metadata and the column map.

These are ordinary joins and aggregates over metadata tables, so the same
code serves a ten-row sample and a catalog of every column in a company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import classify_subject_area, normalized_name


def physical_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each physical column with type, nullability and connection, in model order."""
    return (
        columns.join(tables, "table_id", "inner")
        .select(
            "schema_name", "table_name", "column_name", "data_type", "nullable",
            "connection_pool", "ordinal_position",
        )
    )


def logical_sources(sources: DataFrame) -> DataFrame:
    """Logical-to-physical table map with join type, expression and aggregation rule."""
    return sources.select(
        "logical_table_name", "physical_table_name", "join_type", "join_expression", "aggregation_rule"
    )


def presentation_columns(column_map: DataFrame) -> DataFrame:
    """Each user-facing column with subject area, presentation table, logical column and type."""
    return column_map.select(
        "subject_area", "presentation_table", "presentation_column", "logical_column", "data_type"
    )


def join_paths(joins: DataFrame) -> DataFrame:
    """Declared joins with type, expression and cardinality (a listing, not a graph search)."""
    return joins.select("join_name", "left_table", "right_table", "join_type", "join_expression", "cardinality")


def subject_area_inventory(column_map: DataFrame) -> DataFrame:
    """Column count per subject area and presentation table, with the area's family."""
    return column_map.groupBy("subject_area", "presentation_table").agg(
        F.count(F.lit(1)).cast("bigint").alias("column_count")
    ).select(
        "subject_area", "presentation_table",
        classify_subject_area("subject_area").alias("family"), "column_count",
    )


def active_security_filters(filters: DataFrame, groups: DataFrame) -> DataFrame:
    """Active (``is_active = 1``) data-level filters with their group."""
    return (
        filters.where(F.col("is_active") == F.lit(1))
        .join(groups, "group_id", "inner")
        .select(
            "group_name", "subject_area_name", "filter_table", "filter_column",
            "filter_expression", "filter_type",
        )
    )


def session_variables(blocks: DataFrame, variables: DataFrame) -> DataFrame:
    """Login queries with their variables and defaults, in execution order."""
    return blocks.join(variables, "init_block_id", "inner").select(
        "execution_order", "init_block_name", "variable_name", "default_value", "sql_query", "connection_pool"
    )


def column_renames(column_map: DataFrame) -> DataFrame:
    """Per subject area, presentation column to dataset column, with conflicts flagged.

    Placeholders (NULL targets or targets starting with '(') are skipped. A
    conflict is one presentation column with several targets, or several
    presentation columns with one target, within a subject area. The pairs are
    distinct, so a window row count is the number of distinct partners.
    """
    pairs = (
        column_map.where(F.col("target_column").isNotNull() & ~F.col("target_column").startswith("("))
        .select("subject_area", "presentation_column", "target_column")
        .distinct()
    )
    by_source = Window.partitionBy("subject_area", "presentation_column")
    by_target = Window.partitionBy("subject_area", "target_column")
    return pairs.select(
        "*",
        (
            (F.count(F.lit(1)).over(by_source) > 1)
            | (F.count(F.lit(1)).over(by_target) > 1)
        ).alias("conflict"),
    )


def normalized_names(column_map: DataFrame, extra_chars: str = "") -> DataFrame:
    """Distinct presentation names, their dataset field names, and whether two collide."""
    names = (
        column_map.where(F.col("presentation_column").isNotNull())
        .select("presentation_column")
        .distinct()
        .withColumn("normalized_name", normalized_name("presentation_column", extra_chars))
    )
    return names.withColumn(
        "collides", F.count(F.lit(1)).over(Window.partitionBy("normalized_name")) > 1
    )


def column_mapping_for(column_map: DataFrame, subject_area: str, columns: list[str] | None = None) -> dict[str, str]:
    """Presentation column -> dataset column for one subject area, from the column map.

    With ``columns`` only those presentation columns count, as an extract seldom holds all of an area.
    Placeholders are skipped (see ``column_renames``). The result is a rename
    map of column names, so it is small by nature and read to the driver; a
    conflicting map raises instead of renaming two columns onto one.
    """
    rows = (
        column_renames(column_map if columns is None else column_map.where(F.col("presentation_column").isin(columns)))
        .where(F.col("subject_area") == F.lit(subject_area))
        .select("presentation_column", "target_column", "conflict")
        .collect()
    )
    clashes = sorted({r["presentation_column"] for r in rows if r["conflict"]})
    if clashes:
        raise ValueError(f"conflicting column mapping in {subject_area!r}: {clashes}")
    return {r["presentation_column"]: r["target_column"] for r in rows}


def apply_column_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename presentation columns (and their aliases) to dataset columns.

    Raises when two source columns would land on one name, since silently
    dropping one would lose data.
    """
    targets = [mapping.get(c, c) for c in df.columns]
    dupes = {t for t in targets if targets.count(t) > 1}
    if dupes:
        raise ValueError(f"column mapping collides on {sorted(dupes)}")
    return df.select(*[F.col(f"`{c}`").alias(t) for c, t in zip(df.columns, targets)])


def map_report_columns(extract: DataFrame, column_map: DataFrame, subject_area: str) -> DataFrame:
    """A report extract of one subject area with the dataset's column names; columns that the map doesn't know stay as they are."""
    return apply_column_mapping(extract, column_mapping_for(column_map, subject_area, extract.columns))


def normalize_column_names(df: DataFrame, extra_chars: str = "") -> DataFrame:
    """Lower-case every column name and replace spaces and '/' (plus ``extra_chars``) with '_'."""
    chars = " /" + extra_chars
    table = str.maketrans({c: "_" for c in chars})
    return apply_column_mapping(df, {c: c.lower().translate(table) for c in df.columns})


def drop_technical_columns(df: DataFrame, columns=("rpd_alias_key", "opaque_view_id", "lts_source_id")) -> DataFrame:
    """Drop legacy technical key columns that reports never show."""
    return df.drop(*columns)


def clean_report_columns(df: DataFrame, extra_chars: str = "") -> DataFrame:
    """A legacy report extract as a dataset: field names normalised, technical key columns gone.

    Raises when two columns would get one name. Only columns change; rows are neither read nor moved.
    """
    return drop_technical_columns(normalize_column_names(df, extra_chars))
