"""What tables say about themselves: their columns, and which columns point to another table.

A legacy model's documentation is often gone or out of date. These operators read
schemas and data instead, so the listings of ``ledgerlens.operators.catalog`` can be filled without it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType



def read_physical_model(tables: dict[str, DataFrame], schema_name: str, connection_pool: str) -> tuple[DataFrame, DataFrame]:
    """(physical tables, physical columns) of ``tables``, from their schemas.

    A column is nullable if it holds a NULL, whatever its declaration says. Each table is read once, for
    one row that says which of its columns do. Columns of an empty table are not nullable.
    """
    spark = next(iter(tables.values())).sparkSession
    listed = [(i, schema_name, name, connection_pool) for i, name in enumerate(sorted(tables), 1)]
    ids = {name: i for i, _, name, _ in listed}
    columns = []
    for name, df in tables.items():
        facts = [
            F.struct(
                F.lit(ids[name]).cast("bigint").alias("table_id"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.coalesce(F.bool_or(F.col(f.name).isNull()), F.lit(False)).alias("nullable"), F.lit(place).alias("ordinal_position"),
            )
            for place, f in enumerate(df.schema.fields, 1)
        ]
        columns.append(df.agg(F.array(*facts).alias("columns")).select(F.inline("columns")))
    physical = spark.createDataFrame(listed, "table_id long, schema_name string, table_name string, connection_pool string")
    return physical, reduce(DataFrame.unionByName, columns)


def find_references(tables: dict[str, DataFrame], min_matched: float = 0.9, min_used: float = 0.1) -> DataFrame:
    """(table, column, key_table, key_column, matched, complete): columns whose values are keys of another table.

    A key is a whole-number column without NULLs or repeated values. A column refers to it if at
    least ``min_matched`` of its filled rows hold one of its values (``matched`` is that share) and at least ``min_used`` of the
    keys occur; a few small numbers that happen to be keys as well are no reference. Of several such keys the one
    with the largest share in use counts. ``complete`` says that every row of the table finds its key.
    Rows are counted per value before anything is shuffled, so hot values don't matter.
    """
    values = []
    for name, df in tables.items():
        whole = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
        if whole:
            pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value")) for c in whole])
            values.append(df.select(F.lit(name).alias("table"), F.inline(pairs)))
    counted = reduce(DataFrame.unionByName, values).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    columns = counted.groupBy("table", "column").agg(
        F.sum("rows").alias("all_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled"),
        F.count("value").alias("values"),
    )
    keys = columns.where((F.col("all_rows") == F.col("filled")) & (F.col("filled") == F.col("values"))).select(
        F.col("table").alias("key_table"), F.col("column").alias("key_column"), F.col("values").alias("keys")
    )
    key_values = counted.join(F.broadcast(keys), (F.col("table") == F.col("key_table")) & (F.col("column") == F.col("key_column"))).select(
        "key_table", "key_column", "keys", "value"
    )
    found = (
        counted.join(key_values, "value").where("table != key_table")
        .groupBy("table", "column", "key_table", "key_column", "keys")
        .agg(F.sum("rows").alias("matched_rows"), F.count(F.lit(1)).alias("used"))
        .join(F.broadcast(columns), ["table", "column"])
        .withColumn("matched", F.col("matched_rows") / F.col("filled"))
        .withColumn("share_used", F.col("used") / F.col("keys"))
        .where((F.col("matched") >= min_matched) & (F.col("share_used") >= min_used))
    )
    best = F.max_by(
        F.struct("key_table", "key_column", "matched", (F.col("matched_rows") == F.col("all_rows")).alias("complete")),
        F.struct("share_used", "matched", "key_table", "key_column"),
    )
    return found.groupBy("table", "column").agg(best.alias("best")).select("table", "column", "best.*")


def logical_sources_of(tables: dict[str, DataFrame], facts: list[str]) -> DataFrame:
    """The sources of each fact table: itself, with SUM if it holds amounts (else COUNT), and each table its columns refer to.

    A join is INNER when every row finds its key, else LEFT OUTER.
    """
    spark = next(iter(tables.values())).sparkSession
    amounts = {n: any(t.startswith("decimal") for _, t in tables[n].dtypes) for n in facts}
    own = spark.createDataFrame(
        [(n, n, None, None, "SUM" if amounts[n] else "COUNT") for n in facts],
        "logical_table_name string, physical_table_name string, join_type string, join_expression string, aggregation_rule string",
    )
    column, key = F.concat_ws(".", "table", "column"), F.concat_ws(".", "key_table", "key_column")
    return own.unionByName(find_references(tables).where(F.col("table").isin(facts)).select(
        F.col("table").alias("logical_table_name"),
        F.col("key_table").alias("physical_table_name"),
        F.when(F.col("complete"), "INNER").otherwise("LEFT OUTER").alias("join_type"),
        F.concat(column, F.lit(" = "), key).alias("join_expression"),
        F.lit(None).cast("string").alias("aggregation_rule"),
    ))
