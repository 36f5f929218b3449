"""What several text operators share: reading tables, storing steps, and word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import store_step

#: Stores a step on shared storage and reads it back.
stored = store_step

#: Java pattern of one word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Java pattern of the white space between words.
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` of a data folder, read by Spark so that any store works; only ``columns`` if given."""
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def row_hash(id_col: str, text_col: str) -> Column:
    """64 bits that name a row by its id and text; rows equal in both are interchangeable."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]
