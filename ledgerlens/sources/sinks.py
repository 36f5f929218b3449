"""Sinks: tables published by name, partitioned tables, dated snapshots and CSV exports.

Every run writes to a folder of its own. Only when that is complete, one row in the
table's list of runs makes it the current one. A failed run leaves the
earlier table as it was, and readers of an earlier run keep their files.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.warehouse import run_folder

RUNS_SCHEMA = "folder string, as_of date, finished long"
#: CSV as others write it too: quotes are doubled, blanks and line breaks in a text stay.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def publish_table(df: DataFrame, path: str, name: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` at ``path`` and make it known as ``name`` in Spark's catalog; returns the name.

    Any session that shares the catalog can read it by that name (see ``Warehouse``). Publishing
    again moves the name to the new files once they are complete.
    """
    folder = _write_run(df, path, partition_by, None)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}`")
    return name


def store_step(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back.

    Later steps start from those files: an executor that is lost costs its own
    tasks only, and a step used twice is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, folder: str, partition_by: list[str] | tuple[str, ...] | None) -> None:
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(folder)


def _commit(spark: SparkSession, path: str, folder: str, as_of: dt.date | None) -> None:
    """Make the complete run in ``folder`` the current one at ``path``."""
    run = spark.createDataFrame([(folder, as_of, time.time_ns())], RUNS_SCHEMA)
    run.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/runs")


def _write_run(df: DataFrame, path: str, partition_by: list[str] | None, as_of: dt.date | None) -> str:
    folder = f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"
    _write(df, folder, partition_by)
    _commit(df.sparkSession, path, folder, as_of)
    return folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the current table at ``path`` and return it read back."""
    folder = _write_run(df, path, partition_by, None)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_current(spark: SparkSession, path: str, as_of: dt.date | None = None, table: str = "") -> DataFrame:
    """The newest complete run at ``path``, of the snapshot ``as_of`` if given, and of one ``table`` of several."""
    runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{path.rstrip('/')}/runs").where(F.col("as_of").eqNullSafe(F.lit(as_of).cast("date")))
    newest = runs.agg(F.max_by("folder", "finished")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no complete run at {path} for {as_of}")
    return spark.read.parquet(f"{newest}/{table}".rstrip("/"))


def refresh_datasets(
    datasets: dict[str, DataFrame],
    path: str,
    as_of: dt.date,
    partition_by: tuple[str, ...] = ("fiscal_year",),
) -> dict[str, DataFrame]:
    """Store full snapshots of several datasets under ``as_of`` and return them read back.

    One record makes all of them current at once, after the last is complete: readers never see a new dataset
    beside an old one, and a run that fails on the way changes nothing. A rerun for the same date replaces that
    date's snapshot; other dates stay as they are. ``read_current`` reads a dataset of a date's snapshot.
    """
    folder = f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"
    for name, df in datasets.items():
        _write(df, f"{folder}/{name}", partition_by)
        spark = df.sparkSession
    _commit(spark, path, folder, as_of)
    return {
        name: spark.read.parquet(f"{folder}/{name}").select(*df.columns, F.lit(as_of).alias("as_of"))
        for name, df in datasets.items()
    }


def export_report(df: DataFrame, path: str) -> str:
    """Write a result as headed CSV files to a new folder under ``path``; returns that folder."""
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.options(**CSV_TEXT).csv(folder)
    return folder


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load headed CSV exports with a declared schema; malformed lines fail the read."""
    return spark.read.schema(schema).options(mode="FAILFAST", multiLine=True, **CSV_TEXT).csv(path)
