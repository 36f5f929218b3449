"""Reading warehouse tables with declared schemas, and where jobs store results."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import TABLE_SCHEMAS

OUTPUT_DIR_CONF = "ledgerlens.output.dir"
CATALOG = "catalog:"


def scan_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.{fmt}`` with its declared schema.

    A ``base_dir`` of ``catalog:`` and a prefix names tables of Spark's catalog instead: with ``catalog:books.``
    the ledger is the table ``books.gl_entries``. Its columns are matched by name.

    The schema is never inferred: a file whose physical types disagree with
    the declaration fails at the scan. Filters and projections applied later
    are pushed into the parquet reader by Catalyst.
    """
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    if base_dir.startswith(CATALOG):
        return spark.table(base_dir.removeprefix(CATALOG) + name).to(declared)
    reader = spark.read.schema(declared).options(**options)
    return reader.format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")


class Warehouse:
    """Lazy access to the tables of one warehouse folder or catalog (see ``scan_table``).

    ``wh.gl_entries`` reads ``gl_entries`` once per ``Warehouse`` and returns
    the same DataFrame afterwards, so a job that uses a table twice plans one
    logical scan (Spark may still reuse the exchange of an identical subplan).
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.base_dir, name, fmt=self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def storage_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    ``ledgerlens.output.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir`` (a shared, fault-tolerant location) is used.
    Nothing is ever written to a machine-local temporary folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) rely on the setting alone
            checkpoint = None
    if not checkpoint:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or ledgerlens.output.dir) "
            "on the session before running jobs that write tables."
        )
    return f"{checkpoint.rstrip('/')}/ledgerlens"


def source_key(source: str) -> str:
    """Short stable key of a source warehouse path, so each source keeps its own outputs."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a job stores table ``name`` built from the warehouse at ``source``.

    Outputs of different source warehouses never share a folder, so runs
    against two warehouses cannot overwrite each other's tables.
    """
    return f"{storage_root(spark)}/{name}/{source_key(source)}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared storage root."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex}"
