"""Incremental ledger load with Structured Streaming.

Ledger lines land as parquet files in a landing folder, in load order. The
stream picks up new files as they arrive (oldest first, a bounded number per
micro-batch) and upserts them into the ledger table, which holds one row for each journal id.

- The table lies in buckets by journal id. A batch reads and rewrites only the buckets that its lines fall into;
  the others keep their files. The new buckets count once a small record of them is written, all together.
- Re-delivered lines: the newest delivery of a journal id stays (by ``loaded_at``). A corrected line so replaces
  the line it corrects, and a copy adds nothing.
- Late lines: there is no watermark, so a line is accepted however long after
  its posting date it arrives.
- Restarts: the checkpoint records which files each batch read. A batch that was interrupted runs again, and upserting
  lines a second time changes nothing.
- No state: the stream's memory does not grow with the ledger.
- Replaced files: ``run_ledger_load`` knows a file by its path, size and modification time. The lines of each new
  version are first copied into files of their own, since a stream reads no path twice. The stream itself
  (``ledger_stream``) knows files by path alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.schemas import GL_ENTRIES
from ledgerlens.sources.sinks import store_step
from ledgerlens.sources.warehouse import output_path

#: A file as it is now: one that is replaced has another size or modification time.
FILE_VERSION = (
    "concat_ws('|', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"
)

#: Buckets of a new ledger table. A load rewrites at least one of them, so a large table should have more.
BUCKETS = 64
#: What the buckets of a table are: the folder that each has had since a batch.
BUCKET_SCHEMA = "batch long, bucket int, buckets int, folder string"

#: A stream passes over files that are older than its newest file by more than this (100 years: none).
MAX_FILE_AGE = "36500d"


def land_deliveries(spark: SparkSession, landing_dir: str, landed_dir: str, file_pattern: str = "*.parquet") -> str:
    """Copy the lines of new and replaced files into new files under ``landed_dir``; returns their folder.

    Files are noted as landed after their lines are stored. A load that fails in
    between copies them again, and ``current_ledger`` counts the copies once.
    """
    lines_dir, files_dir = f"{landed_dir}/lines", f"{landed_dir}/files"
    spark.createDataFrame([], GL_ENTRIES).write.mode("ignore").parquet(lines_dir)
    spark.createDataFrame([], "version string").write.mode("ignore").parquet(files_dir)
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_pattern).load(landing_dir)
    landed = spark.read.schema("version string").parquet(files_dir)
    new = store_step(files.select(F.expr(FILE_VERSION).alias("version")).subtract(landed), "new-files")
    if not new.isEmpty():
        lines = spark.read.schema(GL_ENTRIES).option("pathGlobFilter", file_pattern).parquet(landing_dir)
        lines.withColumn("version", F.expr(FILE_VERSION)).join(new, "version", "left_semi").select(*lines.columns).write.mode("append").parquet(lines_dir)
        new.coalesce(1).write.mode("append").parquet(files_dir)
    return lines_dir


def ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ledger lines of ``landing_dir`` as a stream, read with the declared ledger schema."""
    reader = spark.readStream.schema(GL_ENTRIES).option("pathGlobFilter", file_pattern).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def current_ledger(lines: DataFrame) -> DataFrame:
    """The newest delivery of each journal id; of deliveries loaded at the same time, the largest by its values."""
    rest = [c for c in lines.columns if c not in ("journal_id", "loaded_at")]
    newest = F.max(F.struct("loaded_at", *rest)).alias("line")
    return lines.groupBy("journal_id").agg(newest).select("journal_id", "line.*").select(*lines.columns)


def _bucket_folders(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current folder of each bucket; as many rows as the table has buckets."""
    records = spark.read.schema(BUCKET_SCHEMA).parquet(f"{target_dir}/records")
    return records.groupBy("bucket").agg(F.max(F.struct("batch", "folder", "buckets")).alias("now")).select("bucket", "now.*")


def upsert_lines(lines: DataFrame, target_dir: str, batch: int, buckets: int = BUCKETS) -> None:
    """Merge ``lines`` into the ledger table at ``target_dir``; ``batch`` numbers rise from call to call.

    ``buckets`` counts for a new table only.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], BUCKET_SCHEMA).write.mode("ignore").parquet(f"{target_dir}/records")
    folders = {r["bucket"]: r for r in _bucket_folders(spark, target_dir).collect()}
    buckets = next(iter(folders.values()))["buckets"] if folders else buckets
    bucket = F.pmod(F.hash("journal_id"), F.lit(buckets)).alias("bucket")
    touched = [r["bucket"] for r in lines.select(bucket).distinct().collect()]
    if not touched:
        return
    known = [f"{folders[b]['folder']}/bucket={b}" for b in touched if b in folders]
    merged = lines.unionByName(spark.read.schema(GL_ENTRIES).parquet(*known)) if known else lines
    folder = f"{target_dir}/data/{uuid.uuid4().hex}"
    # Rows of a bucket go to few tasks, so that it has few files, but a large one is split among several.
    current_ledger(merged).select("*", bucket).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
    record = spark.createDataFrame([(batch, b, buckets, folder) for b in touched], BUCKET_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{target_dir}/records")


def start_ledger_load(
    lines: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start upserting ``lines`` into the ledger table at ``target_dir``.

    ``available_now`` processes everything that has landed and stops (a
    scheduled incremental run); otherwise the query keeps running with the
    given ``processing_time`` trigger.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, number: upsert_lines(batch, target_dir, number, buckets)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ledger_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ledger table: one row for each journal id."""
    folders = [f"{r['folder']}/bucket={r['bucket']}" for r in _bucket_folders(spark, target_dir).collect()]
    return spark.read.schema(GL_ENTRIES).parquet(*folders) if folders else spark.createDataFrame([], GL_ENTRIES)


def load_locations(spark: SparkSession, source: str) -> tuple[str, str]:
    """Target table and checkpoint folders for one source, under the shared storage root.

    Each source gets its own pair, so two landing folders never share a
    checkpoint.
    """
    return output_path(spark, "ledger_table", source), output_path(spark, "checkpoints/ledger_table", source)


def run_ledger_load(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every new or replaced file into the current ledger table and return the table."""
    source = f"{landing_dir}|{file_pattern}"
    target, checkpoint = load_locations(spark, source)
    landed = land_deliveries(spark, landing_dir, output_path(spark, "ledger_landed", source), file_pattern)
    query = start_ledger_load(
        ledger_stream(spark, landed, max_files_per_trigger=max_files_per_trigger), target, checkpoint
    )
    query.awaitTermination()
    return read_ledger_table(spark, target)


def ledger_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the warehouse's ledger lines as a stream into one current ledger table keyed by
    journal id: the newest delivery of a line counts, late lines are accepted, restarts resume.
    """
    return run_ledger_load(spark, f"{base_dir.rstrip('/')}/gl_entries.parque[t]")
