"""Incremental ledger load (redelivery, late lines, restart) and the stored outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators import datasets as D
from ledgerlens.plans import ledger
from ledgerlens.sources import Warehouse, read_export, export_report, publish_table, refresh_datasets
from ledgerlens.sources.sinks import read_current
from ledgerlens.sources.schemas import GL_ENTRIES
from ledgerlens.streaming.ledger_load import (
    _bucket_folders, current_ledger, ledger_incremental_load, ledger_stream, read_ledger_table, start_ledger_load, upsert_lines,
)


def _land(df, folder, name):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"{name}.parquet"))


def test_ledger_load_merges_redeliveries_and_survives_restart(spark, scratch_dir):
    gl = Warehouse(spark, data_dir("sf0.001")).gl_entries
    landing = os.path.join(scratch_dir, "landing")
    target = os.path.join(scratch_dir, "ledger")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    os.makedirs(landing)
    early = gl.where(F.col("loaded_at") < F.lit(dt.datetime(2022, 1, 1)))
    later = gl.where(F.col("loaded_at") >= F.lit(dt.datetime(2022, 1, 1)))
    _land(early, landing, "batch1")
    # The second delivery repeats some already-loaded lines (re-delivery).
    _land(later.unionByName(early.limit(25)), landing, "batch2")

    q = start_ledger_load(ledger_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    q.awaitTermination()
    first = read_ledger_table(spark, target)
    assert first.count() == first.select("journal_id").distinct().count()

    # A late delivery after a restart: old postings loaded long after their date.
    _land(gl.limit(10).withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1))), landing, "batch3")
    q = start_ledger_load(ledger_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    q.awaitTermination()
    final = read_ledger_table(spark, target)
    expected = gl.dropDuplicates(["journal_id"]).count()
    assert final.count() == expected
    assert final.select("journal_id").distinct().count() == expected

    # Restarting with nothing new changes nothing.
    q = start_ledger_load(ledger_stream(spark, landing), target, checkpoint)
    q.awaitTermination()
    assert read_ledger_table(spark, target).count() == expected
    assert read_ledger_table(spark, target).schema == GL_ENTRIES


def test_a_replaced_ledger_file_is_loaded_again(spark, scratch_dir):
    gl = Warehouse(spark, data_dir("sf0.001")).gl_entries.dropDuplicates(["journal_id"]).orderBy("journal_id")
    _land(gl.limit(100), scratch_dir, "gl_entries")
    assert ledger_incremental_load(spark, scratch_dir).count() == 100
    _land(gl.limit(150), os.path.join(scratch_dir, "newer"), "gl_entries")
    os.replace(os.path.join(scratch_dir, "newer", "gl_entries.parquet"), os.path.join(scratch_dir, "gl_entries.parquet"))
    assert ledger_incremental_load(spark, scratch_dir).count() == 150
    assert ledger_incremental_load(spark, scratch_dir).count() == 150


def test_a_back_filled_file_with_an_old_time_is_loaded(spark, scratch_dir):
    gl = Warehouse(spark, data_dir("sf0.001")).gl_entries.dropDuplicates(["journal_id"]).orderBy("journal_id").limit(60)
    landing, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "ledger", "checkpoint"))
    os.makedirs(landing)
    for name, lines in (("new", gl.limit(40)), ("late", gl)):
        _land(lines, landing, name)
        if name == "late":
            os.utime(os.path.join(landing, "late.parquet"), (10**9, 10**9))
        start_ledger_load(ledger_stream(spark, landing), target, checkpoint).awaitTermination()
    assert read_ledger_table(spark, target).count() == 60


def test_snapshot_rerun_replaces_and_keeps_other_dates(spark, scratch_dir):
    wh = Warehouse(spark, data_dir("sf0.001"))
    risk = D.risk_from(wh)
    path = os.path.join(scratch_dir, "risk_snapshots")
    first = refresh_datasets({"risk": risk}, path, dt.date(2025, 1, 1))["risk"].count()
    refresh_datasets({"risk": risk}, path, dt.date(2025, 1, 2))["risk"]
    again = refresh_datasets({"risk": risk}, path, dt.date(2025, 1, 1))["risk"].count()
    assert first == again == risk.count()
    assert read_current(spark, path, dt.date(2025, 1, 2), "risk").count() == risk.count()


def test_a_failed_rerun_leaves_the_earlier_snapshot(spark, scratch_dir):
    good = spark.range(10).withColumn("fiscal_year", F.lit(2024))
    refresh_datasets({"first": good, "second": good}, scratch_dir, dt.date(2025, 1, 1))
    with pytest.raises(Exception, match="broken on purpose"):
        broken = good.withColumn("id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("broken on purpose")).cast("long")))
        refresh_datasets({"first": good.limit(3), "second": broken}, scratch_dir, dt.date(2025, 1, 1))
    # The first dataset was complete, but it doesn't become current without the second.
    assert [read_current(spark, scratch_dir, dt.date(2025, 1, 1), name).count() for name in ("first", "second")] == [10, 10]


def test_a_corrected_line_replaces_the_stored_one(spark):
    gl = Warehouse(spark, data_dir("sf0.001")).gl_entries.limit(20)
    corrected = gl.limit(5).withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1))).withColumn("description", F.lit("corrected"))
    current = current_ledger(gl.unionByName(corrected))
    assert current.where("description = 'corrected'").count() == corrected.select("journal_id").distinct().count()
    assert current.count() == gl.select("journal_id").distinct().count()


def test_csv_export_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("migrated", 3, 60.0), ("migrated ", 2, 40.0), ('a "b"\nc', 1, 0.1)],
                               "status string, report_count bigint, pct double")
    path = export_report(df, os.path.join(scratch_dir, "status"))
    back = read_export(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_rerun_drops_years_the_new_data_lacks(spark, scratch_dir):
    risk = D.risk_from(Warehouse(spark, data_dir("sf0.001")))
    path = os.path.join(scratch_dir, "risk_snapshots")
    day = dt.date(2025, 1, 1)
    refresh_datasets({"risk": risk}, path, day)["risk"]
    latest = risk.agg(F.max("fiscal_year")).collect()[0][0]
    again = refresh_datasets({"risk": risk.where(F.col("fiscal_year") == latest)}, path, day)["risk"]
    assert {r[0] for r in again.select("fiscal_year").distinct().collect()} == {latest}


def test_jobs_read_a_catalog_as_they_read_a_folder(spark):
    base = data_dir("sf0.001")
    for name in ("gl_entries", "accounts", "cost_centers", "divisions"):
        # Columns in another order, and one too many, as a catalog table may have them.
        table = spark.read.parquet(f"{base}/{name}.parquet")
        table.select(F.lit(1).alias("extra"), *reversed(table.columns)).createOrReplaceTempView(f"books_{name}")
    from_folder, from_catalog = (ledger.trial_balance(spark, source) for source in (base, "catalog:books_"))
    assert from_folder.count() > 100 and from_folder.exceptAll(from_catalog).count() == from_catalog.exceptAll(from_folder).count() == 0


def test_a_published_name_moves_to_the_newest_complete_table(spark, scratch_dir):
    rows = spark.range(5).select(F.col("id").cast("int").alias("id"), F.lit("2024").alias("year"))
    assert publish_table(rows, scratch_dir, "newest_rows", ["year"]) == "newest_rows"
    published = spark.table("newest_rows")
    assert published.dtypes == rows.dtypes and published.count() == 5
    publish_table(rows.limit(2), scratch_dir, "newest_rows", ["year"])
    assert spark.table("newest_rows").count() == 2


def test_a_load_rewrites_only_the_buckets_of_its_lines(spark, scratch_dir):
    gl = Warehouse(spark, data_dir("sf0.001")).gl_entries.limit(200)
    upsert_lines(gl, scratch_dir, 0, buckets=16)
    before = {r["bucket"]: r["folder"] for r in _bucket_folders(spark, scratch_dir).collect()}
    one = gl.orderBy("journal_id").limit(1)
    corrected = one.withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1))).withColumn("description", F.lit("corrected"))
    for batch in (1, 1, 2):  # an interrupted batch runs again under its number
        upsert_lines(corrected, scratch_dir, batch)
    upsert_lines(one, scratch_dir, 3)  # the older delivery arrives once more
    after = {r["bucket"]: r["folder"] for r in _bucket_folders(spark, scratch_dir).collect()}
    assert len(before) > 10 and len([b for b in before if before[b] != after[b]]) == 1
    stored = read_ledger_table(spark, scratch_dir)
    assert stored.count() == stored.select("journal_id").distinct().count() == gl.select("journal_id").distinct().count()
    assert stored.where("description = 'corrected'").count() == 1
