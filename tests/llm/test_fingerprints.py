"""Fingerprints: what they keep, and how well they estimate the share of one text in another."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import containment, fingerprint, likeness, merged


def _text(dice, words):
    return " ".join("".join(dice.choices("abcdefghij", k=5)) for _ in range(words))


def test_a_passage_is_recognised_in_a_text_many_times_its_length(spark):
    dice = random.Random(1)
    passage, book = _text(dice, 400), _text(dice, 20_000)
    half = " ".join(passage.split()[:200])
    rows = [("whole", passage, f"{book} {passage} {book}"), ("half", passage, f"{book} {half}"), ("none", passage, book)]
    found = spark.createDataFrame(rows, "name string, part string, whole string").select(
        "name", containment(fingerprint(F.col("part")), fingerprint(F.col("whole"))).alias("share")
    )
    share = {r["name"]: r["share"] for r in found.collect()}
    assert share["whole"] == 1 and share["none"] == 0 and abs(share["half"] - 0.5) < 0.12


def test_the_union_of_two_fingerprints_is_that_of_all_shingles(spark, docs):
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    other = texts.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("other"))
    # A word that fills a shingle with itself keeps the shingles across the seam from being new ones.
    pairs = texts.join(other, "doc_id").select(
        merged(fingerprint(F.col("text"), shingle=1), fingerprint(F.col("other"), shingle=1)).alias("union"),
        fingerprint(F.concat_ws(" ", "text", "other"), shingle=1).alias("joined"),
    )
    assert pairs.count() > 50 and pairs.where("union != joined").count() == 0


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, " one\t"), (6, "one two"), (7, "a " * 5000), (8, "a a a a a")]
    found = {r["id"]: r["f"] for r in spark.createDataFrame(rows, "id int, text string").select("id", fingerprint(F.col("text")).alias("f")).collect()}
    assert found[1] == found[2] == found[3] == []
    assert found[4] == found[5] != found[6] and len(found[4]) == 1
    assert found[7] == found[8] and len(found[7]) == 1
    hashes = spark.createDataFrame([([], []), ([], [1]), ([1, 2], [2, 3, 4])], "a array<long>, b array<long>")
    assert [r[0] for r in hashes.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5]


def test_the_work_stays_in_spark_functions(docs):
    plan = docs.select(fingerprint(F.col("text")))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
