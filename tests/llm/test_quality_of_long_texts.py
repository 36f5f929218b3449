"""Long texts are judged by the same measure as short ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import STRETCH, judge_quality, text_statistics


def test_good_texts_stay_good_when_joined_into_one(spark):
    """Invented texts of a few thousand words, so that words recur between texts but not within one."""
    dice = random.Random(2)
    vocabulary = ["".join(dice.choices(["ba", "ko", "mi", "tal", "rem", "no"], k=dice.randint(1, 4))) for _ in range(3000)]
    good = [" ".join(dice.choices(vocabulary, k=300)) for _ in range(200)]
    bad = ["\n".join([f"{dice.choice(vocabulary)} # | {dice.choice(vocabulary)} $$"] * 60) for _ in range(40)]
    joined = ["\n".join(good[i : i + 20]) for i in range(0, 200, 20)]
    rows = [(i, kind, text) for i, (kind, text) in enumerate([("good", t) for t in good] + [("bad", t) for t in bad] + [("joined", t) for t in joined])]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    judged = judge_quality(text_statistics(docs, keep=("doc_id", "kind")))
    kept = {r["kind"]: r["kept"] for r in judged.groupBy("kind").agg(F.avg((F.col("quality") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept == {"good": 1.0, "bad": 0.0, "joined": 1.0}


def test_different_words_are_counted_anew_in_each_stretch(spark):
    docs = spark.createDataFrame([(1, "a b " * (STRETCH // 2)), (2, "a b " * STRETCH), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_distinct"] for r in text_statistics(docs).collect()} == {1: 2, 2: 4, 3: 0}
