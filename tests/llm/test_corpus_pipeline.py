"""The pipeline and each of its stages, on small invented documents with odd rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import simhash

EXTRA = ("size", "copies", "target", "n_lines", "n_dropped", "score", "rest")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder: good prose, shouting junk with labels, copies, a shared line, and odd texts. All of it is made up."""
    dice = random.Random(11)
    words = ["river", "stone", "market", "letter", "garden", "winter", "paper", "travel", "music", "window", "bridge", "north"]

    def prose(n):
        return " ".join(dice.choice(words) + str(dice.randint(0, 99)) for _ in range(n)) + "."

    texts = {i: "\n".join([prose(40), "Read more on our site", prose(40)]) for i in range(120)}
    texts |= {i: "$$$ BUY NOW!!! " * dice.randint(10, 60) for i in range(120, 180)}
    texts |= {i: texts[5] for i in range(180, 190)}
    texts |= {200: None, 201: "", 202: " \n\t", 203: prose(20_000)}
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), *["own"] * len(EXTRA)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA))
    labels = spark.createDataFrame([(i, int(i < 120), None) for i in range(180)], "doc_id long, quality int, toxic int")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), texts


def test_every_stage_keeps_columns_and_takes_empty_tables(spark, corpus):
    folder, docs, _ = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert result.where(" or ".join(f"`{c}` is distinct from 'own'" for c in EXTRA)).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_rejected_documents_go_and_clean_ones_stay(spark, corpus):
    folder, docs, _ = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.drop_low_quality(spark, docs, folder).select("doc_id").collect()}
    assert kept >= {*range(120), *range(180, 190), 203} and not kept & {*range(120, 180)}


def test_a_shared_line_stays_in_the_first_document(spark, corpus):
    folder, docs, texts = corpus
    rows = {r["doc_id"]: r for r in corpus_pipeline.drop_shared_lines(spark, docs, folder).collect()}
    assert rows.keys() == texts.keys()
    assert [i for i, r in rows.items() if "Read more on our site" in r["text"]] == [0]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_one_of_each_group_stays(spark, corpus):
    folder, docs, texts = corpus
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and 5 in kept and not set(kept) & {*range(180, 190)}
    assert {simhash.fingerprint(texts[i]) for i in range(120)} <= {simhash.fingerprint(texts[i]) for i in kept}


def test_the_whole_run_encodes_what_the_mix_took(spark, corpus):
    folder, docs, _ = corpus
    rows = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens", F.size("token_ids").alias("n")).collect()
    copies = Counter(r["doc_id"] for r in rows)
    assert rows and all(r["n_tokens"] == r["n"] for r in rows) and max(copies.values()) <= 2
    # Of the copies of one text only the first keeps its lines; the others may leave one empty document.
    assert not {r["doc_id"] for r in rows if r["n_tokens"]} & {*range(120, 190)}
