"""From raw documents to training tokens, in five stages.

Documents of low quality go, lines that many documents share are thinned to one, one
document of each group of near duplicates stays, sources are mixed to their target weights,
and what remains is encoded. Each stage reads what the one before it has
written, so a run that breaks off has lost one stage at most.

Null texts count as empty texts. Further columns of the documents stay as they are, whatever
their names; only ``token_ids`` and ``n_tokens`` are replaced by the last stage. An empty table gives an empty result.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")  # a folder with documents.parquet and labels.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, line_dedup, mixing, quality_classifier, simhash
from ledgerlens.llm.common import read_table, stored
from ledgerlens.llm.jobs import GOOD_SCORE, TOKENIZER_FILE, held_out


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` by an operator, and all others as one, ``rest``, where their names can't clash with its results."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("rest"))


def _like(docs: DataFrame, result: DataFrame, *used: str) -> DataFrame:
    """``result``, made from ``docs`` packed, with the columns of ``docs``; ``n_chars``, where there is one, follows the text."""
    def column(name: str):
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType)
        return F.col(name if name in used else f"rest.`{name}`")

    return result.select(*[column(c).alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the folder's labels."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = quality_classifier.train_quality_model(docs, labels)
    scored = quality_classifier.score_documents(docs, model, score_col="__score")
    return scored.where(F.col("__score") >= GOOD_SCORE).drop("__score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that 10 or more of them hold stays in the first one only."""
    used = "doc_id", "text"
    return _like(docs, line_dedup.drop_shared_lines(_packed(docs, *used), min_docs=10, keep_first=True), *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by 4 differing bits or fewer."""
    return simhash.keep_one_of_each_group(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, sources weighing 3, 1 and 2 in turn."""
    used = "doc_id", "text", "source"
    mixed = mixing.mix_sources(_packed(docs, *used), weights=(3.0, 1.0, 2.0), total_share=1.5, max_repeat=2.0)
    return _like(docs, mixing.repeat_documents(mixed), *used)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's ``token_ids`` in place of its text, and their number ``n_tokens``."""
    coder = bpe.load_coder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return bpe.encode_documents(docs, coder).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
