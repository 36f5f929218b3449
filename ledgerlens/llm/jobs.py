"""The text operators applied to the tables of a data folder, with the settings used in production.

Each job takes ``(spark, base_dir)``, works on the whole table and returns one
row for each document or query. Texts and token lists are given as digests, so
that results stay small and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    collocations,
    licenses,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    vector_search,
)
from ledgerlens.llm.common import read_table, stored

#: File of the byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def sha256(text: Column) -> Column:
    """Lowercase hex digest of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode its tokens again, and return their number and digests of both."""
    coder = bpe.load_coder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = bpe.encode_documents(read_table(spark, base_dir, "documents", "doc_id", "text"), coder)
    counted = encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        "token_ids",
    )
    return bpe.decode_documents(counted, coder).select(
        "doc_id", "n_tokens", "ids_sha256", sha256(F.col("text")).alias("decoded_sha256")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document states, and the licence sentences found in it."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents", "doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 8 shards whose counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, base_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs, weights=(3.0, 1.0, 2.0), total_share=1.5, max_repeat=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept.

    Documents of under 50 words, or with over half of their words in repeated
    phrases, always go. For the rest the weighed votes of the rules decide.
    """
    statistics = stored(
        quality_rules.text_statistics(read_table(spark, base_dir, "documents", "doc_id", "text")), "text-statistics"
    )
    judged = quality_rules.judge_quality(statistics)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document before and after all lines that 10 documents or more hold are gone."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, base_dir, "documents", "doc_id", "text"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document over 4-word shingles, and its group of fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents", "doc_id", "text"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document before and after all passages of 35 words or more that stand elsewhere too are gone."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents", "doc_id", "text"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


#: A document counts as good from this score on.
GOOD_SCORE = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the classifier on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that has learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    labels = read_table(spark, base_dir, "labels", "doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = quality_classifier.train_quality_model(docs, labels)
    return quality_classifier.score_documents(docs, model, keep_text=False).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every 50th embedding its 5 nearest others by inner product."""
    vectors = read_table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, is_query=F.col("vec_id") % 50 == 0, k=5)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words keep together most."""
    return collocations.find_collocations(read_table(spark, base_dir, "documents", "text", "lang"), max_words=3, min_count=10, top=2000)
