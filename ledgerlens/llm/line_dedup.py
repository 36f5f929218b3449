"""Removing lines that many documents share.

A line's key is the line without white space at its ends and with A to Z in
lower case. A filter (see ``seen_twice``) tells which keys may occur in
more than one document. Only those are shuffled, as 128-bit digests, to count
their documents exactly. What is found goes back to the documents that hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from ledgerlens.llm.common import row_hash, stored
from ledgerlens.llm.seen_twice import seen_twice_filter, suspected

DIGEST = 16


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line; a null or empty text is one empty line."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def _digests(text: str | None, min_chars: int) -> list[bytes]:
    """Digests of the different keys of a text that have ``min_chars`` characters or more."""
    keys = {k for k in line_keys(text) if k and (min_chars <= 1 or len(k.decode()) >= min_chars)}
    return [xxhash.xxh3_128_digest(k) for k in keys]


def _as_hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with shared lines gone from ``text_col``, and with ``n_lines`` (before) and ``n_dropped``.

    A line goes when ``min_docs`` documents or more hold its key, and the key has ``min_chars``
    characters or more. With ``keep_first`` the document with the smallest id
    keeps the first such line (rows with a null id come last; of rows with an equal id, the
    one with the smallest text hash). Other lines stay as they are, joined by ``\\n``.

    A null or empty text is one empty line, and null becomes empty. Empty lines
    never go. Every row counts as a document; rows equal in id and text are
    treated alike. Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", text_col.lower())]
    source = docs.select(F.col(f"`{id_col}`").alias("id"), row_hash(id_col, text_col).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def hashes_of(batch):
        return _as_hashes([d for t in batch["text"].to_pylist() for d in _digests(t, min_chars)])

    twice = seen_twice_filter(source.select("text"), hashes_of)

    def suspects(batches):
        for batch in batches:
            found = [_digests(t, min_chars) for t in batch["text"].to_pylist()]
            flat = [d for digests in found for d in digests]
            hit = np.flatnonzero(suspected(twice.value, _as_hashes(flat)))
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])[hit]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), batch["row"].take(pa.array(owner)), pa.array([flat[i] for i in hit.tolist()], pa.binary())],
                names=["id", "row", "line"],
            )

    schema = source.select("id", "row").schema.add("line", BinaryType())
    lines = stored(source.mapInArrow(suspects, schema), "line-suspects")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
    shared = stored(
        lines.groupBy("line").agg(F.count("*").alias("docs"), first).where(F.col("docs") >= min_docs).select("line", "first"), "shared-lines"
    )
    stays = F.lit(keep_first) & F.col("id").eqNullSafe(F.col("first.id")) & (F.col("row") == F.col("first.row"))
    drops = (
        lines.join(shared, "line")
        .groupBy("id", "row")
        .agg(
            F.collect_set(F.when(~stays, F.col("line"))).alias("drop"),
            F.collect_set(F.when(stays, F.col("line"))).alias("thin"),
        )
    )

    def rewrite(batches):
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, drop, thin in zip(*(batch[c].to_pylist() for c in ("__text", "__drop", "__thin"))):
                rest = lines_of = (text or "").split("\n")
                if drop or thin:
                    drop, thin, rest = set(drop), set(thin), []
                    for line, key in zip(lines_of, line_keys(text)):
                        digest = xxhash.xxh3_128_digest(key) if key else None
                        if digest not in drop:
                            rest.append(line)
                        if digest in thin:
                            drop.add(digest)
                texts.append("\n".join(rest))
                totals.append(len(lines_of))
                gone.append(len(lines_of) - len(rest))
            own = [batch[c] for c in batch.schema.names[:-3]]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                names=[*batch.schema.names[:-3], text_col, "n_lines", "n_dropped"],
            )

    joined = (
        docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"), row_hash(id_col, text_col).alias("__row"))
        .alias("d")
        .join(drops.alias("x"), (F.col("d.__row") == F.col("x.row")) & F.col(f"d.`{id_col}`").eqNullSafe(F.col("x.id")), "left")
        .select(*[F.col(f"d.`{c}`") for c in kept], "d.__text", F.col("x.drop").alias("__drop"), F.col("x.thin").alias("__thin"))
    )
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`")).schema
    return joined.mapInArrow(rewrite, schema.add("n_lines", LongType()).add("n_dropped", LongType()))
