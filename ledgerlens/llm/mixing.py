"""Mixing sources to target weights by repeating whole documents.

Words are summed for each source; the weights turn into a target of words for
each source, no higher than ``max_repeat`` times what the source has. A source
whose target is ``r`` times its words repeats each document ``floor(r)`` times
and gives one more copy to documents whose hash-seeded draw falls below the
fraction of ``r``.

The draw is a number in [0, 1) made from a seed, the id and the text, so a rerun
takes the same copies. The bound it is held against is the fraction, moved to
the place where the words drawn so far meet the words still wanted. The larger
a source, the smaller that move; it keeps a few very long documents from
pushing a small source off its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, stored

#: The draws fall into this many equal cells; the bound lies between two cells.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Words of a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) for each source.

    Sources in code point order, null last, take ``weights`` in turn. Together
    they want ``total_share`` of all words. A target stops at ``max_repeat``
    times the source's size, and what lies above is shared among the others by
    weight until no target is above. That end state gives every source below
    its stop the same words per weight, ``level``, which is the largest value of
    (wanted - stops of the sources filled earlier) / (weights of the rest) when
    sources fill in the order of stop per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place").cast("int"))
    filling = Window.orderBy(F.col("stop") / F.col("weight"), F.col("place"))
    everyone = Window.partitionBy()
    return (
        sizes.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .withColumn("weight", turn)
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("stop", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("wanted", F.sum("source_size").over(everyone) * F.lit(float(total_share)))
        .withColumn("filled", F.sum("stop").over(filling) - F.col("stop"))
        .withColumn("rest", F.sum("weight").over(everyone) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("level", F.max((F.col("wanted") - F.col("filled")) / F.col("rest")).over(everyone))
        .select("source", "source_size", F.least("stop", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each document.

    Null texts and texts without words have size 0. A null source is a source of
    its own. A source without any word has target 0 and gives no copies. Rows
    equal in id and text draw alike. Columns of the input that bear a name of
    the output are replaced. An empty table gives an empty result.

    The statistics are one row for each source and cell of the draw; they are
    stored, so Spark knows their size when it plans the join back.
    """
    outputs = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in outputs]
    sized = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        word_count(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(CELLS)).alias("__cell"),
    )
    cells = stored(
        sized.groupBy(F.col(source_col).alias("source"), F.col("__cell").alias("cell")).agg(F.sum("size").alias("words")),
        "mix-cells",
    )
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_repeat
    )
    rates = targets.select(
        "*", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")
    ).select(
        "*",
        F.floor("rate").alias("whole"),
        ((F.col("rate") - F.floor("rate")) * F.col("source_size")).alias("wanted"),
    )
    # The bound of each source: the number of cells whose words come nearest to the words wanted.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    bounds = (
        cells.select("source", (F.col("cell") + 1).alias("bound"), so_far.alias("drawn"))
        .alias("c")
        .join(rates.alias("r"), F.expr("c.source <=> r.source"))
        .groupBy("r.source", "source_size", "target", "whole", "wanted")
        .agg(F.min(F.struct(F.abs(F.col("drawn") - F.col("wanted")).alias("off"), "bound")).alias("near"))
        .select(
            F.col("source").alias("__source"),
            "source_size",
            "target",
            "whole",
            F.when(F.col("wanted") <= F.col("near.off"), 0).otherwise(F.col("near.bound")).alias("bound"),
        )
    )
    plan = stored(bounds, "mix-plan")
    copies = F.col("whole") + F.when(F.col("__cell") < F.col("bound"), 1).otherwise(0)
    return sized.join(plan, F.col(source_col).eqNullSafe(F.col("__source"))).select(
        *[F.col(f"`{c}`") for c in kept], "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes; documents with no copy go."""
    rest = [c for c in mixed.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.where("copies > 0").select(
        *[F.col(f"`{c}`") for c in rest], F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("__copy")
    ).drop("__copy")
