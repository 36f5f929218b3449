"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many points of a ring of ``CELLS`` places. A document goes
to the first point clockwise of its hash. A shard takes no more than its bound;
what overflows continues clockwise to the next point whose shard has room. The
bounds add up to the number of documents, so shard counts differ by one at
most, and a new shard moves little besides the documents it takes.

Only counts for each place of the ring and each part of the stored rows reach the
driver: 65,536 numbers and a few for each part at most, however many documents
there are. They are turned into ranges (place, rank from, rank to) -> (shard, slot),
and each document finds its range by its rank in ring order.

The rows are sorted in parts of similar size, and a rank is the place in the part
plus the rows of the parts before. Many rows of one id are so shared among tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

CELL_BITS = 16
CELLS = 1 << CELL_BITS

RANGE_SCHEMA = "place int, first long, beyond long, shard int, slot_from long"


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node in ring order; a shard's points do not depend on the other shards."""
    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.md5(f"{shard}/{node}".encode()).digest()[:4], "big") >> (32 - CELL_BITS)

    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_on_ring(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges (place, first, beyond, shard, slot_from) that put every document in a shard.

    ``counts`` has the number of documents at each place. Each round offers all
    waiting ranges to the point they have reached, in ring order; documents
    therefore stay at their own point before others overflow onto it.
    """
    points = ring_points(shards, virtual_nodes)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed, waiting, node = [], [], 0
    for place in sorted(counts):
        while node < len(points) and points[node][0] < place:
            node += 1
        waiting.append((place, 0, counts[place], node % len(points)))
    while waiting:
        overflow = []
        for place, first, beyond, at in waiting:
            shard = points[at][1]
            taken = min(room[shard] - used[shard], beyond - first)
            if taken:
                placed.append((place, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < beyond:
                overflow.append((place, first + taken, beyond, at))
        waiting = []
        for place, first, beyond, at in overflow:
            while used[points[at][1]] == room[points[at][1]]:
                at = (at + 1) % len(points)
            waiting.append((place, first, beyond, at))
    return placed


def _rows_before(counts: dict[int, int]) -> dict[int, int]:
    """For each key, the rows of all smaller keys."""
    keys = sorted(counts)
    return dict(zip(keys, accumulate((counts[k] for k in keys), initial=0)))


def assign_shards(
    docs: DataFrame, shards: int = 8, virtual_nodes: int = 128, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the document's gapless place in its shard (from 0).

    Nulls are a key like any other. Rows with an equal key lie next to each
    other on the ring and may part where a shard is full; they are told apart by
    a hash of the whole row, and rows equal in all columns are interchangeable.
    Input columns named ``shard`` or ``slot`` are replaced. An empty table gives
    an empty result. Pass only the columns needed: all of them are shuffled and stored once.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    hashed = F.xxhash64(F.col(id_col))
    order = ["__place", "__hash", "__row", "__tie"]
    ranked = stored(
        docs.select(
            *[F.col(f"`{c}`") for c in kept],
            hashed.alias("__hash"),
            F.shiftrightunsigned(hashed, 64 - CELL_BITS).cast("int").alias("__place"),
            F.xxhash64(*[F.col(f"`{c}`") for c in kept]).alias("__row"),
            F.monotonically_increasing_id().alias("__tie"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *[F.col(f"`{c}`") for c in kept],
            "__place",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__at"),  # the row's number in its part
        ),
        "ring-order",
    )
    counts, parts = Counter(), Counter()
    for r in ranked.groupBy("__place", "__part").count().collect():
        counts[r["__place"]] += r["count"]
        parts[r["__part"]] += r["count"]
    start, before = _rows_before(counts), _rows_before(parts)
    ranges = docs.sparkSession.createDataFrame(
        [(p, start[p] + a, start[p] + b, s, slot) for p, a, b, s, slot in place_on_ring(counts, shards, virtual_nodes)],
        RANGE_SCHEMA,
    )
    offsets = docs.sparkSession.createDataFrame(list(before.items()), "__part int, __before long")
    return (
        ranked.join(F.broadcast(offsets), "__part")
        .withColumn("__rank", F.col("__before") + F.col("__at"))
        .alias("d")
        .join(
            F.broadcast(ranges).alias("r"),  # CELLS rows and a few for each shard at most
            (F.col("d.__place") == F.col("r.place"))
            & (F.col("d.__rank") >= F.col("r.first"))
            & (F.col("d.__rank") < F.col("r.beyond")),
        )
        .select(
            *[F.col(f"d.`{c}`") for c in kept],
            F.col("r.shard").alias("shard"),
            (F.col("r.slot_from") + F.col("d.__rank") - F.col("r.first")).alias("slot"),
        )
    )
