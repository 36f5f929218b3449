"""Near duplicates by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint bit is set if over half of the hashes of the text's word shingles have it set, so texts
with most shingles in common differ in few bits. To find fingerprints within
``d`` bits of each other, the 64 bits are dealt into parts. If two differ by at most
``d`` bits, then for any tolerances ``t`` of the parts with sum(t + 1) = d + 1 some part differs by
no more than its tolerance (-1: the part is not used).

Bits that go together in this corpus share a part, and a dynamic programme picks
the tolerances with the least expected work, both from statistics of all fingerprints.
Fingerprints that agree on a part within its tolerance meet in a bucket, where
their whole distance is checked. Crowded buckets are cut into blocks that meet pair by pair, so no
task has to hold one bucket. A bucket gives back a tree of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.common import stored
from ledgerlens.llm.components import connected_components

BITS = 64
#: Costs of moving one probe to its bucket and of comparing two fingerprints there, in microseconds.
PROBE_COST, PAIR_COST = 1.0, 0.005
#: Fingerprints of a bucket that meet in one task; larger buckets are cut into blocks of half as many.
CROWDED = 2048
#: Runs up to this length are compared side by side, longer ones by growing a tree.
SHORT_RUN = 32


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text over its ``shingle``-word shingles, repeats included, as an unsigned number.

    Words are cut at ASCII white space, A to Z lower-cased. A text with fewer words is one shingle; one without any has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[: 1 - shingle or None].tolist(), ends[shingle - 1 :].tolist())]
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 100_000):
        part = np.array(hashes[k : k + 100_000], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, text_col: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with ``column`` (long, the same 64 bits) in place of ``text_col``."""
    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), column.lower())]

    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.columns[-1].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], names=[*batch.schema.names[:-1], column])

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"))
    return source.mapInArrow(hashed, source.drop("__text").schema.add(column, LongType()))


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and by how many of them two fingerprints may differ to meet here."""

    bits: tuple[int, ...]
    tolerance: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def probes(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, keys): the part's bits, also with up to ``tolerance`` set bits cleared.

        Two values that differ in ``t`` bits meet at the bits they share: neither has more than ``t`` others set.
        """
        own = prints & np.uint64(self.mask)
        for cleared in range(self.tolerance + 1):
            for bits in combinations(self.bits, cleared):
                gone = np.uint64(sum(1 << b for b in bits))
                rows = np.flatnonzero((own & gone) == gone)
                yield rows, own[rows] & ~gone


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them bits i and j are both set."""
    def count(batches):
        total, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, together = total + len(bits), together + bits.T @ bits
        yield pa.RecordBatch.from_pydict({"total": pa.array([total], pa.int64()), "together": [together.tobytes()]})

    cores = prints.sparkSession.sparkContext.defaultParallelism
    rows = prints.coalesce(cores).mapInArrow(count, "total long, together binary").toLocalIterator()
    total, together = 0, np.zeros((BITS, BITS))
    for row in rows:
        total, together = total + row["total"], together + np.frombuffer(row["together"]).reshape(BITS, BITS)
    return total, together


def _group_bits(together: np.ndarray, total: int, parts: int) -> list[tuple[int, ...]]:
    """Bits dealt into ``parts`` groups of near equal size, each grown around the bits that go together most."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs((together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tied, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        rest = sorted(free)
        group = [max(rest, key=lambda b: tied[b, rest].sum())]
        free.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(sorted(free), key=lambda b: tied[b, group].sum()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _meeting_chance(share: np.ndarray, tolerance: int) -> float:
    """Chance that two unrelated fingerprints meet in a part whose bits are set with chance ``share``."""
    table = np.zeros((tolerance + 2, tolerance + 2))  # by bits set only in the one, and only in the other
    table[0, 0] = 1.0
    for p in share:
        apart = p * (1 - p)
        after = table * (1 - 2 * apart)
        after[1:] += table[:-1] * apart
        after[:, 1:] += table[:, :-1] * apart
        table = after
        table[-1, :] = table[:, -1] = 0
    return float(table.sum())


def choose_parts(total: int, together: np.ndarray, distance: int) -> list[Part]:
    """The parts and tolerances with the least expected work for ``total`` fingerprints."""
    share = np.diag(together) / max(total, 1)
    best: tuple[float, list[Part]] | None = None
    for parts in range(1, distance + 2):
        groups = _group_bits(together, total, parts)
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}  # by tolerances given out so far, each plus one
        for bits in groups:
            costs = [(0.0, -1)]
            for tolerance in range(min(distance, 3) + 1):
                set_bits = share[list(bits)].sum()
                probes = sum(np.prod([(set_bits - i) / (i + 1) for i in range(k)]) for k in range(tolerance + 1))
                pairs = total * total / 2 * _meeting_chance(share[list(bits)], tolerance)
                costs.append((PROBE_COST * total * max(1.0, probes) + PAIR_COST * pairs, tolerance))
            after: dict[int, tuple[float, list[Part]]] = {}
            for given, (cost, chosen) in plans.items():
                for more, tolerance in costs:
                    key = given + tolerance + 1
                    if key <= distance + 1 and (key not in after or cost + more < after[key][0]):
                        after[key] = cost + more, [*chosen, Part(bits, tolerance)]
            plans = after
        if distance + 1 in plans and (best is None or plans[distance + 1][0] < best[0]):
            best = plans[distance + 1]
    return [p for p in best[1] if p.tolerance >= 0]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _linked_pairs(prints: np.ndarray, run: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``distance`` that connect whatever a run (equal, neighbouring numbers in ``run``) connects."""
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    sizes = np.diff(np.append(starts, len(run)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    short = np.flatnonzero(size <= SHORT_RUN)
    for step in range(1, min(SHORT_RUN, int(sizes.max(initial=0)))):
        a = short[: max(0, len(short) - step)]
        b = short[step:]
        near = (run[a] == run[b]) & (_distance(prints[a], prints[b]) <= distance)
        left.append(a[near])
        right.append(b[near])
    for start, n in zip(starts[sizes > SHORT_RUN].tolist(), sizes[sizes > SHORT_RUN].tolist()):
        rest = np.arange(start, start + n)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                near = _distance(prints[rest], prints[at]) <= distance
                new, rest = rest[near], rest[~near]
                left.append(np.full(len(new), at))
                right.append(new)
                reached.extend(new.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node but the smallest of each component of the links (a, b) to that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the different fingerprints in ``prints`` (print) wherever they lie within ``distance`` bits."""
    total, together = _bit_statistics(prints)
    parts = choose_parts(total, together, distance)

    def probe(batches):
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for number, part in enumerate(parts):
                for rows, keys in part.probes(values):
                    if len(rows):
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array(np.full(len(rows), number, np.int32)),
                            "key": pa.array(keys.view(np.int64)),
                            "print": pa.array(values[rows].view(np.int64)),
                        })

    probes = prints.mapInArrow(probe, "part int, key long, print long")
    crowded = stored(
        probes.groupBy("part", "key").count().where(F.col("count") > CROWDED)
        .select("part", "key", F.ceil(F.col("count") / (CROWDED // 2)).cast("int").alias("blocks")),
        "crowded-buckets",
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
    )
    dealt = (
        probes.join(crowded, ["part", "key"], "left")
        .select("part", "key", "print", F.explode(meetings).alias("meeting"))
        .repartition("part", "key", "meeting")
        .sortWithinPartitions("part", "key", "meeting")
    )

    def link(batches):
        waiting = None
        for batch in batches:
            table = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("part", "key", "meeting", "print")])
            waiting = table if waiting is None else np.concatenate([waiting, table], axis=1)
            changes = np.flatnonzero((waiting[:3, 1:] != waiting[:3, :-1]).any(axis=0)) + 1
            if len(changes):
                yield from linked(waiting[:, : changes[-1]])
                waiting = waiting[:, changes[-1] :]
        if waiting is not None:
            yield from linked(waiting)

    def linked(table):
        run = np.append(0, np.cumsum((table[:3, 1:] != table[:3, :-1]).any(axis=0)))
        values = table[3]
        left, right = _linked_pairs(values.view(np.uint64), run, distance)
        if len(left):
            a, b = _stars(values[left], values[right])
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return dealt.mapInArrow(link, "a long, b long")


def _fingerprint_groups(source: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``source`` with ``fingerprint`` in place of ``text``, and (print, root): the group of each different fingerprint."""
    marked = stored(with_fingerprints(source, shingle), "fingerprints")
    different = stored(marked.select(F.col("fingerprint").alias("print")).distinct(), "different-fingerprints")
    roots = connected_components(near_links(different, distance))
    grouped = different.join(roots, F.col("print") == F.col("node"), "left")
    return marked, stored(grouped.select("print", F.coalesce("root", "print").alias("root")), "fingerprint-groups")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for each document.

    ``component_id`` is the smallest id that is reachable over fingerprints at most
    ``distance`` bits apart, the document's own included. Texts without words share fingerprint 0
    and are linked like any others. Null ids count as no id: a component that has no other gives null.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked, groups = _fingerprint_groups(source, shingle, distance)
    least = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    named = groups.join(least, F.col("print") == F.col("fingerprint")).select("print", "root", "least")
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(named.join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return marked.join(named, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows with a null id stay only where their group has no other. Of rows with an equal id one text
    stays, chosen by its hash, and of rows equal in both one row.
    """
    names = [F.xxhash64(F.col(f"`{a}`"), F.col(f"`{b}`")) for a, b in ((id_col, text_col), (text_col, id_col))]
    source = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), names[0].alias("row"), names[1].alias("row_too")
    )
    marked, groups = _fingerprint_groups(source, shingle, distance)
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row", "row_too")).alias("first")
    staying = stored(
        marked.join(groups, F.col("fingerprint") == F.col("print")).groupBy("root").agg(first)
        .select(F.col("first.row").alias("__row"), F.col("first.row_too").alias("__row_too")),
        "staying-documents",
    )
    named = docs.select("*", names[0].alias("__row"), names[1].alias("__row_too"))
    return (
        named.join(staying, ["__row", "__row_too"], "left_semi")
        .dropDuplicates(["__row", "__row_too"])
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
