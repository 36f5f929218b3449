"""Exact search for the vectors with the largest inner product, in M-trees.

An M-tree files vectors in pages by their distance to routing vectors. Each entry of a page
keeps its covering radius and its distance to the routing vector above it. A search
opens pages in the order of the least distance they allow. By the triangle inequality the stored distances
rule out entries before their own distance is computed, and end the search.

The inner product is no distance, so vectors get one more component that brings all to the same
length; the query gets 0 there. The nearest vector is then the one with the largest product.

Candidates are dealt into blocks with one tree each. Every query searches every
block, and the best of its blocks are ranked.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

#: Vectors in a leaf page, and entries of an inner page, at most; equal vectors may overfill a leaf.
LEAF, FANOUT = 256, 64
#: Vectors of one tree, and queries that search it together, about.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1_000


@dataclass
class Page:
    """Entries of a node. ``to_parent``: distance to the routing vector above; ``radius``, ``children``: None in a leaf."""

    entries: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray | None
    children: list[int] | None


class MTree:
    """Vectors of whole numbers, all of squared length ``length`` at most."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.ids, self.vectors, self.length = ids, vectors.astype(np.float64), float(length)
        self.lift = np.sqrt(np.maximum(0.0, length - (self.vectors**2).sum(axis=1)))
        self.pages: list[Page] = []
        rows = np.arange(len(ids))
        if len(rows):
            self._file(rows, np.zeros(len(rows)))

    def _between(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        products = self.vectors[rows] @ self.vectors[pivot] + self.lift[rows] * self.lift[pivot]
        return np.sqrt(np.maximum(0.0, 2 * (self.length - products)))

    def _file(self, rows: np.ndarray, to_parent: np.ndarray) -> int:
        """A page for ``rows`` and the pages below it; returns its number."""
        number = len(self.pages)
        self.pages.append(Page(rows, to_parent, None, None))
        if len(rows) <= LEAF:
            return number
        pivots = rows[np.linspace(0, len(rows) - 1, min(FANOUT, -(-len(rows) // (LEAF // 2)))).astype(np.int64)]
        distances = np.stack([self._between(rows, p) for p in pivots])
        nearest = distances.argmin(axis=0)
        used = np.unique(nearest)
        if len(used) == 1:  # equal vectors, or as good as that
            return number
        place = {int(r): k for k, r in enumerate(rows)}
        inner = Page(pivots[used], to_parent[[place[int(p)] for p in pivots[used]]], np.zeros(len(used)), [])
        for k, group in enumerate(used):
            members = nearest == group
            inner.radius[k] = distances[group, members].max()
            inner.children.append(self._file(rows[members], distances[group, members]))
        self.pages[number] = inner
        return number

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for ``own_id``: largest inner products, ties to the smaller id."""
        query = query.astype(np.float64)
        reach = float(query @ query) + self.length
        slack = 1e-7 * (1 + reach) ** 0.5  # distances are rounded; scores are exact
        best_scores, best_ids = np.zeros(0), np.zeros(0, np.int64)
        limit = np.inf  # distance of the k-th best so far
        queue = [(0.0, 0, None)] if self.pages else []
        while queue:
            least, number, from_parent = heapq.heappop(queue)
            if least > limit + slack:
                break
            page = self.pages[number]
            radius = 0.0 if page.radius is None else page.radius
            open_ = slice(None) if from_parent is None else np.flatnonzero(np.abs(from_parent - page.to_parent) - radius <= limit + slack)
            rows = page.entries[open_]
            if not len(rows):
                continue
            scores = self.vectors[rows] @ query
            if page.children is None:
                others = self.ids[rows] != own_id
                scores, ids = np.append(best_scores, scores[others]), np.append(best_ids, self.ids[rows][others])
                order = np.lexsort((ids, -scores))[:k]
                best_scores, best_ids = scores[order], ids[order]
                if len(order) == k:
                    limit = max(0.0, reach - 2 * best_scores[-1]) ** 0.5
            else:
                distances = np.sqrt(np.maximum(0.0, reach - 2 * scores))
                bounds = np.maximum(0.0, distances - page.radius[open_])
                children = np.arange(len(page.children))[open_]
                for bound, child, distance in zip(bounds.tolist(), children.tolist(), distances.tolist()):
                    if bound <= limit + slack:
                        heapq.heappush(queue, (bound, page.children[child], distance))
        return list(zip(best_scores.astype(np.int64).tolist(), best_ids.tolist()))


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component x as double; null for null vectors and those with a null, NaN or infinite component."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    unfit = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unfit, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` marks, the ``k`` other rows with the largest product.

    Components are made whole numbers first (see ``whole_components``), so scores are exact. Ties go to the smaller id.
    Rows without an id or a fit vector take no part; rows equal in id and
    vector count once. Missing components of shorter vectors count as 0.
    """
    whole = stored(
        vectors.select(
            F.col(f"`{id_col}`").cast("long").alias("id"),
            whole_components(F.col(f"`{vector_col}`"), scale).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("query"),
        ).where("id is not null and vector is not null").distinct(),
        "whole-vectors",
    )
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, width, length = whole.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    blocks = max(1, -(-count // BLOCK_VECTORS))

    def matrix(column) -> np.ndarray:
        rows = column.to_pylist()
        out = np.zeros((len(rows), width), np.int64)
        for at, row in enumerate(rows):
            out[at, : len(row)] = row
        return out

    def build(table: pa.Table) -> pa.Table:
        tree = MTree(table["id"].to_numpy(), matrix(table["vector"]), length)
        return pa.table({"block": table["block"][:1], "tree": [pickle.dumps(tree)]})

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"queries": [pickle.dumps((table["id"].to_numpy(), matrix(table["vector"])))]})

    def search(batches):
        for batch in batches:
            for packed_tree, packed_queries in zip(batch["tree"], batch["queries"]):
                tree = pickle.loads(packed_tree.as_buffer())
                ids, queries = pickle.loads(packed_queries.as_buffer())
                found = [(i, v, s) for i, q in zip(ids.tolist(), queries) for s, v in tree.search(q, i, k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])

    def dealt(n):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    queries = whole.where("query")
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    trees = stored(whole.select(dealt(blocks).alias("block"), "id", "vector").groupBy("block").applyInArrow(build, "block int, tree binary"), "trees")
    asked = (
        queries.select(dealt(groups).alias("group"), "id", "vector").groupBy("group").applyInArrow(gather, "queries binary")
        .select("queries", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    )
    found = asked.join(trees, "block").select("tree", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
