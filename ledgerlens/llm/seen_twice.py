"""A filter that tells which hashes a corpus may hold more than once.

Tasks deal the hashes they read into segments, by value. Each segment then goes to one
worker, which sorts it, finds what occurs twice and puts that into a Bloom filter of its own.
Nothing is missed: a hash that occurs twice is always suspected. Some two in a hundred single
hashes are suspected as well, whatever the corpus holds, so users confirm suspects exactly.

Only the filters reach Spark's driver and are sent to the workers. They take ``BITS_PER_HASH``
for each different hash that repeats, and nothing for the others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerlens.llm.word_hashing import mixed

SEGMENT_BITS = 10
BITS_PER_HASH = 10
#: Each multiplier gives a hash one bit of its segment's filter.
PROBES = np.array([1, 0x9E3779B1, 0x85EBCA77], np.uint64)
#: Hashes that a task gathers before it deals them out.
GATHERED = 1 << 21

_LOW, _SHIFT = np.uint64(0xFFFFFFFF), np.uint64(32)


class RepeatFilter(NamedTuple):
    """The filters of all segments in a row; that of segment ``s`` lies from byte ``starts[s]`` to ``starts[s + 1]``."""

    starts: np.ndarray
    data: np.ndarray


def _keys(hashes: np.ndarray) -> np.ndarray:
    """The segment of each hash, followed by 32 bits that name it there."""
    return mixed(hashes) >> np.uint64(32 - SEGMENT_BITS)


def _places(names: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The bits of each name in a filter of ``bits`` bits, one row for each probe."""
    return ((names * PROBES[:, None] & _LOW) * bits >> _SHIFT).astype(np.int64)


def _segments(keys: np.ndarray) -> pa.RecordBatch:
    """Keys by segment, none more than twice."""
    keys = np.sort(keys)
    keys = keys[np.append(np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2])]
    edges = np.searchsorted(keys, np.arange((1 << SEGMENT_BITS) + 1).astype(np.uint64) << _SHIFT)
    found, names = np.flatnonzero(np.diff(edges)), keys.astype(np.uint32)
    return pa.RecordBatch.from_pydict({
        "segment": pa.array(found, pa.int32()),
        "names": pa.array([names[edges[s] : edges[s + 1]].tobytes() for s in found.tolist()], pa.binary()),
    })


def _segment_filter(segment: pa.Table) -> pa.Table:
    names = np.sort(np.concatenate([np.frombuffer(n.as_buffer(), np.uint32) for n in segment["names"]]))
    again = np.unique(names[1:][names[1:] == names[:-1]]).astype(np.uint64)
    bits = np.zeros(8 * (1 + len(again) * BITS_PER_HASH // 8), bool)
    bits[_places(again, np.uint64(len(bits)))] = True
    return pa.table({"segment": segment["segment"][:1], "filter": [np.packbits(bits, bitorder="little").tobytes()]})


def suspected(twice: RepeatFilter, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the corpus may hold twice or more."""
    keys = _keys(hashes)
    segment = (keys >> _SHIFT).astype(np.int64)
    start = twice.starts[segment]
    places = _places(keys & _LOW, (8 * (twice.starts[segment + 1] - start)).astype(np.uint64))
    return ((twice.data[start + (places >> 3)] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)


def seen_twice_filter(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray]) -> Broadcast:
    """The filter of hashes seen twice or more in ``rows``, ready for use in tasks.

    ``hashes_of`` gives the uint64 hashes of a batch of rows. Four bytes are shuffled for each.
    """
    def deal(batches):
        gathered = []
        for batch in batches:
            gathered.append(_keys(hashes_of(batch)))
            if sum(map(len, gathered)) >= GATHERED:
                yield _segments(np.concatenate(gathered))
                gathered = []
        if gathered:
            yield _segments(np.concatenate(gathered))

    parts = rows.mapInArrow(deal, "segment int, names binary").groupBy("segment").applyInArrow(_segment_filter, "segment int, filter binary")
    found = {row["segment"]: row["filter"] for row in parts.collect()}
    filters = [found.get(segment, b"\0") for segment in range(1 << SEGMENT_BITS)]
    starts = np.cumsum([0, *map(len, filters)])
    return rows.sparkSession.sparkContext.broadcast(RepeatFilter(starts, np.frombuffer(b"".join(filters), np.uint8)))
