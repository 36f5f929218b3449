"""The filter of repeated hashes misses none and stays selective, however many hashes repeat."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.seen_twice import seen_twice_filter, suspected


@pytest.fixture()
def hashes():
    """Invented hashes: the same for the same number, different for others."""
    return lambda number, count: np.random.default_rng(number).integers(0, 1 << 64, count, np.uint64)


@pytest.fixture()
def filter_of():
    def build(rows, of_row):
        return seen_twice_filter(rows, lambda batch: np.concatenate([np.zeros(0, np.uint64), *map(of_row, batch["id"].to_pylist())])).value

    return build


def test_few_single_hashes_are_suspected_beside_many_repeated_ones(spark, hashes, filter_of):
    twice = filter_of(spark.range(0, 24, numPartitions=8), lambda i: np.tile(hashes(i, 1 << 20), 2))
    assert all(suspected(twice, hashes(i, 1 << 20)).all() for i in (0, 11, 23))
    assert suspected(twice, hashes(99, 1 << 20)).mean() < 0.03


def test_hashes_repeated_across_tasks_are_found_and_single_ones_are_not(spark, hashes, filter_of):
    twice = filter_of(spark.range(0, 9, numPartitions=9), lambda i: hashes(i % 5, 1000))
    assert all(suspected(twice, hashes(i, 1000)).all() for i in range(4))
    assert suspected(twice, hashes(4, 1000)).mean() < 0.05
    assert not suspected(filter_of(spark.range(0), lambda i: hashes(i, 1000)), hashes(0, 1000)).any()
