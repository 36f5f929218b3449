"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlens.llm.spelling_variants import count_words, group_spelling_variants


def one_letter_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(n_of, times):
    near = {w: [v for v in n_of if one_letter_apart(w, v)] for w in n_of}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n_of[v], v), default=None)
        form[word] = best if best and n_of[best] >= times * n_of[word] else None
    found = set()
    for word in n_of:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n_of[word], len(near[word]), n_of.get(form[word])))
    return found


@pytest.fixture(scope="module")
def vocabulary():
    dice = random.Random(5)
    words = {"".join(dice.choices("abcé×ÿ", k=dice.randint(1, 6))) for _ in range(700)}
    chain = ["stone" + "s" * k for k in range(9)]  # each is the form of the one before
    return {**{w: dice.randint(3, 40) for w in sorted(words)}, **{w: 3 * 2**k for k, w in enumerate(chain)}, "x" * 3000: 5, "x" * 2999: 10}


@pytest.mark.parametrize("words_per_slice", [1 << 24, 200])
def test_variants_equal_comparing_all_words(spark, vocabulary, words_per_slice):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(4)
    found = group_spelling_variants(words, words_per_slice=words_per_slice)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(vocabulary) and set(rows) == plain_variants(vocabulary, 2)


def test_words_are_counted_as_written_but_for_capitals(spark, docs, no_docs):
    rows = [("Stone stone, STONE-stone1 Été Élan élan ÉLAN",), (None,), ("",), ("élan " * 2,)]
    texts = spark.createDataFrame(rows, "text string")
    assert {tuple(r) for r in count_words(texts, min_chars=4, min_count=2).collect()} == {("stone", 4), ("élan", 3), ("Élan", 2)}
    assert group_spelling_variants(count_words(no_docs)).count() == 0
    assert sum(Counter(r["word"] for r in count_words(docs).collect()).values()) == count_words(docs).distinct().count()
