"""Phrase counts and collocations against plain Python on small invented texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlens.llm.collocations import Suffixes, _chunks, count_phrases, find_collocations


def plain_counts(rows, max_words):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    return counts, total


def plain_collocations(rows, max_words, min_count, percent, top):
    counts, total = plain_counts(rows, max_words)
    absorbed = defaultdict(int)
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    for (lang, words), a in frequent.items():
        for length in range(2, len(words)):
            for at in range(len(words) - length + 1):
                part = (lang, words[at : at + length])
                absorbed[part] = max(absorbed[part], a)
    by_lang = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) in absorbed and 100 * absorbed[lang, words] >= percent * a:
            continue
        score, _, left, right = min(
            (1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        )
        by_lang[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in by_lang.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(3)
    words = ["the", "of", "New", "york", "été", "x\x00y", "#", "\U0001F600", "a-b", *[f"w{i}" for i in range(12)]]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    found = [
        (dice.choice(["en", "en", "de", None, ""]), "".join(dice.choices(words, range(21, 0, -1))[0] + dice.choice(gaps) for _ in range(dice.randint(1, 80))))
        for _ in range(150)
    ]
    return [*found, *found[:20], ("en", None), ("en", ""), (None, " .\n"), ("en", "the of " * 3000), ("fr", "New York new york")]


# Few suffixes per prefix make nearly every prefix frequent, so that all ways of dividing the tree are used.
@pytest.mark.parametrize(("max_words", "per_prefix"), [(3, 250_000), (3, 40), (3, 1), (4, 25), (2, 10)])
def test_collocations_equal_plain_counting(spark, rows, max_words, per_prefix):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = find_collocations(docs, max_words, min_count=4, absorbed_percent=50, top=30, suffixes_per_prefix=per_prefix)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, max_words, 4, 50, 30)


def test_phrase_counts_hold_every_phrase_once(spark, rows):
    phrases, words = count_phrases(spark.createDataFrame(rows, "lang string, text string"), 3, min_count=2, suffixes_per_prefix=30)
    counts, total = plain_counts(rows, 3)
    found = [tuple(r) for r in phrases.collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(lang, " ".join(p), n) for (lang, p), n in counts.items() if n >= 2}
    assert {tuple(r) for r in words.collect()} == {(lang, n) for lang, n in total.items() if n}


def test_scores_stay_exact_where_products_pass_64_bits(spark):
    from ledgerlens.llm.collocations import _times
    from pyspark.sql import functions as F

    big = F.lit(3_000_000_000_000)
    row = spark.range(1).select(_times(F.lit(1_000_000), big, big), F.call_function("div", _times(F.lit(1_000_000), big, big), _times(big, big + 1))).first()
    assert int(row[0]) == 10**6 * 3_000_000_000_000**2 and row[1] == 999_999


def test_no_texts_have_no_collocations(spark, no_docs):
    assert find_collocations(no_docs.withColumnRenamed("source", "lang")).count() == 0


def test_suffixes_of_long_texts_are_counted_in_little_memory():
    dice = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(dice.choices(words, k=20_000)) for _ in range(80)]  # 9 MB
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    counted = sum(Suffixes.of(words, 3).count.sum() for words in _chunks([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 80 * 20_000
    assert peak < 100 << 20
