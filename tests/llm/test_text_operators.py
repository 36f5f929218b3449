"""Each text operator against a plain version of itself, or an exact round trip, on small invented texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, jobs, licenses, line_dedup, mixing, quality_classifier, quality_rules, repeated_passages, sharding, simhash, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(docs, no_docs, texts, tokenizer_file):
    from tokenizers import Tokenizer

    coder, reference = bpe.load_coder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    encoded = bpe.encode_documents(docs, coder)
    ids, back = by_id(encoded), by_id(bpe.decode_documents(encoded, coder))
    for i, text in texts.items():
        assert ids[i]["token_ids"] == reference.encode(text or "", add_special_tokens=False).ids
        assert back[i]["text"] == (text or "")
    assert bpe.encode_documents(no_docs, coder).count() == 0


def test_tokens_of_long_words_equal_the_tokenizers_library(tokenizer_file):
    from tokenizers import Tokenizer

    dice = random.Random(3)
    coder, reference = bpe.load_coder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    odd = ["a" * 501, "a" * 1000, "ab" * 700 + "b", "=" * 3000, " " * 900 + "x", "é" * 700]
    texts = [*odd, "".join(dice.choices("ab", k=3000)), "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)), " ".join(["short", *odd])]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text


def test_licenses_are_found_on_one_line_and_wrapped(spark, no_docs):
    rows = [
        (1, "Some text\nReleased under the MIT License."),
        (2, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met: x."),
        (3, "This program is free software. Use it. This program is distributed in the hope that it will be\nuseful, but WITHOUT ANY WARRANTY."),
        (4, "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. This program is free software."),
        (5, None),
        (6, "Licensed under the Apache License, Version 2.0"),
        (7, "We like the MIT License."),
    ]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    names = {i: r["licenses"] for i, r in found.items()}
    assert names == {1: ["MIT"], 2: [], 3: ["GPL"], 4: [], 5: [], 6: ["Apache-2.0"], 7: []}
    assert found[2]["license_sentences"] == ["bsd-permission"]
    assert licenses.find_licenses(no_docs).count() == 0


def test_a_licence_sentence_with_a_stop_inside_is_known_as_a_whole(spark):
    rows = [
        (1, "Versions:\n1.9\n2.0\nThe match ended\n2-0"),
        (2, "Made available under the Eclipse Public License, v. 2.0."),
        (3, "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not"),
        (4, "This Source Code Form is subject to the terms of the Mozilla Public License, v.\n2.0"),
        (5, "First use it. Then give it back. Then"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(licenses.find_licenses(docs))
    assert {i: r["licenses"] for i, r in found.items()} == {1: [], 2: [], 3: ["MPL-2.0"], 4: ["MPL-2.0"], 5: []}
    own = by_id(licenses.find_licenses(docs, sentences={"two": "First use it. Then give it back."}, rules=(("Own", ("two",)),)))
    assert {i for i, r in own.items() if r["licenses"]} == {5}


def test_a_licence_rule_joins_sentences_on_own_lines_and_wrapped_ones(spark):
    header = [
        " * Copyright (C) 2020 Foo", " *",
        " * This program is free software: you can redistribute it and/or modify", " * it under the terms of its license.", " *",
        " * This program is distributed in the hope that it will be useful,", " * but WITHOUT ANY WARRANTY; without even the implied warranty",
    ]
    rows = [(1, "\n".join(header)), (2, "\n".join(header[5:] + ["."] + header[:4]))]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licenses"] for i, r in found.items()} == {1: ["GPL"], 2: []}
    assert found[1]["license_sentences"] == ["gpl-free-software", "gpl-no-warranty"]


def test_a_licence_is_named_with_its_version(spark):
    """Titles, notices, tags and file headers; a general name gives way to the version, and near misses state nothing."""
    gnu = " * This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without more."
    bsd = [licenses.PASSAGES[k] for k in ("bsd-permission", "bsd-source", "bsd-binary")]
    cases = [
        ("\n      GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright", ["GPL-2.0"]),
        ("\n   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", ["LGPL-3.0"]),
        ("MOZILLA PUBLIC LICENSE\n  Version 1.1\n\n  ----\nyou may not use this file except in compliance with the License. You may obtain a copy of the License at", ["MPL-1.1"]),
        ("Mozilla Public License Version 2.0\n=====\n\n1. Definitions", ["MPL-2.0"]),
        ("Legal Code\n\nCC0 1.0 Universal\n\n  text", ["CC0-1.0"]),
        (gnu.format(";", "General Public License", ";", "2"), ["GPL-2.0"]),
        (gnu.format(":", "General Public License", ",", "3"), ["GPL-3.0"]),
        (gnu.format(":", "Affero General Public License", ",", "3"), ["AGPL-3.0"]),
        ("{}:\n1. {}.\n2. {}.".format(*bsd), ["BSD"]),
        ("{}:\n1. {}.\n2. {}.\n3. {}.".format(*bsd, licenses.PASSAGES["bsd-endorsement"][1]), ["BSD-3-Clause"]),
        ("Licensed under the MIT License (see LICENSE).", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", ["MIT"]),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;", ["LGPL-2.1"]),
        ("SPDX-License-Identifier: Something-Else", []),
        ("you may not use this file except in compliance with the License. You may obtain a copy of the License at", []),
        ("See the Free Software Foundation; either version is fine.", []),
        ("word " * 200_000 + ". Released under the ISC License.", ["ISC"]),
    ]
    rows = [(i, text, "own", "own") for i, (text, _) in enumerate(cases)]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string, other string")))
    assert [found[i]["licenses"] for i in range(len(cases))] == [names for _, names in cases]
    assert found[0]["other"] == "own"


def test_shards_differ_by_one_document_and_slots_have_no_gaps(docs, no_docs):
    rows = sharding.assign_shards(docs.select("doc_id"), shards=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs.select("doc_id"), shards=8).count() == 0


def test_rows_of_one_id_are_ranked_by_several_tasks(spark):
    docs = spark.range(0, 3000, 1, 4).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = sharding.assign_shards(docs, shards=8).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len({r["task"] for r in rows if r["doc_id"] is None}) > 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(8) for k in range(375)]


def test_a_new_shard_moves_few_documents():
    counts = {place: 3 for place in range(0, sharding.CELLS, 7)}

    def owners(shards):
        return {(p, k): s for p, a, b, s, _ in sharding.place_on_ring(counts, shards, 128) for k in range(a, b)}

    before, after = owners(8), owners(9)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert len(before) == sum(counts.values()) and moved < 0.35  # a plain modulo moves 8 of 9


def _targets(sizes, weights, share, most):
    """Shares out by weight, stops sources at their limit and shares the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    stopped, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in stopped]
        level = (left - sum(stopped.values())) / max(1e-9, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > most * sizes[s] + 1e-9]
        if not over:
            return stopped | {s: weight[s] * level for s in free}
        stopped |= {s: most * sizes[s] for s in over}


def test_mix_meets_its_targets_with_whole_copies(docs, no_docs, texts):
    rows = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["copies"] in (0, 1, 2)
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    want = _targets(sizes, (3, 1, 2), 1.5, 2.0)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert sum(want.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    repeated = mixing.repeat_documents(mixing.mix_sources(docs))
    assert repeated.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_text_statistics(docs, no_docs, texts):
    for i, r in by_id(quality_rules.text_statistics(docs)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_distinct"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len({(w, k // quality_rules.STRETCH) for k, w in enumerate(words)}),
        )
    assert quality_rules.judge_quality(quality_rules.text_statistics(no_docs)).count() == 0


def test_accuracies_are_found_without_labels():
    dice = np.random.default_rng(3)
    good = dice.random(20_000) < 0.85
    right = {True: (0.98, 0.97, 0.96), False: (0.7, 0.6, 0.8)}
    votes = Counter(tuple(1 if (dice.random() < right[g][r]) == g else -1 for r in range(3)) for g in good.tolist())
    found = quality_rules.estimate_accuracies(votes, 3)
    assert found.good_share == pytest.approx(0.85, abs=0.05)
    assert found.on_bad == pytest.approx(right[False], abs=0.12)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(docs, no_docs, texts, keep_first):
    keys = {i: line_dedup.line_keys(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i in sorted(keys):
        for key in set(keys[i]) - {b""}:
            holders[key].append(i)
    rows = by_id(line_dedup.drop_shared_lines(docs, min_docs=7, keep_first=keep_first))
    dropped = 0
    for i, text in texts.items():
        kept, seen = [], set()
        for line, key in zip((text or "").split("\n"), keys[i]):
            first = keep_first and holders[key][:1] == [i] and key not in seen
            if len(holders[key]) < 7 or first:
                kept.append(line)
            seen.add(key)
        assert (rows[i]["text"], rows[i]["n_lines"]) == ("\n".join(kept), len(keys[i]))
        dropped += rows[i]["n_dropped"]
    assert dropped > 0 and line_dedup.drop_shared_lines(no_docs).count() == 0


def test_near_duplicate_groups(docs, no_docs, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # the smallest id spreads over the links
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("total", [1_000, 10**6, 10**9, 10**12])
def test_parts_find_every_pair_within_the_distance(total):
    dice = np.random.default_rng(5)
    share = np.full(64, 0.5)
    together = np.outer(share, share) * total
    np.fill_diagonal(together, share * total)
    parts = simhash.choose_parts(total, together, 4)
    assert sum(p.tolerance + 1 for p in parts) == 5
    prints = dice.integers(0, 2**63, 300, dtype=np.uint64)
    for a in prints[:40]:
        b = a
        for bit in dice.choice(64, 4, replace=False):
            b ^= np.uint64(1) << np.uint64(bit)
        both = np.array([a, b], np.uint64)
        assert any(len({int(r) for rows, keys in p.probes(both) for r, k in zip(rows, keys) if k == key}) == 2
                   for p in parts for _, keys in p.probes(both) for key in keys)


def test_long_runs_are_linked_as_a_tree():
    prints = np.arange(200, dtype=np.uint64)
    left, right = simhash._linked_pairs(prints, np.zeros(200, int), 1)
    assert len(left) == 199 and {*left, *right} == set(range(200))


def test_repeated_passages_go(docs, no_docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    times = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 34) if times[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert (rows[i]["text"], rows[i]["n_removed"]) == (" ".join(w for k, w in enumerate(own) if k not in gone), len(gone))
    assert rows[60]["n_removed"] >= 60 and rows[85]["n_removed"] == 300
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_go_from_several_shards(spark, monkeypatch):
    """Invented texts of few words that share passages in many ways, in shards of a few texts each."""
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    dice = random.Random(11)
    base = [f"w{dice.randint(0, 400)}" for _ in range(600)]
    texts = {i: ["same"] * (30 + i) for i in range(40)}
    for i in range(40, 200):
        a, b = (dice.randint(0, 500) for _ in range(2))
        texts[i] = base[a : a + dice.randint(10, 90)] + [f"own{i}"] * dice.randint(0, 2) + base[b : b + dice.randint(10, 90)]
    times = Counter(tuple(w[k : k + 35]) for w in texts.values() for k in range(len(w) - 34))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    rows = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, own in texts.items():
        gone = {k + j for k in range(len(own) - 34) if times[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert rows[i]["text"].split() == [w for k, w in enumerate(own) if k not in gone]


def test_passages_within_each_other_are_found_in_linear_time():
    """One word in texts of many lengths, and passages that overlap: the automaton reports one piece at most for each word."""
    dice = np.random.default_rng(5)
    hashes = dice.integers(1, 1 << 63, 500).astype(np.uint64)
    nested = [np.repeat(hashes[:1], n) for n in range(35, 3000)]
    parts = [hashes[a:b] for a, b in ((0, 200), (50, 120), (150, 300), (170, 290), (40, 210))]
    parts += [np.tile(hashes[300:303], 30), np.tile(hashes[301:303], 40), np.concatenate([hashes[60:100], hashes[250:300]])]
    pieces = repeated_passages._pieces([p.tobytes() for p in nested + parts], 35)
    automaton = repeated_passages._automaton(pieces)
    assert sum(map(len, pieces)) < 2000 and repeated_passages._pieces([], 35) == []
    for passage in [*parts, nested[0], nested[-1]]:
        assert repeated_passages._covered(passage, automaton).all()
        text = np.concatenate([hashes[400:410], passage, hashes[420:470], passage[:34]])
        assert repeated_passages._covered(text, automaton).sum() == len(passage)
        ends = [end for end, _ in automaton.iter(repeated_passages._letters(text).tobytes().decode("utf-32-le"))]
        assert len(ends) == len(set(ends))


def test_nearest_vectors_are_exact(spark):
    dice = np.random.default_rng(1)
    rows = [(i, dice.normal(0, 0.2, 8).tolist()) for i in range(900)] + [(i, [0.3] * 8) for i in range(900, 1400)]
    rows += [(2000, None), (2001, [0.1, None]), (2002, [float("nan")] * 8), (None, [0.1] * 8), (2004, [0.9])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()}
    fit = {i: np.floor(256 * np.pad(np.float32(v).astype(float), (0, 8 - len(v)))) for i, v in rows if i is not None and i not in (2000, 2001, 2002)}
    want = set()
    for q in [i for i in fit if i % 50 == 0]:
        best = sorted((-int(fit[q] @ v), i) for i, v in fit.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == want
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_classifier_learns_form_and_an_interaction():
    dice = np.random.default_rng(2)
    x = dice.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single feature tells
    model = quality_classifier.fit_additive_model(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_classifier_scores_every_text(docs, no_docs, texts, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(80, None), (999, 1)], "doc_id long, quality int")
    model = quality_classifier.train_quality_model(docs, labels)
    scores = by_id(quality_classifier.score_documents(docs, model))
    assert scores.keys() == texts.keys() and all(0 <= r["score"] <= 1 for r in scores.values())
    untaught = quality_classifier.train_quality_model(docs, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score_documents(docs, untaught).collect()} == {0.5}
    assert quality_classifier.score_documents(no_docs, model).count() == 0


def test_classifier_learns_once_from_each_id_and_label(docs, spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_classifier, "fit_additive_model", lambda features, labels: seen.append(sorted(labels)))
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] * 3, "doc_id long, quality int")
    quality_classifier.train_quality_model(docs.unionByName(docs), labels)
    assert seen == [[0.0] * 5 + [1.0] * 5]


def test_quality_jobs_agree_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scores = jobs.document_quality_scores(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scores]) > 0.95
    votes = jobs.document_quality_votes(spark, folder).where("not base_failed").drop("quality").join(known, "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in votes]) > 0.9
