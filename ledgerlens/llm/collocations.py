"""Finding phrases whose words keep together, from counts of all phrases of a corpus.

The counts are those of a suffix tree: every position of a text starts a suffix, cut to ``max_words`` words,
and a phrase occurs as often as suffixes begin with it. No machine can hold that tree, so it is cut
by prefixes. First the words are counted. Suffixes that begin with a frequent word are told apart by
their second word too, and so on, until no prefix has more suffixes than a small part of a task's memory.
Prefixes are then put into groups that fill a task each, every group builds its own subtree from its suffixes
alone, and the counts are read off level by level from the leaves up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.word_hashing import BYTE_BASE, mixed, range_hashes

#: Prefixes with more suffixes are divided further. A group of prefixes has about ``GROUP_SIZE`` times as many, which a task holds at once.
SUFFIXES_PER_PREFIX = 250_000
GROUP_SIZE = 4
#: Before the best phrases of a language are put in order, they are picked from so many shares of it.
SHARES = 256
#: Bytes of text whose suffixes are counted together before they are shuffled. Counting them takes some 40 times as much memory.
CHUNK = 2 << 20

#: What each byte is: part of a word, a gap between words, or the end of a piece of text that phrases don't cross.
_GAP, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of many texts of one language in a row, with the number of the piece each stands in."""

    lang: str
    text: pa.StringArray
    piece: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: list[str]) -> Words:
        data = _LOWER[np.frombuffer("\n".join(texts).encode(), np.uint8)]
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        text = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0]))
        return cls(lang, text, np.cumsum(kind == _END)[starts])

    def follows(self, k: int) -> np.ndarray:
        """For each word, whether the ``k``-th word after it stands in the same piece."""
        found = np.zeros(len(self.piece), bool)
        if k < len(found):
            found[: len(found) - k] = self.piece[k:] == self.piece[: len(found) - k]
        return found


@dataclass
class Suffixes:
    """The different suffixes of some words: text, number of words, occurrences, and a hash of each prefix."""

    text: pa.Array
    depth: np.ndarray
    count: np.ndarray
    prefixes: list[np.ndarray]

    @classmethod
    def of(cls, words: Words, max_words: int) -> Suffixes:
        known = words.text.dictionary_encode()
        codes, dictionary = known.indices.to_numpy().astype(np.int64), known.dictionary
        offsets = np.frombuffer(dictionary.buffers()[1], np.int32)[: len(dictionary) + 1].astype(np.int64)
        letters = np.frombuffer(dictionary.buffers()[2], np.uint8)[: offsets[-1]].astype(np.uint64) + np.uint64(1)
        word_hash = range_hashes(letters, offsets[:-1], offsets[1:], BYTE_BASE)

        # Suffixes get a number that is the same for equal ones, one word deeper each time.
        number, depth = codes, np.ones(len(codes), np.int64)
        for k in range(1, max_words):
            more = words.follows(k)
            depth += more
            after = np.where(more, np.roll(codes, -k) + 1, 0)
            number = np.unique(number * (len(dictionary) + 1) + after, return_inverse=True)[1]
        _, at, count = np.unique(number, return_index=True, return_counts=True)
        depth = depth[at]

        seed = np.frombuffer(words.lang.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
        running = np.repeat(range_hashes(seed, np.array([0]), np.array([len(seed)]), BYTE_BASE), len(at))
        prefixes, text = [], None
        for k in range(max_words):
            here = codes[np.minimum(at + k, len(codes) - 1)]
            running = mixed(running * np.uint64(BYTE_BASE) + word_hash[here])
            prefixes.append(running)
            word = dictionary.take(pa.array(here, mask=depth <= k))
            text = word if text is None else pc.binary_join_element_wise(text, word, " ", null_handling="skip")
        return cls(text, depth, count, prefixes)


def _chunks(batches):
    """The words of a task's texts, language by language, in chunks of about ``CHUNK`` bytes."""
    waiting, size = {}, {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= CHUNK:
                yield Words.of(lang, waiting.pop(lang))
                del size[lang]
    for lang, texts in waiting.items():
        yield Words.of(lang, texts)


def _among(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return sorted_hashes[np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)] == hashes


def _prefix_counts(texts: DataFrame, depth: int, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, prefix, n) for all phrases of ``depth`` words; beyond one word, only for those that begin with a frequent prefix."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for words in _chunks(batches):
            if not len(words.text):
                continue
            found = Suffixes.of(words, depth)
            mine = found.depth == depth
            if depth > 1:
                mine &= _among(found.prefixes[depth - 2], sent.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.lang] * int(mine.sum()), pa.string()), found.text.filter(pa.array(mine)), pa.array(found.prefixes[depth - 1][mine].view(np.int64)), pa.array(found.count[mine])],
                names=["lang", "phrase", "prefix", "n"],
            )

    counted = texts.mapInArrow(count, "lang string, phrase string, prefix long, n long")
    return counted.groupBy("lang", "phrase", "prefix").agg(F.sum("n").alias("n"))


def _subtree_counts(texts: DataFrame, max_words: int, min_count: int, frequent: list[np.ndarray], groups: int) -> DataFrame:
    """(lang, phrase, n) for the phrases below all prefixes, from a subtree for each group of prefixes."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches):
        for words in _chunks(batches):
            if not len(words.text):
                continue
            found = Suffixes.of(words, max_words)
            # The first prefix that isn't frequent decides on the group.
            length, prefix, open_ = np.ones(len(found.depth), np.int64), found.prefixes[0].copy(), np.ones(len(found.depth), bool)
            for k, hashes in enumerate(sent.value):
                open_ &= _among(found.prefixes[k], hashes)
                length += open_
                prefix[open_] = found.prefixes[k + 1][open_]
            useful = np.flatnonzero((found.depth > length) | (found.depth == max_words))
            group = (prefix[useful] % np.uint64(groups)).astype(np.int64) * max_words + length[useful] - 1
            order = np.argsort(group, kind="stable")
            group, useful = group[order], useful[order]
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
            offsets = pa.array(np.append(starts, len(group)), pa.int32())
            phrases = pa.ListArray.from_arrays(offsets, found.text.take(pa.array(useful)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words.lang] * len(starts), pa.string()),
                    pa.array(group[starts] // max_words),
                    pa.array(group[starts] % max_words + 1),
                    pc.binary_join(phrases, "\n"),
                    pa.ListArray.from_arrays(offsets, pa.array(found.count[useful])),
                ],
                names=["lang", "group", "known", "suffixes", "counts"],
            )

    def subtree(table: pa.Table) -> pa.Table:
        lang, known = table["lang"][0].as_py(), table["known"][0].as_py()
        text = pc.list_flatten(pc.split_pattern(table["suffixes"], "\n")).combine_chunks()
        level, read = pa.table({"text": text, "n": pc.list_flatten(table["counts"]).combine_chunks()}), []
        for depth in range(max_words, min(known, max_words - 1), -1):
            level = level.group_by("text").aggregate([("n", "sum")]).select(["text", "n_sum"]).rename_columns(["text", "n"])
            here = pc.equal(pc.count_substring(level["text"], " "), depth - 1)
            nodes = level.filter(here)
            read.append(nodes.filter(pc.greater_equal(nodes["n"], min_count)))
            # Without their last words the nodes are leaves of the level above.
            cut = pc.split_pattern(nodes["text"], " ", max_splits=1, reverse=True).combine_chunks()
            above = cut.flatten().take(pa.array(np.arange(0, 2 * len(cut), 2))) if depth > 1 else nodes["text"].combine_chunks()
            level = pa.concat_tables([level.filter(pc.invert(here)), pa.table({"text": above, "n": nodes["n"]})])
        nodes = pa.concat_tables(read)
        return pa.table({"lang": pa.array([lang] * len(nodes), pa.string()), "phrase": nodes["text"], "n": nodes["n"]})

    dealt = texts.mapInArrow(deal, "lang string, group long, known long, suffixes string, counts array<long>")
    return dealt.groupBy("lang", "group", "known").applyInArrow(subtree, "lang string, phrase string, n long")


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    suffixes_per_prefix: int = SUFFIXES_PER_PREFIX,
) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) for every phrase of up to ``max_words`` words found ``min_count`` times or more, and (lang, words).

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; A to Z count as
    lower case. Overlapping occurrences all count. Each language is counted for itself; a null one is ``und``.
    Null and empty texts have no words. ``words`` is the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text != ''")
    frequent, known, total = [np.zeros(0, np.uint64)], [], None
    for depth in range(1, max_words):
        counts = stored(_prefix_counts(texts, depth, frequent[-1]), "phrase-prefixes")
        known.append(counts.where(F.col("n") >= min_count).select("lang", "phrase", "n"))
        if depth == 1:
            words = stored(counts.groupBy("lang").agg(F.sum("n").alias("words")), "phrase-languages")
            total = words.agg(F.sum("words")).first()[0] or 0
        # At most one in suffixes_per_prefix positions of the corpus makes a prefix frequent, so these are few.
        hashes = counts.where(F.col("n") > suffixes_per_prefix).select("prefix").toArrow()["prefix"].to_numpy()
        frequent.append(np.unique(hashes.astype(np.int64).view(np.uint64)))
        if not len(hashes):
            break
    groups = total // (suffixes_per_prefix * GROUP_SIZE) + 1
    found = _subtree_counts(texts, max_words, min_count, frequent[1:], groups) if max_words > 1 else None
    for counts in known:
        found = counts if found is None else found.unionByName(counts)
    return stored(found, "phrases"), words


def _times(*factors: Column) -> Column:
    """Exact product of whole numbers, up to 38 digits."""
    product = F.lit(1).cast("decimal(38,0)")
    for factor in factors:
        product = product * factor.cast("decimal(20,0)")
    return product


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    suffixes_per_prefix: int = SUFFIXES_PER_PREFIX,
) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to ``max_words`` words that occurs ``a`` times, ``min_count`` or more, is cut in two parts that occur ``l`` and
    ``r`` times. Its score is a million times ``a * a / (l * r)``, rounded down, at the cut where that is lowest (of equals, the
    first). A phrase goes if a longer one that holds it occurs at least ``absorbed_percent`` percent as often.
    ``n`` is the number of words of the language. See ``count_phrases`` for words and languages.
    """
    phrases, words = count_phrases(docs, max_words, min_count, text_col, lang_col, suffixes_per_prefix)
    parts = F.split("phrase", " ")
    candidates = phrases.select("lang", "phrase", F.col("n").alias("a"), parts.alias("words")).where(F.size("words") > 1)

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.call_function("div", _times(F.lit(1_000_000), F.col("a"), F.col("a")), _times(F.col("l"), F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: joined(start, length)
    )))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a"))
    )
    best_first = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = kept.withColumn("share", F.abs(F.hash("phrase")) % SHARES)
    for keys in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(words.withColumnRenamed("words", "n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
