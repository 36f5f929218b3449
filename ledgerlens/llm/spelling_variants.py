"""Grouping words that differ by one letter, such as a word and its misspellings.

Comparing all words with each other is out of the question, and so is shuffling every possible edit of every
word. Instead each word's edits are generated where the word is, and probed against Bloom
filters of the vocabulary, one for each word length. Only edits that a filter knows are
shuffled, to an exact join with the vocabulary that removes the false ones.

The filters are sent to all tasks, so their size is bounded: a larger vocabulary is
probed in slices, one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.word_hashing import BYTE_BASE, mixed

#: One run of letters, the only characters of a word: A to Z, a to z, and U+00C0 to U+00FF.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word takes up half a block of 64 bits and sets up to 6 bits in it.
WORDS_PER_BLOCK, BITS = 2, 6
#: 64 MB of filters at most are sent to the tasks at once.
WORDS_PER_SLICE = 1 << 24
#: Letters of the words whose edits are generated together.
BATCH = 5000


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of letters, A to Z in lower case, with their number of occurrences in all texts.

    Words shorter or rarer than the limits are left out. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(f"({LETTER_RUN})"))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]):
    """(words, their code points as a matrix) for each word length."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        same = [words[i] for i in np.flatnonzero(lengths == n)]
        step = max(1, BATCH // int(n))
        for at in range(0, len(same), step):
            part = same[at : at + step]
            yield part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), n).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, BYTE_BASE, np.uint64)]))


def _hash(codes: np.ndarray) -> np.ndarray:
    """Polynomial of each row of code points modulo 2 ** 64; edits change it by single terms."""
    return (codes * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    mask = np.zeros(hashes.shape, np.uint64)
    for k in range(BITS):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return mask


class LengthFilters:
    """Bloom filters of one slice of a vocabulary, laid out one after the other by word length."""

    def __init__(self, counts: dict[int, int], slices: int, number: int):
        self.slices, self.number = np.uint64(slices), np.uint64(number)
        self.sizes = {n: count // (slices * WORDS_PER_BLOCK) + 1 for n, count in counts.items()}
        ends = np.cumsum(list(self.sizes.values()))
        self.starts = dict(zip(self.sizes, [0, *ends[:-1].tolist()]))
        self.blocks = np.zeros(int(ends[-1]), np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words belong to this slice, and all words' blocks and bits."""
        hashes = mixed(hashes)
        high = hashes >> np.uint64(36)
        block = (high // self.slices) % np.uint64(self.sizes[length]) + np.uint64(self.starts[length])
        return high % self.slices == self.number, block.astype(np.int64), _bits(hashes)

    def knows(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in self.sizes:
            return np.zeros(hashes.shape, bool)
        mine, block, bits = self.places(hashes, length)
        return mine & (self.blocks[block] & bits == bits)


def _filled(vocabulary: DataFrame, filters: LengthFilters) -> LengthFilters:
    """``filters`` with the words of ``vocabulary``; tasks set the bits and Spark merges the blocks."""
    def blocks(batches):
        for batch in batches:
            for words, codes in _by_length(batch["word"].to_pylist()):
                mine, block, bits = filters.places(_hash(codes), codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block[mine]), pa.array(bits[mine].view(np.int64))], names=["block", "bits"])

    merged = vocabulary.select("word").mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = merged.toArrow()
    filters.blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return filters


def _known_edits(words: list[str], codes: np.ndarray, filters: LengthFilters):
    """(word, edit) for each deleted letter, and each letter replaced by a later one, that gives a word the filters know.

    Being one edit apart works both ways: an inserted letter is a deletion seen from the other word.
    """
    n = codes.shape[1]
    powers, whole = _powers(n), _hash(codes)
    changed = whole[:, None, None] + (LETTERS[None, None, :] - codes[:, :, None]) * powers[:n][None, :, None]
    later = LETTERS[None, None, :] > codes[:, :, None]
    for row, at, letter in zip(*(x.tolist() for x in np.nonzero(later & filters.knows(changed, n)))):
        yield words[row], words[row][:at] + chr(int(LETTERS[letter])) + words[row][at + 1 :]
    if n > 1:
        before = np.concatenate([np.zeros((len(words), 1), np.uint64), np.cumsum(codes * powers[:n], axis=1, dtype=np.uint64)], axis=1)
        down = np.uint64(pow(BYTE_BASE, -1, 1 << 64))
        shorter = before[:, :-1] + (whole[:, None] - before[:, 1:]) * down
        for row, at in zip(*(x.tolist() for x in np.nonzero(filters.knows(shorter, n - 1)))):
            yield words[row], words[row][:at] + words[row][at + 1 :]


def near_words(vocabulary: DataFrame, words_per_slice: int = WORDS_PER_SLICE) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that are one letter apart, both ways round.

    One letter apart means one letter inserted, deleted or replaced. Words hold only letters of ``LETTERS``; none stands there twice.
    """
    counts = {r["chars"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("chars")).count().collect()}
    context = vocabulary.sparkSession.sparkContext
    slices = -(-sum(counts.values()) // words_per_slice)
    found = vocabulary.select("word", F.col("word").alias("edit"), "n").limit(0)
    for number in range(slices):
        filters = context.broadcast(_filled(vocabulary, LengthFilters(counts, slices, number)))

        def probe(batches, filters=filters):
            for batch in batches:
                n_of = dict(zip(batch["word"].to_pylist(), batch["n"].to_pylist()))
                for words, codes in _by_length(list(n_of)):
                    edits = dict.fromkeys(_known_edits(words, codes, filters.value))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([w for w, _ in edits], pa.string()), pa.array([e for _, e in edits], pa.string()), pa.array([n_of[w] for w, _ in edits], pa.int64())],
                        names=["word", "edit", "n"],
                    )

        # A slice is stored before the next filters are made, so that one set of them is in use at a time.
        found = found.unionByName(stored(vocabulary.mapInArrow(probe, "word string, edit string, n long"), "word-edits"))
    exact = found.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    ways = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return exact.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: the last of its forms' forms. Each step doubles the way gone."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(
            ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word-roots",
        )
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def group_spelling_variants(vocabulary: DataFrame, times: int = 2, words_per_slice: int = WORDS_PER_SLICE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (word, n).

    ``n_near`` counts the words one letter apart. The most frequent of them (of equals, the first in code-point
    order) is the word's ``form`` if it occurs at least ``times`` as often as the word. ``root`` is where
    following forms ends; a word without a form is its own root. An empty vocabulary gives an empty result.
    """
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, words_per_slice).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= times * F.col("n")
    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
