"""Removing passages that stand more than once in a corpus, located by Aho-Corasick automata.

A window is ``window`` consecutive words of one document. It repeats if the same words
also start anywhere else. The work goes from cheap and coarse to exact:

1. Suspects. The smallest hash among the short word groups of a window marks it;
   equal windows have equal marks. A filter (see ``seen_twice``) tells which
   marks may occur twice, and another which windows with such marks may. Runs of suspected
   windows are cut into passages, at places that
   depend on the words there only, so that copies with changes still have most passages in common.
2. Confirmation. A passage found twice repeats as a whole. Of the others, windows that may stand in
   several passages, by one more filter, are counted by 128-bit digests. What remains are
   passages all of whose windows repeat.
3. Location. Documents are dealt into shards. Each gets one automaton, of the
   confirmed passages that its documents gave, and all its documents stream through it to
   find every occurrence. So an automaton grows with its shard, not with the corpus. Passages
   of a shard that share windows are cut into pieces first, so at most one piece
   ends at any word, however passages lie within each other.

In digests and automata a word is its 64-bit hash. The automaton reads 20 bits of it as one
letter; each place it finds is then held against the full hashes.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.llm.common import row_hash, stored
from ledgerlens.llm.seen_twice import seen_twice_filter, suspected
from ledgerlens.llm.word_hashing import SECOND_BASE, WORD_BASE, mixed, range_hashes, word_hashes

#: Bytes of text in a shard, about; a worker holds one shard at a time.
SHARD_BYTES = 8 << 20
#: Passages are cut where a mark begins that is a multiple of this once mixed, some hundred words apart.
CUT_MARKS = 8


def _sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """``smaller`` over every ``width`` neighbours, in log(width) passes."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = smaller(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return smaller(out[: len(out) - rest], out[rest:]) if rest else out


def _marks(words: np.ndarray, window: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """The mark of every window, and the hashes of all word groups that are the mark of some window."""
    if len(words) < window:
        return (np.zeros(0, np.uint64),) * 2
    starts = np.arange(len(words) - group + 1)
    groups = range_hashes(words, starts, starts + group, WORD_BASE) | np.uint64(1)
    width = window - group + 1
    marks = _sliding(groups, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.concatenate([edge, marks, edge]), width, np.maximum)
    return marks, groups[highest == groups]


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _window_digests(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(len(words) - window + 1)
    return tuple(range_hashes(words, starts, starts + window, base).view(np.int64) for base in (WORD_BASE, SECOND_BASE))


def _cut(marks: np.ndarray, start: int, end: int) -> list[tuple[int, int]]:
    """The run of windows from ``start`` to ``end`` as passages; each window is in one of them."""
    run = marks[start:end]
    cuts = np.flatnonzero((run[1:] != run[:-1]) & (mixed(run[1:]) % np.uint64(CUT_MARKS) == 0)) + start + 1
    edges = [start, *cuts.tolist(), end]
    return list(zip(edges[:-1], edges[1:]))


def _suspected_passages(source: DataFrame, window: int, group: int) -> DataFrame:
    """(passage, words, times, shards): different passages of suspected windows, how often and in which shards they stand.

    Words are 64-bit hashes; a passage is named by a digest of them.
    """
    def marks_of(batch):
        return np.concatenate([np.zeros(0, np.uint64), *(_marks(word_hashes(t), window, group)[1] for t in batch["text"].to_pylist())])

    marks_twice = seen_twice_filter(source.select("text"), marks_of)

    def marked(text):
        """Words, marks, the first digest of each window, and which windows have a suspected mark."""
        words = word_hashes(text)
        marks = _marks(words, window, group)[0]
        hit = suspected(marks_twice.value, marks)
        return words, marks, _window_digests(words, window)[0].view(np.uint64) if hit.any() else marks, hit

    def windows_of(batch):
        return np.concatenate([np.zeros(0, np.uint64), *(digests[hit] for _, _, digests, hit in map(marked, batch["text"].to_pylist()))])

    windows_twice = seen_twice_filter(source.select("text"), windows_of)

    def cut(batches):
        for batch in batches:
            passages, shards = [], []
            for text, shard in zip(batch["text"].to_pylist(), batch["shard"].to_pylist()):
                words, marks, digests, hit = marked(text)
                hit[hit] = suspected(windows_twice.value, digests[hit])
                for run in _runs(hit):
                    for start, end in _cut(marks, *run):
                        passages.append(words[start : end + window - 1].tobytes())
                        shards.append(shard)
            yield pa.RecordBatch.from_pydict({
                "passage": pa.array([xxhash.xxh3_128_digest(p) for p in passages], pa.binary()),
                "words": pa.array(passages, pa.binary()),
                "shard": pa.array(shards, pa.int32()),
            })

    found = source.select("text", "shard").mapInArrow(cut, "passage binary, words binary, shard int")
    return found.groupBy("passage").agg(
        F.first("words").alias("words"), F.count("*").alias("times"), F.collect_set("shard").alias("shards")
    )


def _confirmed_passages(found: DataFrame, window: int) -> DataFrame:
    """(shards, words): passages all of whose windows repeat."""
    def digests_of(batch):
        return np.concatenate([
            np.zeros(0, np.uint64), *(_window_digests(np.frombuffer(w.as_buffer(), np.uint64), window)[0].view(np.uint64) for w in batch["words"])
        ])

    shared = seen_twice_filter(found.select("words"), digests_of)

    def windows(batches):
        """Windows that may stand in several passages. Those of passages found once name their place, to learn whether they repeat."""
        for batch in batches:
            highs, lows, places = [], [], []
            for words in batch["words"]:
                high, low = _window_digests(np.frombuffer(words.as_buffer(), np.uint64), window)
                at = np.flatnonzero(suspected(shared.value, high.view(np.uint64)))
                highs.append(high[at])
                lows.append(low[at])
                places.append(at.astype(np.int32))
            owner = pa.array(np.repeat(np.arange(len(places)), [len(at) for at in places]))
            once = pc.if_else(pc.equal(batch["times"], 1), batch["passage"], pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(highs)), pa.array(np.concatenate(lows)), batch["times"].take(owner), once.take(owner), pa.array(np.concatenate(places))],
                names=["high", "low", "times", "passage", "at"],
            )

    spread = stored(
        found.select("passage", "times", "words").mapInArrow(windows, "high long, low long, times long, passage binary, at int"), "passage-windows"
    )
    repeated = stored(
        spread.groupBy("high", "low").agg(F.sum("times").alias("times")).where("times > 1").select("high", "low"), "repeated-windows"
    )
    partly = (
        spread.where("passage is not null").join(repeated, ["high", "low"]).groupBy("passage").agg(F.collect_set("at").alias("windows"))
    )

    def cut(batches):
        for batch in batches:
            shards, passages = [], []
            for held_by, words, hit in zip(*(batch[c].to_pylist() for c in ("shards", "words", "windows"))):
                repeats = np.zeros(len(words) // 8, bool)
                repeats[slice(0, len(repeats) - window + 1) if hit is None else hit] = True
                for start, end in _runs(repeats):
                    shards.append(held_by)
                    passages.append(words[8 * start : 8 * (end + window - 1)])
            yield pa.RecordBatch.from_pydict({"shards": pa.array(shards, pa.list_(pa.int32())), "words": pa.array(passages, pa.binary())})

    whole = found.where("times > 1").select("shards", "words", F.lit(None).cast("array<int>").alias("windows"))
    single = found.where("times = 1").join(partly, "passage").select("shards", "words", "windows")
    return whole.unionByName(single).mapInArrow(cut, "shards array<int>, words binary")


def _letters(words: np.ndarray) -> np.ndarray:
    """One letter for each word, from the 2 ** 20 code points beyond the basic plane."""
    return (words & np.uint64(0xFFFFF)).astype(np.uint32) + np.uint32(0x10000)


def _whole_hash(words: np.ndarray) -> int:
    return int(range_hashes(words, np.zeros(1, np.int64), np.full(1, len(words)), SECOND_BASE).view(np.int64)[0])


def _pieces(passages: list[bytes], window: int) -> list[np.ndarray]:
    """``passages`` cut into pieces, such that each window is in one piece only and every text with a passage holds all its pieces.

    A passage is cut where another one begins, ends, joins it or leaves it.
    """
    arrays = [np.frombuffer(p, np.uint64) for p in set(passages)]
    if not arrays:
        return []
    high, low = (np.concatenate(digests) for digests in zip(*(_window_digests(words, window) for words in arrays)))
    order = np.argsort(high)
    new = np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    count = int(new.sum())
    beyond = np.cumsum([len(words) - window + 1 for words in arrays])
    starts = np.append(0, beyond[:-1])
    cut = np.zeros(len(number), bool)
    cut[starts] = True
    later = np.flatnonzero(~cut)
    before, here = number[later - 1], number[later]
    first, last = np.zeros(count, bool), np.zeros(count, bool)
    first[number[starts]] = last[number[beyond - 1]] = True
    steps = np.unique(before * count + here)
    ways_out, ways_in = np.bincount(steps // count, minlength=count), np.bincount(steps % count, minlength=count)
    cut[later] = first[here] | last[before] | (ways_out[before] > 1) | (ways_in[here] > 1)
    begins = np.flatnonzero(cut)
    sizes = np.diff(np.append(begins, len(number)))
    once = np.unique(number[begins], return_index=True)[1]
    owners = np.searchsorted(beyond, begins[once], side="right")
    return [
        arrays[owner][at : at + size + window - 1]
        for owner, at, size in zip(owners.tolist(), (begins[once] - starts[owners]).tolist(), sizes[once].tolist())
    ]


def _automaton(passages: list[np.ndarray]) -> ahocorasick.Automaton | None:
    """Finds passages; each carries its length and the full hashes of the passages with its letters."""
    known: dict[str, set[int]] = {}
    for words in passages:
        known.setdefault(_letters(words).tobytes().decode("utf-32-le"), set()).add(_whole_hash(words))
    if not known:
        return None
    automaton = ahocorasick.Automaton()
    for letters, hashes in known.items():
        automaton.add_word(letters, (len(letters), hashes))
    automaton.make_automaton()
    return automaton


def _covered(words: np.ndarray, automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """Which words lie in a passage that the automaton knows."""
    covered = np.zeros(len(words), bool)
    if automaton is None or not len(words):
        return covered
    starts, ends, hashes = [], [], []
    for last, (length, known) in automaton.iter(_letters(words).tobytes().decode("utf-32-le")):
        starts.append(last + 1 - length)
        ends.append(last + 1)
        hashes.append(known)
    if starts:
        starts, ends = np.array(starts), np.array(ends)
        full = range_hashes(words, starts, ends, SECOND_BASE).view(np.int64).tolist()
        right = np.fromiter((h in known for h, known in zip(full, hashes)), bool, len(full))
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, starts[right], 1)
        np.add.at(steps, ends[right], -1)
        covered = np.cumsum(steps[:-1]) > 0
    return covered


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    group: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the words that repeated windows cover, with ``n_words`` (before) and ``n_removed``.

    Words are compared as they are. All occurrences go, the first one too. The words left are joined by
    one space. Windows are judged on the input. Null and empty texts, and texts shorter than a window,
    keep their words; null becomes empty. Input columns named ``n_words`` or ``n_removed`` are replaced.

    Texts are shuffled once, to their shards. A worker holds one shard, of about ``SHARD_BYTES`` of text. Rows
    equal in id and text share a shard.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", text_col.lower())]
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`").cast("binary")))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    shard = F.pmod(row_hash(id_col, text_col), F.lit(shards)).cast("int")
    source = docs.select(F.col(f"`{text_col}`").alias("text"), shard.alias("shard"))
    found = stored(_suspected_passages(source, window, group), "passages")
    passages = _confirmed_passages(found, window).select(F.explode("shards").alias("shard"), "words")

    def clean(key, texts: pa.Table, found: pa.Table) -> pa.Table:
        automaton = _automaton(_pieces(found["words"].to_pylist(), window))
        left, totals, removed = [], [], []
        for value in texts["__text"]:
            text = value.as_py() or ""
            gone = _covered(word_hashes(text), automaton)
            words = text.encode().split()
            left.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode())
            totals.append(len(words))
            removed.append(int(gone.sum()))
        return pa.table(
            [*[texts[c] for c in texts.column_names[:-2]], pa.array(left, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=[*texts.column_names[:-2], text_col, "n_words", "n_removed"],
        )

    dealt = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"), shard.alias("__shard"))
    schema = StructType([*dealt.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, StructField(text_col, StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return dealt.groupBy("__shard").cogroup(passages.groupBy("shard")).applyInArrow(clean, schema)
