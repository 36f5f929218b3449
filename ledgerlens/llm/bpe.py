"""Byte-level BPE encoding and decoding with batched numpy merge rounds.

Texts are cut into words by the tokenizer's pattern. A word's tokens depend on the word alone, so
each worker encodes a word once. All new words of a batch are merged together:
their symbols lie in one flat array, every round finds the rank of each
neighbouring pair by binary search over the sorted pair keys, and each word
merges its lowest-ranked pair, at every place where it stands, until no known
pair is left. Long words, such as encoded data without blanks, would need thousands
of such rounds. For them the places of each pair are kept by rank, and a
round visits only the places of the lowest one.

The tokenizer is read from its JSON file once, on Spark's driver, and sent to the workers
as plain arrays; its size is that of the vocabulary.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: How byte-level BPE cuts text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_RANK = np.iinfo(np.int64).max
#: Words of more bytes are merged with their places kept by rank.
LONG_WORD = 500


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes for themselves, the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _without_overlaps(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of one pair that merge; ``ends`` are those of its second symbols.

    In a run of overlapping places ("aaa") every second one merges, from the left.
    """
    number = np.arange(len(places))
    new_run = np.append(True, places[1:] != ends[:-1])[: len(places)]
    return places[(number - np.maximum.accumulate(np.where(new_run, number, 0))) % 2 == 0]


class BytePairCoder:
    """Encodes texts to token ids and back. Holds arrays only, so it can be sent to workers."""

    #: Words remembered by each worker; beyond it the memory starts anew.
    REMEMBERED = 1_000_000

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = _byte_letters()
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = special
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_json(cls, content: str) -> BytePairCoder:
        """From the content of a tokenizer file; one that isn't byte-level BPE without further rules is refused."""
        spec = json.loads(content)
        cut = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def _ranks(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours; ``NO_RANK`` for unknown pairs and those not ``joined`` in one word."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & joined, self.pair_ranks[at], NO_RANK)

    def _merge_long_words(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of ``symbols`` when no known pair is, and the word of each; words don't share a pair."""
        count = len(symbols)
        symbols, owner = np.append(symbols, 0), np.append(word, -1)
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        alive = np.ones(count + 1, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        lowest: list[int] = []

        def file(places: np.ndarray) -> None:
            """Keeps the places whose symbol forms a known pair with the next one, by rank."""
            ranks = self._ranks(symbols[places], symbols[after[places]], owner[places] == owner[after[places]])
            places, ranks = places[ranks < NO_RANK], ranks[ranks < NO_RANK]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(lowest, rank)
                waiting[rank].append(places[start:end])

        file(np.arange(count))
        while lowest:
            rank = heapq.heappop(lowest)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[alive[places]]
            ends = after[places]
            right = self._ranks(symbols[places], symbols[ends], owner[places] == owner[ends]) == rank
            places = places[right]
            places = _without_overlaps(places, after[places])
            ends = after[places]
            symbols[places] = self.merged[rank]
            alive[ends] = False
            after[places] = after[ends]
            before[after[places]] = places
            earlier = before[places]
            file(np.unique(np.concatenate([places, earlier[earlier >= 0]])))
        left = np.flatnonzero(alive[:count])
        return symbols[left], word[left]

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as the bytes of an int32 array."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), lengths)
        done_symbols, done_word = [], []
        long = np.repeat(lengths > LONG_WORD, lengths)
        if long.any():
            merged = self._merge_long_words(symbols[long], word[long])
            done_symbols.append(merged[0])
            done_word.append(merged[1])
            symbols, word = symbols[~long], word[~long]
        while len(symbols):
            ranks = np.append(self._ranks(symbols[:-1], symbols[1:], word[:-1] == word[1:]), NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            going = np.repeat(lowest < NO_RANK, sizes)
            done_symbols.append(symbols[~going])
            done_word.append(word[~going])
            hit = going & (ranks == np.repeat(lowest, sizes))
            places = np.flatnonzero(hit)
            places = _without_overlaps(places, places + 1)
            symbols = symbols.copy()
            symbols[places] = self.merged[ranks[places]]
            going[places + 1] = False
            symbols, word = symbols[going], word[going]
        if done_symbols:
            symbols, word = np.concatenate(done_symbols), np.concatenate(done_word)
            symbols = symbols[np.argsort(word, kind="stable")].astype(np.int32)
        ends = np.cumsum(np.bincount(word, minlength=len(raw))) * 4
        flat = symbols.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Special tokens that a text spells out become their own id."""
        cut = regex.compile(WORDS).findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        known = self._known
        pieces = []
        for text in texts:
            if special and special.search(text):
                parts = special.split(text)
                words = [w for k, part in enumerate(parts) for w in ([part] if k % 2 else cut(part))]
            else:
                words = cut(text)
            pieces.append(words)
        new = list({w for words in pieces for w in words} - known.keys())
        if len(known) + len(new) > self.REMEMBERED:
            known.clear()
            new = list({w for words in pieces for w in words})
        known.update(zip(new, self._merge_words(new)) if new else ())
        known.update({t: np.int32(i).tobytes() for t, i in self.special.items()})
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


#: Texts are encoded in groups of about this many characters, which bounds a worker's memory.
GROUP_CHARS = 2_000_000


def _groups(lengths: list[int]) -> Iterator[tuple[int, int]]:
    start = chars = 0
    for i, n in enumerate(lengths):
        if chars and chars + n > GROUP_CHARS:
            yield start, i
            start, chars = i, 0
        chars += n
    if start < len(lengths):
        yield start, len(lengths)


def _replace(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """``batch`` without its last column, the operator's input, and with ``column`` after the rest."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*batch.schema.names[:-1], name])


def load_coder(path: str) -> BytePairCoder:
    """The coder of a tokenizer file that Spark's driver can open; workers get it from there."""
    with open(path, encoding="utf-8") as file:
        return BytePairCoder.from_json(file.read())


def encode_documents(docs: DataFrame, coder: BytePairCoder, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of each text as array<int>, in place of ``text_col``.

    Null and empty texts have no tokens. A column of the input named ``ids_col``
    is replaced. Texts are never cut; a worker holds one Arrow batch of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), ids_col.lower())]

    def encode(batches):
        for batch in batches:
            texts = batch.columns[-1]
            for first, beyond in _groups(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                part = batch.slice(first, beyond - first)
                ids = shared.value.encode([t or "" for t in part.columns[-1].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield _replace(part, ids_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`"))
    schema = source.drop(text_col).schema.add(ids_col, ArrayType(IntegerType()))
    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, coder: BytePairCoder, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col``, the text of the token ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder)
    kept = [c for c in encoded.columns if c.lower() != text_col.lower()]

    def decode(batches):
        for batch in batches:
            ids = batch.columns[-1]
            texts = [shared.value.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in ids]
            yield _replace(batch, text_col, pa.array(texts, pa.string()))

    source = encoded.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{ids_col}`").alias("__ids"))
    return source.mapInArrow(decode, source.drop("__ids").schema.add(text_col, "string"))
