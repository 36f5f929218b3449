"""A quality classifier that is a sum of lookup tables: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting goes through the features in
turn, time and again, and fits a shallow tree to what the sum so far leaves
unexplained; the trees of a feature add up to one table with a value for each bin.
Then the pairs of features that explain most of the rest get tables of their own.
A score is the sum of the values found, as a probability. Every table can be
read, so it can be told why a text scored as it did.

Features describe form only: lengths, kinds of characters, repetition. Labels, language and
source are no features. Training runs on a bounded sample of the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.llm.word_hashing import SECOND_BASE, range_hashes, word_hashes

FEATURES = (
    "words", "word_length", "symbols", "bars", "exclamations", "digits", "capitals", "beyond_ascii", "line_length",
    "repeated_lines", "repeated_words", "repeated_phrases", "stutters",
)

_KINDS = np.zeros((256, 7))
for _column, _characters in enumerate((b"#*$%&<>~^_=+\\/{}[]@", b"|", b"!", b"0123456789", bytes(range(65, 91)), bytes(range(128, 256)), b"\n")):
    _KINDS[list(_characters), _column] = 1


def text_features(text: str | None) -> np.ndarray:
    """One number for each name in ``FEATURES``, from the whole text; all 0 for texts without words."""
    text = text or ""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return np.zeros(len(FEATURES))
    data = np.frombuffer(text.encode(), np.uint8)
    symbols, bars, exclamations, digits, capitals, beyond, breaks = np.bincount(data, minlength=256) @ _KINDS
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    starts = np.arange(max(0, n - 2))
    phrases = range_hashes(words, starts, starts + 3, SECOND_BASE)
    return np.array([
        np.log1p(n), len(data) / n, symbols / n, bars / n, exclamations / n, digits / n, capitals / len(data),
        beyond / len(data), np.log1p(n / (breaks + 1)), 1 - len(set(lines)) / max(1, len(lines)),
        1 - np.log1p(len(np.unique(words))) / np.log1p(n), 1 - len(np.unique(phrases)) / max(1, len(phrases)),
        np.mean(words[1:] == words[:-1]) if n > 1 else 0.0,
    ])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its table, and tables of pairs of features; values are log odds."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.log_odds(self.bins(features))))


#: Added to the curvature of each leaf, which keeps leaves of few rows small.
STEADY = 1.0


def _shallow_tree(pull: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values over neighbouring bins, from the sums of gradients and curvatures in each bin."""
    whole = np.full(len(pull), pull.sum() / (curve.sum() + STEADY))
    if depth == 0 or len(pull) < 2:
        return whole
    left_pull, left_curve = np.cumsum(pull)[:-1], np.cumsum(curve)[:-1]
    right_pull, right_curve = pull.sum() - left_pull, curve.sum() - left_curve
    gain = left_pull**2 / (left_curve + STEADY) + right_pull**2 / (right_curve + STEADY)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= pull.sum() ** 2 / (curve.sum() + STEADY) + 1e-12:
        return whole
    return np.concatenate([_shallow_tree(pull[:cut], curve[:cut], depth - 1), _shallow_tree(pull[cut:], curve[cut:], depth - 1)])


def _quadrants(pull: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best tree that cuts both features of a pair once."""
    def corners(x):
        c = np.cumsum(np.cumsum(x, 0), 1)
        low = c[:-1, :-1]
        return np.stack([low, c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + low])

    if min(pull.shape) < 2:
        return 0.0, np.zeros_like(pull)
    pulls, curves = corners(pull), corners(curve) + STEADY
    gain = (pulls**2 / curves).sum(0)
    a, b = np.unravel_index(np.argmax(gain), gain.shape)
    value = pulls[:, a, b] / curves[:, a, b]
    table = np.empty_like(pull)
    table[: a + 1, : b + 1], table[: a + 1, b + 1 :], table[a + 1 :, : b + 1], table[a + 1 :, b + 1 :] = value
    return float(gain[a, b]), table


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 150, pairs: int = 5, pair_cycles: int = 50,
    rate: float = 0.1, depth: int = 2,
) -> AdditiveModel:
    """Cyclic boosting of the tables. Labels are 0 and 1. Without labels every score is 0.5."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) if len(f) else np.zeros(0) for f in features.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(labels):
        return model
    at = model.bins(features)
    total = np.full(len(labels), model.base)

    def pulls():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(cycles):
        for k, table in enumerate(model.single):
            pull, curve = (np.bincount(at[:, k], x, len(table)) for x in pulls())
            step = rate * _shallow_tree(pull, curve, depth)
            table += step
            total += step[at[:, k]]

    def by_pair(a, b):
        shape = len(model.single[a]), len(model.single[b])
        cell = at[:, a] * shape[1] + at[:, b]
        return cell, *(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in pulls())

    gains = {(a, b): _quadrants(*by_pair(a, b)[1:])[0] for a, b in combinations(range(len(cuts)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros((len(model.single[pair[0]]), len(model.single[pair[1]])))
    for _ in range(pair_cycles):
        for (a, b), table in model.pairs.items():
            cell, pull, curve = by_pair(a, b)
            step = rate * _quadrants(pull, curve)[1]
            table += step
            total += step.ravel()[cell]
    return model


#: Labelled texts that training uses, about; beyond it a sample is taken by a hash of the id.
TRAINING_ROWS = 20_000


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> AdditiveModel:
    """A model of ``label_col`` (0 or 1) from the texts that ``labels`` names by id.

    Other labels, null ones among them, are left out, as are labels without a document. ``max_rows`` bounds what
    is sent to the workers and what comes back from them: the features of so many texts. Repeated labels count
    once, and of several texts with one id only one is learned from, however many there are.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("label")
    ).distinct()
    places = 1 << 20
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("__id"), F.lit(places)) < int(share * places))
    texts = docs.select(F.col(f"`{id_col}`").alias("__doc"), F.col(f"`{text_col}`").alias("text")).join(
        F.broadcast(sample), F.col("__doc") == F.col("__id")
    )

    def measured(batches):
        for batch in batches:
            rows = [text_features(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, pa.binary()), batch["label"]], names=["id", "features", "label"])

    schema = texts.select(F.col("__id").alias("id"), F.lit(b"").alias("features"), "label").schema
    measures = texts.select(F.col("__id").alias("id"), "text", "label").mapInArrow(measured, schema)
    rows = measures.groupBy("id", "label").agg(F.min("features").alias("features")).collect()
    rows.sort(key=lambda r: (r["id"], r["label"], bytes(r["features"])))  # reruns fit the same model
    features = np.array([np.frombuffer(r["features"]) for r in rows]).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([r["label"] for r in rows]))


def score_documents(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score", keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text has label 1; null counts as an empty text.

    An input column named like ``score_col`` is replaced. Without ``keep_text`` the text does not
    travel back from the workers, which saves time where only scores are wanted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != score_col.lower()])
    kept = [c for c in source.columns if keep_text or c.lower() != text_col.lower()]

    def scored(batches):
        for batch in batches:
            features = np.array([text_features(t) for t in batch[text_col].to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], pa.array(shared.value.score(features))], names=[*kept, score_col]
            )

    return source.mapInArrow(scored, source.select(*[F.col(f"`{c}`") for c in kept]).schema.add(score_col, DoubleType()))
