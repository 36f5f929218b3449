"""Document quality by weak supervision: rules vote or abstain, their accuracies weigh the votes.

No rule decides alone. Each looks at one statistic of a text and votes good, bad
or not at all. How far a rule can be trusted is not set by hand: expectation
maximisation finds the accuracies, and the share of good documents, that best
explain how the rules agree over the whole corpus. A document's votes then give
its probability of being good.

All of it is built from Spark's own functions. The corpus is summed up as the number of
documents for each pattern of votes, at most 3 to the number of rules, and the
estimation runs over those counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import GAP, WORD, let

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_symbol_runs", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
    "n_stutters", "n_distinct",
)
#: Words of a text among which different ones are counted.
STRETCH = 500
_OF_WORDS = ("n_words", "n_repeat_words", "n_stutters", "n_distinct")
_OF_LINES = ("n_lines", "n_dup_lines")


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in ``words``.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; a text of n words takes n log n steps.
    """
    def positions(sorted_windows):
        return F.sort_array(F.array_compact(F.transform(
            sorted_windows,
            lambda x, i: F.when(
                F.coalesce(x["h"] == F.get(sorted_windows, i - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(sorted_windows, i + 1)["h"], F.lit(False)),
                x["i"],
            ),
        )))

    def covered(starts):  # each window adds the words up to the next window, 3 at most
        steps = F.transform(starts, lambda s, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), s - F.get(starts, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(hashes):
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(marked, positions), covered)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, repeated))


def _source(name: str) -> Column:
    return F.col(f"__words.{name}" if name in _OF_WORDS else f"__lines.{name}" if name in _OF_LINES else name)


def text_statistics(docs: DataFrame, text_col: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and one long column for each name in ``STATISTICS``; null texts count as empty.

    n_words, word_chars   words, and code points in them
    n_symbols             characters of ``#*$%&|<>``
    n_symbol_runs         runs of those characters
    n_lines, n_dup_lines  lines with a word, and those equal to an earlier line
    n_repeat_words        words in 3-word windows that the text holds twice or more
    n_capitals            capitals A to Z
    n_stutters            words equal to the word before
    n_distinct            different words, counted anew every ``STRETCH`` words, since words recur in any long text
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_words(words):
        return F.struct(
            F.size(words).alias("n_words"),
            _repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False)))).alias("n_stutters"),
            F.size(F.array_distinct(F.transform(words, lambda w, i: F.xxhash64(w, F.floor(i / STRETCH))))).alias("n_distinct"),
        )

    def of_lines(lines):
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    words = F.array_remove(F.split(text, GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    return docs.select(
        *[F.col(f"`{c}`") for c in keep],
        let(words, of_words).alias("__words"),
        let(lines, of_lines).alias("__lines"),
        F.length(F.regexp_replace(text, GAP, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]+")).alias("n_symbol_runs"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
    ).select(
        *[F.col(f"`{c}`") for c in keep],
        *[_source(c).cast("long").alias(c) for c in STATISTICS],
    )


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is above ``bad``, good where it is at most ``good``, and abstains between or on null."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.value > self.bad, -1).when(self.value <= self.good, 1).otherwise(0)


def default_rules() -> list[Rule]:
    """Two or more rules look at each fault from different sides; where they agree, the estimation learns to trust them."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return [
        Rule("symbols", share("n_symbols", "n_words"), 0.02, 0.1),
        Rule("words with symbols", share("n_symbol_runs", "n_words"), 0.02, 0.1),
        Rule("repeated phrases", share("n_repeat_words", "n_words"), 0.1, 0.3),
        Rule("repeated lines", share("n_dup_lines", "n_lines"), 0.05, 0.3),
        Rule("capitals", share("n_capitals", "word_chars"), 0.1, 0.4),
        Rule("stutter", share("n_stutters", "n_words"), 0.05, 0.25),
        Rule("few different words", 1 - share("n_distinct", "n_words"), 0.4, 0.48),
        Rule("word length", F.abs(share("word_chars", "n_words") - 5.5), 1.5, 3.5),
    ]


@dataclass(frozen=True)
class Accuracies:
    """Share of good documents, and for each rule how often its vote is right on good and on bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        total = math.log(self.good_share / (1 - self.good_share))
        for vote, good, bad in zip(votes, self.on_good, self.on_bad):
            if vote:
                total += math.log(good / (1 - bad)) if vote > 0 else math.log((1 - good) / bad)
        return total


def estimate_accuracies(counts: dict[tuple[int, ...], int], rules: int, steps: int = 100) -> Accuracies:
    """Expectation maximisation over the number of documents with each pattern of votes.

    A bad document mostly has one fault of several, so a rule overlooks many bad
    documents while it seldom blames a good one. The start says so, and the limits
    keep it true: a rule is right on at least 4 of 5 good documents it votes on, on
    1 of 20 bad ones, and never always. "Good" and "bad" can thus not change places.
    """
    def held(value: float, low: float) -> float:
        return min(0.995, max(low, value))

    now = Accuracies(0.8, (0.95,) * rules, (0.5,) * rules)
    for _ in range(steps if counts else 0):
        good_mass = total = 0.0
        right_good, all_good, right_bad, all_bad = ([1.0] * rules for _ in range(4))
        for votes, n in counts.items():
            good = n / (1 + math.exp(-now.log_odds(votes)))
            good_mass, total = good_mass + good, total + n
            for r, vote in enumerate(votes):
                if vote:
                    all_good[r] += good
                    all_bad[r] += n - good
                    if vote > 0:
                        right_good[r] += good
                    else:
                        right_bad[r] += n - good
        now = Accuracies(
            held(good_mass / total, 0.005),
            tuple(held(a / b, 0.8) for a, b in zip(right_good, all_good)),
            tuple(held(a / b, 0.05) for a, b in zip(right_bad, all_bad)),
        )
    return now


def judge_quality(statistics: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``statistics`` with ``quality``, the probability that a document is good given its votes.

    Reads the statistics twice: once to count patterns of votes, once to weigh
    them. Store them first if they are costly. A document on which every rule
    abstains gets the share of good documents. An empty table gives an empty result.
    """
    rules = rules or default_rules()
    votes = [rule.vote().cast("int") for rule in rules]
    patterns = statistics.groupBy(F.array(*votes).alias("votes")).count().collect()
    now = estimate_accuracies({tuple(r["votes"]): r["count"] for r in patterns}, len(rules))
    odds = F.lit(math.log(now.good_share / (1 - now.good_share)))
    for vote, good, bad in zip(votes, now.on_good, now.on_bad):
        odds = odds + F.when(vote == 1, math.log(good / (1 - bad))).when(vote == -1, math.log((1 - good) / bad)).otherwise(0.0)
    return statistics.withColumn("quality", 1 / (1 + F.exp(-odds)))
