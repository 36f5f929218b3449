"""Small tables of texts for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string, n_lines string"


@pytest.fixture(scope="session")
def texts():
    """Invented texts by id: long, short, empty, null, repeated, with odd white space and characters."""
    dice = random.Random(7)
    letters = ["ba", "ko", "mi", "Zu", "é", "ñor", "tal", "rem", "#x", "12"]

    def words(n):
        return " ".join("".join(dice.choices(letters, k=3)) for _ in range(n))

    shared = words(60)
    found = {i: "\n".join(words(dice.randint(1, 30)) for _ in range(dice.randint(1, 8))) for i in range(60)}
    found |= {i: f"{words(20)}\n{shared}\n{words(15)}" for i in range(60, 72)}
    found |= {i: found[3] for i in range(72, 78)}
    found |= {80: None, 81: "", 82: " \t\n\x0b\x0c\r ", 83: "one", 84: words(5000), 85: "a " * 300, 86: "  x\x00y \U0001F600 <|endoftext|>z", 87: "  Same LINE \n\nsame line"}
    return found


@pytest.fixture()
def docs(spark, texts):
    """The texts as a table with two more columns whose names clash with results, and one row twice."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "own", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
