"""Small documents for the corpus operators, odd rows among them."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, null and empty ones, a very long one.

    The column `size` clashes with names that the operators add.
    """
    dice = random.Random(4)
    vocabulary = ["".join(dice.choices("abcdefghilmnoprstué", k=dice.randint(2, 8))) for _ in range(500)]
    text = lambda n: " ".join(dice.choices(vocabulary, k=n))
    passage, base = text(60), text(150)
    near = [" ".join(w if dice.random() > 0.01 else "changed" for w in base.split()) for _ in range(12)]
    texts = [base, base, base, *near, *[f"{text(40)} {passage} {text(40)}" for _ in range(6)], *[text(dice.randint(1, 200)) for _ in range(40)]]
    texts += [None, None, "", " ", "!!! 123", "one", text(30_000), "ab " * 500, passage.upper()]
    return [(i, t, ("en", "de", None)[i % 3], ("web", "books", "code", None)[i % 4], None if t is None else len(t), "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)
