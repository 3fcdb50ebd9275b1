"""Small corpora with the oddities that every corpus operator has to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, _hits int, text_hash int"


def prose(rng: random.Random, n: int) -> str:
    """Invented words and line ends, made up for the tests."""
    return "".join(
        "".join(rng.choice(["ka", "to", "ri", "né", "Su", "ol"]) for _ in range(rng.randint(1, 3)))
        + rng.choice([" ", " ", " ", ", ", "\n"])
        for _ in range(n)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, and columns with clashing names."""
    rng = random.Random(5)
    base = prose(rng, 300)
    texts = [None, "", "   \n\n ", "one", "?!", base, base, base + " more words", "x" * 300_000,
             prose(rng, 20_000), base[:700] + prose(rng, 50), "a\nb\nc\nd", "z\nb\nc\nd\ne"]
    rows = [(i, t, "en", "own", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, base, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
