"""Small tables that the tests build, with odd rows in them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    """Made-up words, so that two sentences have hardly a word in common."""
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: NULL, empty, blank, repeated, very long and near-duplicate texts."""
    rng = random.Random(5)
    base = sentence(rng, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    far = [w if i % 4 else "other" + str(i) for i, w in enumerate(base)]
    texts = [None, "", "  \n ", "One two", "one TWO", " ".join(base), " ".join(near), " ".join(far), "É é", "é É"]
    rows = [(i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(texts)]
    rows += [(5, " ".join(base), "en", "s0", 1), (None, "One two", None, None, None), (None, None, None, None, None)]
    return rows + [(20, sentence(rng, 30_000), "en", "s1", 1), (21, "x" * 3000, "en", "s1", 1)]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
