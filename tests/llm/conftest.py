"""Small made-up documents that every corpus operator must cope with."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, hash long, spans string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "an ber cor du el fin gar hol im ju".split()
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("\n" if i % 17 == 16 else "") for i, w in enumerate(made)).replace("\n ", "\n")


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, a repeated row, and columns whose names operators might use."""
    texts = {i: prose(i, 60 + 7 * i) for i in range(1, 30)}
    texts |= {30: None, 31: "", 32: " \n\t", 33: "one", 34: texts[5], 35: texts[5], 36: texts[6] + " end", 37: prose(99, 30_000), 38: "ab " * 900}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "k", i, None) for i, t in texts.items()]
    return [*rows, rows[3], (39, texts[7], None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
