"""Small invented documents with odd rows: nulls, blanks, repeated rows and ids, one very long text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = {"en": ["the", "ing", "and", "er", "wh", "sh", "tion"], "fr": ["eau", "oi", "é", "que", "è", "ment", "ou"]}


def prose(lang: str, words: int, seed: int) -> str:
    """Made-up words of the language's syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


ODD = [
    (100, None, "en"), (101, "", "en"), (102, " \n\t ", None), (103, "1234 !! 56", "en"), (104, "x" * 70_000, "en"),
    (105, prose("en", 12, 5), None), (105, prose("en", 12, 5), None), (106, "é  漢字 🙂\x85 <|endoftext|>", None), (None, prose("fr", 80, 6), "fr"),
]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rows = [(i, prose(lang, 60 + i, i), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    return rows + ODD


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with extra columns whose names the operators use themselves."""
    docs = spark.createDataFrame(odd_rows, "doc_id bigint, text string, lang string").repartition(3)
    return docs.select("*", *(F.lit(7).alias(c) for c in ("kept", "id", "score", "length", "secrets", "component_id", "row")))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")
