"""Small documents with the odd cases that every operator must bear."""

from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, n_words string, kept string, label string"


def documents(spark, rows):
    """A documents table from (doc_id, text, lang, source), with columns whose names operators also use."""
    return spark.createDataFrame([(*row, None, "x", None, "y") for row in rows], COLUMNS)


@pytest.fixture(scope="session")
def odd_rows():
    long_text = " ".join(f"word{i % 977} and{i % 31}" for i in range(60_000))
    return [
        (1, "The quick brown fox jumps over the lazy dog and runs away from it.", "en", "a"),
        (2, None, "en", "a"), (3, "", None, None), (4, " \n\t ", "fr", "b"), (5, "one", None, "b"),
        (6, long_text, "en", None), (7, long_text, "en", "a"), (7, long_text, "en", "a"),
        (8, "café   　 naïve \U0001f44d\U0001f3fd <|endoftext|> \x1c\x85 é", "fr", "a"),
        (None, "a row without a key", "en", "a"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
