"""Small made-up documents, odd ones included."""

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, ids string, component_id string, kept string"


def words(start: int, n: int) -> str:
    """``n`` different made-up words."""
    return " ".join(f"w{i}" for i in range(start, start + n))


ODD_TEXTS = [
    (1, words(0, 100)),
    (2, words(0, 100)),  # a copy
    (2, words(0, 100)),  # and a repeated row
    (3, words(0, 95) + " " + words(900, 5)),  # an edited copy
    (4, words(200, 100)),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "Two words"),
    (9, "two\tWORDS"),
    (10, words(5_000, 60_000)),
    (11, "x" * 50_000),
    (12, "Ünï 日本 😀 \u2581 <s> a\u0301  b\n\nb\n b"),
    (None, words(0, 100)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and clashing columns."""
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "a", None, "n", "i", "c", "k") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
