from __future__ import annotations

import pytest

# Texts made up for the tests: nulls, blanks, ties, copies, other scripts and a long one.
ODD_TEXTS = [
    None, "", " \t\n", "one", "one two three", "One  two\tthree", "one two three ", "naïve café 😀 ß",
    "a b c d e f g h i j k l m n o p", "x a b c d e f g h i j k l m n o p y", "a b c d e f g h i j k l m n o p",
    "word " * 5_000, "z" * 50_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, a repeated row and columns whose names operators use themselves."""
    rows = [(i, text, "en", None if i % 3 else "s", 1, 2) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "one two three", "en", "s", 1, 2), (99, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key_a int, family int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
