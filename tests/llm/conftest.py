"""Made-up documents with the odd cases every corpus operator must handle."""

import pytest

# Invented texts: empty, NULL, copies, near copies, repeated lines and one very long text.
WORDS = [f"word{i}" for i in range(60)]
TEXTS = [
    None, "", "   \n ", "one", "two words", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:59] + ["other"]),
    "a b c d e f g h i j " * 5, "same line\nsame line\n\nsame line\nlast", "#tag *** $5 & <b> | 100%",
    "É ünï çôdé x y 漢字 😀 " * 8, "long text " * 30_000, "THE Same\tText\x0bhere\r\n", "the same text here",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with an extra column whose name operators might use themselves."""
    rows = [(i, text, "en", ["a", "b", None][i % 3], i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, count long")
