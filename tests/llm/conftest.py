"""Small tables with the rows that real ones hold by accident. All texts, URLs and credentials here are made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "many words in one very long text " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and a column named like one that jobs use inside."""
    rows = [
        (1, "a small text about boats and harbours", "en", "web", 5),
        (1, "a small text about boats and harbours", "en", "web", 5),
        (2, None, None, None, None),
        (3, "", "en", "web", 0),
        (4, "   \n\t ", "en", "books", 3),
        (5, LONG, "en", "books", 1),
        (None, "a text without an id", "en", "web", 4),
        (6, "A small TEXT about boats and harbours", "en", "books", 5),
        (7, "été 日本 𝒳 ▁ \x00 ok", "fr", "web", 9),
    ]
    table = spark.createDataFrame(rows, DOCS)
    return table.selectExpr("*", "'x' as size", "1 as pass", "2 as component", "'y' as best", "3 as taken", "4 as quality_score")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
