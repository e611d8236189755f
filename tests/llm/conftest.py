"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import pytest
from made_up_texts import odd_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard int"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows of documents with nulls, ties, repeated texts and one repeated row.

    ``size`` and ``shard`` are extra columns named like results of operators.
    """
    rows = [
        (i * 7, text, "en" if i % 3 else None, ["a", "b", None, "é", "a"][i % 5], 1, "x", 1)
        for i, text in enumerate(odd_texts())
    ]
    return rows + [rows[5]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
