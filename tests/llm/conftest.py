"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, fingerprint string, row int, kept boolean"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs; three extra columns bear
    names that the operators use themselves."""

    def build(rows, lang="en", source="web"):
        return spark.createDataFrame([(i, t, lang, source, "own", 7, True) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty and blank texts, a null id, repeated rows and a long word."""
    return documents(
        [(5, None), (6, ""), (7, " \n\t"), (None, "a b c"), (8, "a b c"), (8, "a b c"), (9, "a  b\tc"), (10, "x" * 30_000), (11, "é 日本 " * 3000), (12, "12 34 !")]
    )
