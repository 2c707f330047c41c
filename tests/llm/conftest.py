"""Small document tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, ids counting from 0."""

    def build(texts, langs=None, sources=None):
        n = len(texts)
        rows = [(k, t, lang, source, None if t is None else len(t)) for k, t, lang, source in
                zip(range(n), texts, langs or [None] * n, sources or [None] * n)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
