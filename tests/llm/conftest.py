"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs; the other columns are made up."""
    def build(rows, lang="en", source="web"):
        full = [(i, text, lang, source, len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
