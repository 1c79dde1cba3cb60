"""What the stages of a corpus pipeline leave alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm import language, mixing, near_copies, repeats

STAGES = [language.known_language_documents, near_copies.without_near_copies, repeats.without_repeats, mixing.mixed_documents]
# Names that the stages give to their working columns.
CLASHING = ["score", "lang_pred", "kept", "n_bytes", "n_removed", "n_spans", "_file", "_index", "copies", "node", "_letters", "_spans"]


@pytest.mark.parametrize("apply", STAGES)
def test_columns_of_the_caller_come_back_unchanged(spark, documents, apply):
    texts = [(i, f"document {i} tells of {' '.join(str(i * j) for j in range(30))}") for i in range(12)]
    docs = documents(texts).withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in CLASHING})
    got = apply(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in CLASHING)
