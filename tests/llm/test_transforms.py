"""Merged Burrows-Wheeler transforms against a count of all substrings."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.transforms import repeated_strings, transform


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab\0ü", max_size=25), min_size=1, max_size=12), st.integers(1, 9), st.integers(1, 5))
def test_repeated_strings_match_brute_force(texts, length, per_shard):
    raw = [t.encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    expected = [(k, i) for k, b in enumerate(raw) for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1]
    shards = [transform(pa.array(raw[i:i + per_shard], pa.binary())) for i in range(0, len(raw), per_shard)]
    owner, offset = repeated_strings(shards, length)
    assert list(zip(owner.tolist(), offset.tolist())) == expected
