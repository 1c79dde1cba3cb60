"""Burrows-Wheeler transforms of shards of strings, merged to find the substrings they share.

Each shard sorts its own suffixes once. Merging never compares suffixes again: it starts with the shards one
after another and refines how their suffixes interleave, one more leading byte in each pass, by moving every
suffix to the place of the one that is a byte longer. Where two neighbours part tells their common prefix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.llm.text_bytes import raw_bytes


class Transform(NamedTuple):
    """A shard's suffixes in sorted order; each string ends in a sign of its own below all bytes."""

    before: np.ndarray  # the byte before each suffix plus one, or 0 at the start of a string
    longer: np.ndarray  # place, in this order, of the suffix that is one byte longer
    owner: np.ndarray  # number of the string
    offset: np.ndarray  # where in its string the suffix starts
    strings: int


def transform(strings: pa.Array) -> Transform:
    """Transform of UTF-8 ``strings``, by sorting prefixes of doubling length."""
    data, starts = raw_bytes(strings)
    count, sizes = len(strings), np.diff(starts) + 1
    ends = np.cumsum(sizes) - 1
    signs = np.zeros(len(data) + count, np.uint8)
    inside = np.ones(len(signs), bool)
    inside[ends] = False
    # The byte 255 does not occur in UTF-8.
    signs[inside] = data + np.uint8(1)
    rank = signs.astype(np.int64) + count
    rank[ends] = np.arange(count)
    reach, distinct = 1, 0
    while distinct < len(rank):
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-reach] = rank[reach:]
        known, rank = np.unique(rank * (len(rank) + count + 257) + ahead, return_inverse=True)
        distinct, reach = len(known), reach * 2
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    owner = np.repeat(np.arange(count), sizes)[order]
    offset = order - (ends - sizes + 1)[owner]
    return Transform(signs[order - 1], *(a.astype(np.int32) for a in (rank[order - 1], owner, offset)), count)


def common_prefixes(shards: list[Transform], length: int) -> np.ndarray:
    """Merge ``shards``: all suffixes whose first ``length`` bytes begin another suffix too.

    They come in sorted order, numbered through all shards. A suffix that has become unique has its final
    place, and so has every longer one behind it; later passes only move the others.
    """
    base = np.cumsum([0] + [len(s.before) for s in shards])
    longer = np.concatenate([s.longer + b for s, b in zip(shards, base)])
    before = np.concatenate([s.before for s in shards]).astype(np.uint16)
    # Two bytes a pass halve the passes. Nothing stands before the start of a string.
    two = np.where((before > 0) & (before[longer] > 0), before[longer] << np.uint16(8) | before, 0)
    passes = [(two, longer[longer])] * (length // 2) + [(before, longer)] * (length % 2)
    merged, group = np.arange(len(before)), np.zeros(len(before), np.int32)
    for signs, places in passes:
        sign = signs[merged]
        inner = np.flatnonzero(sign)
        sign = sign[inner]
        move = np.argsort(sign, kind="stable")
        sign, move = sign[move], inner[move]
        merged, group = places[merged[move]], group[move]
        apart = np.ones(len(merged) + 1, bool)
        apart[1:-1] = (group[1:] != group[:-1]) | (sign[1:] != sign[:-1])
        shared = np.flatnonzero(~(apart[1:] & apart[:-1]))
        merged, group = merged[shared], np.cumsum(apart[:-1], dtype=np.int32)[shared]
    return merged


def repeated_strings(shards: list[Transform], length: int) -> tuple[np.ndarray, np.ndarray]:
    """String number, through all shards, and offset of every ``length`` bytes that occur more than once."""
    again = common_prefixes(shards, length)
    first = np.cumsum([0] + [s.strings for s in shards])
    owner = np.concatenate([s.owner + f for s, f in zip(shards, first)])[again]
    offset = np.concatenate([s.offset for s in shards])[again]
    order = np.lexsort((offset, owner))
    return owner[order], offset[order]
