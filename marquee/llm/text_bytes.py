"""Vectorised work on many texts at once: one byte buffer, word hashes and window hashes."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = 20240229
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
NEWLINE = 10


def letter_texts(texts: pa.Array) -> pa.Array:
    """Lower-case texts, null as empty."""
    return pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (null: empty) as one byte array and the ``n + 1`` offsets where they start."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``raw_bytes``, with a line end after each text."""
    return raw_bytes(pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "\n", ""))


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(_SEED).integers(0, 2**64, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
    up = np.full(n, _MULTIPLIER)
    down = np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(16, int(n).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry ``i`` covers the first ``i`` bytes, modulo 2**64."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span; equal bytes hash alike wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


@functools.lru_cache(maxsize=1)
def _word_bytes() -> np.ndarray:
    word = np.zeros(256, bool)
    word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return word


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run of letters, digits and non-ASCII bytes."""
    inside = _word_bytes()[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    if len(edges) % 2:
        edges = np.concatenate([edges, [len(data)]])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, span_hashes(prefix_hashes(data), starts, ends)
