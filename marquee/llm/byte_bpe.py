"""Byte-level BPE: encode texts to token ids and back.

A rank file lists every token as base64 bytes with its rank, which is also its id. The merges follow
from the ranks. Each text is cut at the places where the split pattern always has a boundary, each
distinct piece is encoded once per worker, and the ids are joined.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from marquee.llm.rows import read, text_slices, with_fields

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode white space, which \s means in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs of non-space with the blank before them; the split pattern never matches across their ends.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG = 1 << 20
_CACHED_PIECES = 400_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte inside a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what is left when only lower ranks may merge."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = min(range(len(joined)), key=joined.__getitem__)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@functools.lru_cache(maxsize=2)
def tokenizer_text(path: str) -> str:
    """The serialised tokenizer of a rank file, to be sent to the workers."""
    ranks = read_ranks(path)
    shown = byte_characters()

    def name(token: bytes) -> str:
        return "".join(map(shown.__getitem__, token))

    merges = [tuple(map(name, _halves(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    vocabulary = {name(t): r for t, r in ranks.items()}
    return Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True)).to_str()


class Encoder:
    """Encodes whole texts; keeps the ids of pieces it has seen."""

    def __init__(self, serialised: str):
        self.model = Tokenizer.from_str(serialised).model
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.shown = byte_characters()
        self.seen: dict[str, tuple[int, ...]] = {}

    def piece(self, piece: str) -> tuple[int, ...]:
        found = self.seen.get(piece)
        if found is None:
            found = tuple(
                token.id
                for word in self.pattern.findall(piece)
                for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.shown))
            )
            if len(self.seen) >= _CACHED_PIECES:
                self.seen.clear()
            if len(piece) < 64:
                self.seen[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + _LONG) if len(text) - start > _LONG else None
            stop = cut.start() if cut else len(text)
            pieces = _PIECES.findall(text, start, stop)
            parts.append(np.fromiter(chain.from_iterable(map(self.piece, pieces)), np.int32))
            start = stop
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


@functools.lru_cache(maxsize=2)
def _encoder(serialised: str) -> Encoder:
    return Encoder(serialised)


@functools.lru_cache(maxsize=2)
def _token_bytes(serialised: str) -> tuple[bytes, ...]:
    vocabulary = json.loads(serialised)["model"]["vocab"]
    byte = {c: b for b, c in byte_characters().items()}
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, rank in vocabulary.items():
        table[rank] = bytes(map(byte.__getitem__, token))
    return tuple(table)


def token_offsets(text: str, token_lengths: np.ndarray) -> np.ndarray:
    """Index of the character in which each token starts.

    Tokens that split a character all point to that character.
    """
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[np.cumsum(token_lengths) - token_lengths].astype(np.int32)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``ids`` (array of token ids) and, if asked for, ``offsets`` (first character per token).

    A null or empty text has no tokens. Strings that look like special tokens are ordinary text.
    Columns of ``docs`` named like the new ones are replaced.
    """
    added = ["ids", *(["offsets"] if offsets else [])]
    docs = docs.drop(*added)
    serialised = tokenizer_text(ranks_path)

    def run(batches):
        encoder = _encoder(serialised)
        lengths = np.array([len(t) for t in _token_bytes(serialised)]) if offsets else None
        for part in text_slices(batches, text):
            texts = [value or "" for value in part.column(text).to_pylist()]
            ids = [encoder.encode(value) for value in texts]
            ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            columns = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))]
            if offsets:
                starts = [token_offsets(t, lengths[i]) for t, i in zip(texts, ids)]
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(starts))))
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    fields = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in added]
    return docs.mapInArrow(run, with_fields(docs, *fields))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for.

    The bytes of a whole row are joined before anyone reads them as UTF-8, so characters split over
    several tokens come back whole. Null ids give no bytes.
    """
    docs = docs.drop("decoded")
    serialised = tokenizer_text(ranks_path)

    def run(batches):
        table = _token_bytes(serialised)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [
                    b"".join(map(table.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b""
                    for row in part.column(ids)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(rows, pa.binary())], [*part.schema.names, "decoded"]
                )

    return docs.mapInArrow(run, with_fields(docs, T.StructField("decoded", T.BinaryType())))


def default_ranks() -> str:
    """The 50k rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and decoded bytes."""
    ranks_path = ranks_path or default_ranks()
    encoded = encode(read(spark, root, "documents").select("doc_id", "text"), ranks_path).drop("text")
    return decode(encoded, ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
