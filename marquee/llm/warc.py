"""Deduplicated web archives: equal payloads are stored once and other captures revisit them.

Captures are grouped by payload digest, the capture with the smallest page id of each payload is
written as a full response and every other one as a revisit record that names it. The archives are
ordinary gzipped WARC files. Reading them back resolves each revisit to the content of its response.
Archives that exist already, whoever wrote them, can be deduplicated in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.rows import read, stage
from marquee.session import new_run_dir

_EOL = "\r\n"
_RECORD_ID = "urn:page:"
# Characters of a base-32 number in Spark's conv() and those of RFC 4648, in the same order.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORDS_PER_FILE = 20_000
# Bytes of payload after which a reader hands on its records.
_BATCH_BYTES = 4 << 20
_UNKNOWN = "urn:unknown"
_FIELDS = {
    "record_id": ("string", pa.string()), "original_id": ("string", pa.string()),
    "page_id": ("long", pa.int64()), "record_type": ("string", pa.string()), "refers_to": ("long", pa.int64()),
    "payload_bytes": ("long", pa.int64()), "payload_digest": ("string", pa.string()), "url": ("string", pa.string()),
    "date": ("string", pa.string()), "payload": ("binary", pa.binary()),
}


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: eight characters from every ten hex digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), _DIGITS, _RFC4648)


def mark_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html") -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``refers_to`` to captures.

    ``refers_to`` is the smallest page id with the same payload, or null for that capture itself.
    Null payloads count as empty. Captures that repeat both payload and smallest id are responses
    too, as are captures whose payload only occurs without an id. Only digests that occur more than
    once take part in the join, and ids are reduced per digest before the shuffle.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    added = ["payload_digest", "payload_bytes", "refers_to"]
    captures = pages.drop(*added).withColumns(
        {"payload_digest": sha1_base32(body), "payload_bytes": F.length(body).cast("long")}
    )
    originals = (
        captures.groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(page_id).alias("_original"))
        .where("_copies > 1")
    )
    joined = captures.join(originals, F.col("payload_digest") == F.col("_digest"), "left")
    other = ~F.col(page_id).eqNullSafe(F.col("_original"))
    return joined.withColumn("refers_to", F.when(other, F.col("_original"))).drop(*originals.columns)


def _record(page_id: Column, url: Column, payload: Column, date: Column, scheme: str) -> Column:
    """Text of one WARC record without the two line ends that close it; ``scheme`` precedes every id."""
    target = F.regexp_replace(F.coalesce(url, F.lit(_UNKNOWN)), r"[\s\p{Cntrl}]", "%20")
    name = F.coalesce(page_id.cast("string"), F.lit("null"))
    revisit = F.col("refers_to").isNotNull()
    http = F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}{_EOL}")
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce(payload.cast("string"), F.lit(""))))
    original = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_EOL}"),
        F.lit(f"WARC-Refers-To: <{scheme}"), F.col("refers_to").cast("string"), F.lit(f">{_EOL}"),
    )
    return F.concat(
        F.lit(f"WARC/1.1{_EOL}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_EOL}WARC-Record-ID: <{scheme}"), name,
        F.lit(f">{_EOL}WARC-Date: "), date, F.lit(f"{_EOL}WARC-Target-URI: "), target,
        F.coalesce(F.concat(F.lit(f"{_EOL}WARC-Payload-Digest: sha1:"), "payload_digest"), F.lit("")), F.lit(_EOL),
        F.when(revisit, original).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{_EOL}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(_EOL + _EOL), block,
    )


def write_archives(
    marked: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
    date: str | Column = "1970-01-01T00:00:00Z",
) -> None:
    """Write marked captures (see ``mark_revisits``) as gzipped WARC files into the folder ``path``.

    Ids that are strings are complete record ids. A record ends with two line ends, which is the separator
    that the text writer puts after a row.
    """
    scheme = "" if marked.schema[page_id].dataType.typeName() == "string" else _RECORD_ID
    record = _record(F.col(page_id), F.col(url), F.col(payload), date if isinstance(date, Column) else F.lit(date), scheme)
    marked.select(record.alias("value")).write.option("lineSep", _EOL * 2).option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    ).option("compression", "gzip").text(path)


def _parse(stream) -> tuple[dict[str, str], bytes] | None:
    """Headers (names in lower case) and block of the next record of a binary stream."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        key, _, value = line.decode(errors="replace").partition(":")
        headers[key.lower()] = value.strip()
    block = stream.read(int(headers["content-length"]))
    stream.read(4)
    return headers, block


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(rf"{_RECORD_ID}(-?\d+)", record_id or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in ``path``; size and digest come from the stored payloads.

    A revisit has no payload of its own: payload and size are null and its digest is the one it names, or
    null. ``record_id`` and ``original_id`` are the ids as stored; ``page_id`` and ``refers_to`` are null where
    these are not ids of pages. Records that hold no capture, such as ``warcinfo``, are passed over.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def run(batches):
        import gzip

        def batch_of(rows):
            arrays = [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), _FIELDS.values())]
            return pa.RecordBatch.from_arrays(arrays, list(_FIELDS))

        for batch in batches:
            for content in batch.column("content"):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))
                rows, held = [], 0
                while record := _parse(stream):
                    headers, block = record
                    kind = headers["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    payload = block.partition(b"\r\n\r\n")[2]
                    revisit = kind == "revisit"
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if not revisit:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    own, original, url = (
                        None if value == _UNKNOWN else value for value in (
                            (headers.get(name) or _UNKNOWN).strip("<>")
                            for name in ("warc-record-id", "warc-refers-to", "warc-target-uri")))
                    rows.append((
                        own, original, _page_id(own), kind, _page_id(original), None if revisit else len(payload), digest,
                        url, headers.get("warc-date"), None if revisit else payload,
                    ))
                    held += len(payload)
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(run, ", ".join(f"{name} {kind}" for name, (kind, _) in _FIELDS.items()))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload, and its size, of a response with the digest that it names.

    Both stay null where ``records`` have no such response. ``payload`` may be left out of ``records``.
    """
    given = [c for c in ("payload_bytes", "payload") if c in records.columns]
    responses = F.col("record_type") == "response"
    contents = records.where(responses).groupBy(F.col("payload_digest").alias("_digest")).agg(
        *[F.first(c).alias(f"_{c}") for c in given])
    revisits = records.where(~responses).join(contents, F.col("payload_digest") == F.col("_digest"), "left")
    return records.where(responses).unionByName(
        revisits.withColumns({c: F.col(f"_{c}") for c in given}).drop(*contents.columns))


def deduplicate_archives(spark: SparkSession, source: str, path: str) -> None:
    """Write the captures of the archives in ``source`` into the folder ``path``, equal payloads once.

    Of captures with equal payloads the one with the smallest record id keeps it. Revisits of responses that
    are in none of the archives stay revisits of these. Headers are written anew, with the captures' own ids,
    addresses and dates; captures without an id or a date get a placeholder.
    """
    captures = stage(resolve_revisits(read_archives(spark, source)), "captures").drop("refers_to")
    here = F.col("payload").isNotNull()
    marked = mark_revisits(captures.where(here), "record_id", "payload")
    elsewhere = captures.where(~here).withColumn("refers_to", F.coalesce("original_id", F.lit(_UNKNOWN)))
    date = F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))
    write_archives(marked.unionByName(elsewhere), path, "record_id", payload="payload", date=date)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as deduplicated archives, read them back and report every record."""
    path = new_run_dir(spark, "archives")
    write_archives(mark_revisits(read(spark, root, "pages").select("page_id", "url", "html")), path)
    records = stage(read_archives(spark, path).drop("payload"), "archive_records")
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
