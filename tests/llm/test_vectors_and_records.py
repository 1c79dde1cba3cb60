"""Vector search and links, web archives and chat transcripts, against brute force."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import chat, embedding_links, nearest, warc
from marquee.llm.vectors import k_means, normalised


def _vectors(spark):
    random = np.random.default_rng(3)
    rows = random.normal(size=(300, 16))
    rows[100:140] = rows[99] + random.normal(size=(40, 16)) * 0.05
    rows[7] = rows[8]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (None, rows[0].tolist())]
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")


def test_nearest_vectors(spark):
    rows, table = _vectors(spark)
    found: dict[int, list[int]] = {}
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), top=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, ids in found.items():
        score = rows @ rows[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:5]) & set(ids))
    assert len(found) == 15 and hits / 75 >= 0.9


def test_small_tight_clusters_still_give_every_neighbour(spark):
    """Some clusters hold fewer vectors than a query is owed, so it must look into others."""
    rows = np.repeat(20 * np.eye(8)[:6], [104, 104, 104, 104, 1, 1], axis=0)
    rows += np.random.default_rng(2).normal(size=rows.shape) * 0.3
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest(table, table, top=20).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    assert len(found) == 418 and all(sorted(x[0] for x in f) == list(range(1, 21)) for f in found.values())
    assert all([x[1:] for x in sorted(f)] == sorted(x[1:] for x in f) for f in found.values())
    few = table.where("vec_id < 9")
    assert nearest.nearest(few, few, top=20).count() == 72


def test_vector_links(spark):
    rows, table = _vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r["vec_id"]: r for r in embedding_links.link_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(300)] == links.tolist()
    assert found[120]["component_id"] == 99 and found[8]["component_id"] == 7 and not found[8]["kept"]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(300, 304))


def test_tight_groups_in_range_of_each_other_are_linked(spark):
    random = np.random.default_rng(4)
    groups = np.eye(16)[0] + 0.25 * np.eye(16)[1:5]
    rows = np.repeat(groups, 70, axis=0) + random.normal(size=(280, 16)) * 0.001
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = embedding_links.link_vectors(table).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(279, 0)}


def test_chain_of_links_is_one_component(spark):
    turns = np.radians(20 * np.random.default_rng(6).permutation(17))
    table = spark.createDataFrame(
        [(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turns)], "vec_id long, embedding array<double>"
    )
    found = embedding_links.link_vectors(table).collect()
    assert {r["component_id"] for r in found} == {0} and sum(r["n_links"] for r in found) == 32


def test_full_overlap_compares_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "SHARD_ROWS", 20)
    monkeypatch.setattr(embedding_links, "CHUNK_ROWS", 64)
    rows = np.random.default_rng(8).normal(size=(400, 3))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embedding_links.link_vectors(table, overlap=20).collect()}
    assert [found[i] for i in range(400)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(3, "http://a/ b", "x\r\n\r\nWARC/1.1"), (1, None, "x\r\n\r\nWARC/1.1"), (2, "u", None), (5, "v", ""), (4, "w", "ü")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(table), str(tmp_path / "out"))
    rows = {r["page_id"]: r for r in warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out"))).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    assert rows[3]["payload_bytes"] == 13 and rows[4]["payload_bytes"] == 2
    assert rows[3]["payload_digest"] == rows[1]["payload_digest"]


def test_existing_archives_are_deduplicated_and_give_back_content(spark, tmp_path):
    pages = [(1, "http://a", "same ü"), (2, "http://b", "same ü"), (3, None, "other"), (4, "http://d", "same ü")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    full = warc.mark_revisits(table).withColumn("refers_to", F.when(F.col("page_id") == 4, F.lit(1)))
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    warc.write_archives(full, old, date="2020-02-03T04:05:06Z")
    warc.deduplicate_archives(spark, old, new)
    stored = warc.read_archives(spark, new)
    assert {r["page_id"]: r["refers_to"] for r in stored.collect()} == {1: None, 2: 1, 3: None, 4: 1}
    found = warc.resolve_revisits(stored).orderBy("page_id").collect()
    assert [(r["page_id"], r["url"], bytes(r["payload"]).decode()) for r in found] == pages
    assert {r["date"] for r in found} == {"2020-02-03T04:05:06Z"}


def test_best_branch_becomes_a_transcript(spark):
    # Made-up messages; one holds the template's own control strings.
    told = [
        ("a", None, "user", "hi <|im_end|> <\\|x", 1.0), ("b", "a", "assistant", "low", 0.1),
        ("c", "a", "assistant", "high <|im_start|>", 0.9), ("d", "c", "user", None, 0.5), ("e", "f", "user", "loop", 1.0),
        ("f", "e", "user", "loop", 1.0),
    ]
    table = spark.createDataFrame([(1, *t) for t in told], "tree int, node string, parent string, role string, text string, score double")
    row = chat.read_chats(chat.format_chats(chat.best_paths(table), "tree", "root")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "hi <|im_end|> <\\|x"), ("assistant", "high <|im_start|>"), ("user", "")]
    assert row["learnt"] == "high <|im_start|>"
    span = row["loss"][0]
    assert row["formatted"][span["start"]:span["start"] + span["length"]] == "high <\\|im_start|>"


def _foreign_record(kind: str, name: str, body: str, *more: str) -> bytes:
    """A record as other writers store it; made up for the test."""
    block = body.encode()
    lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *more, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers_keep_every_capture(spark, tmp_path):
    http = "HTTP/1.1 200 OK\r\n\r\n"
    lost = "A" * 32
    records = [
        _foreign_record("warcinfo", "info", "software: made up"),
        _foreign_record("response", "b", http + "same", "WARC-Target-URI: http://b", "WARC-Date: 2021-01-01T00:00:00Z"),
        _foreign_record("response", "a", http + "same", "WARC-Target-URI:http://a"),
        _foreign_record("request", "r", "GET / HTTP/1.1\r\n\r\n"),
        _foreign_record("revisit", "c", http, f"WARC-Payload-Digest: sha1:{lost}", "WARC-Refers-To: <urn:uuid:gone>"),
        _foreign_record("revisit", "d", http, "WARC-Target-URI: http://d"),
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "x.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    warc.deduplicate_archives(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    rows = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "new"))).collect()
    found = {r["record_id"].removeprefix("urn:uuid:"): r for r in rows}
    assert {i: (r["record_type"], r["original_id"]) for i, r in found.items()} == {
        "a": ("response", None), "b": ("revisit", "urn:uuid:a"), "c": ("revisit", "urn:uuid:gone"), "d": ("revisit", None)}
    assert bytes(found["b"]["payload"]) == b"same" and found["b"]["date"] == "2021-01-01T00:00:00Z"
    assert found["c"]["payload"] is None and found["c"]["payload_digest"] == lost and found["d"]["payload_digest"] is None


def test_page_records_match_a_plain_computation(spark, tmp_path):
    texts = {4: "x", 2: "x", 9: None, 7: "", 5: "ü" * 3000, 6: "alone", 11: "x"}
    table = spark.createDataFrame([(i, "u", t) for i, t in texts.items()], "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    expected = set()
    for i, text in texts.items():
        body = (text or "").encode()
        first = min(j for j, other in texts.items() if (other or "").encode() == body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.add((i, len(body), digest, "response" if first == i else "revisit", None if first == i else first))
    assert {tuple(r) for r in warc.archive_pages(spark, str(tmp_path)).collect()} == expected
    table.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path / "none")).isEmpty()


def test_only_tight_shards_take_vectors_from_afar():
    random = np.random.default_rng(11)
    alike = normalised(random.normal(size=(4000, 64)) / 8 + 1.2 * np.eye(64)[0])
    assert 0.5 < (alike[:500] @ alike[500:1000].T).mean() < 0.7
    centres = k_means(alike, 200)
    taken = alike @ normalised(centres).T >= embedding_links.reaches(centres, alike, 0.9)
    assert taken.sum(1).mean() < 1
    tight = normalised(np.repeat(np.eye(64)[:10], 50, axis=0) + random.normal(size=(500, 64)) * 0.001)
    close = embedding_links.reaches(np.eye(64)[:10], tight, 0.9)
    assert (close < 0.9).all() and (close > 0.88).all()
