"""Packing, archives and vector search: round trips and brute force."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.llm.vector_search import Scorer, search_top_k, whole_vectors
from blotter.llm.warc import MAGIC, read_archives, write_archives
from blotter.session import new_work_dir
from tests.llm.texts import  table


def test_archives_round_trip_with_records_inside_payloads(spark):
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", "one"), (2, None, "one"), (3, "http://b", None), (4, "http://c", inner + inner),
             (5, "http://d", MAGIC * 3), (None, "http://e", "é" * 40), (7, "http://f", "\r\n\r\n")]
    path = new_work_dir(spark, "test-warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = read_archives(spark, path, payloads=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wanted = set()
    for number, _, html in pages:
        data = (html or "").encode()
        kind = "revisit" if number == 1 else "response"
        name = "" if number is None else number
        wanted.add((f"<urn:page:{name}>", kind, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()))
    assert {(r.record_id, r.record_type, r.payload_bytes, r.payload_digest) for r in rows} == wanted
    assert len(rows) == len(pages)
    whole = [(html or "").encode() for number, _, html in pages if number != 1]
    assert sorted(bytes(r.payload) for r in rows if r.record_type == "response") == sorted(whole)


def test_older_archives_and_other_files(spark, tmp_path):
    # A small archive of version 1.0, made up for this test.
    record = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = [("warcinfo", "software: x"), ("response", "HTTP/1.1 200 OK\r\n\r\nWARC/1.1 or WARC/1.0?"), ("metadata", "")]
    (tmp_path / "old.warc").write_text("".join(record.format(kind, len(body), body) for kind, body in bodies), newline="")
    rows = read_archives(spark, str(tmp_path), payloads=True).orderBy("offset").collect()
    assert [r.record_type for r in rows] == ["warcinfo", "response", "metadata"]
    assert bytes(rows[1].payload) == b"WARC/1.1 or WARC/1.0?"
    (tmp_path / "page.html").write_text("<html></html>")
    with pytest.raises(ValueError, match="page.html"):
        read_archives(spark, str(tmp_path))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [(k, [float(x) for x in rng.normal(0, 0.2, 8)]) for k in range(300)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (302, None), (303, [None] * 8), (304, [float("nan")] * 8), (None, vectors[1][1])]
    table_ = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    rows = search_top_k(table_, table_.where(F.col("vec_id") % 50 == 0), 4).collect()
    known = {r.vec_id: np.array(r.vector) for r in table_.collect() if r.vec_id is not None}
    wanted = set()
    for q in range(0, 301, 50):
        best = sorted((-int(known[q] @ v), k) for k, v in known.items() if k != q)[:4]
        wanted |= {(q, rank + 1, k, -s) for rank, (s, k) in enumerate(best)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == wanted
    assert search_top_k(table_.limit(0), table_.limit(0)).count() == 0


def test_the_cutoff_saves_scores():
    rng = np.random.default_rng(8)
    # Ten clusters, and components that grow smaller as embeddings' often do.
    centers = rng.normal(0, 300, (10, 32)) * 0.9 ** np.arange(32)
    rows = np.floor(centers[rng.integers(0, 10, 2000)] + rng.normal(0, 20, (2000, 32)))
    ids = np.arange(0, 2000, 50)
    scores = rows @ rows[ids].T
    scores[ids, np.arange(len(ids))] = -np.inf
    first = Scorer(ids, rows[ids], None, 5)
    query, score, _ = first(np.arange(2000), rows)
    cutoffs = np.array([np.sort(score[query == q])[-5] for q in range(len(ids))], float)
    second = Scorer(ids, rows[ids], cutoffs, 5)
    found = second(np.arange(2000), rows)
    assert {(q, v) for q, _, v in found.T.tolist()} == {(q, v) for v, q in np.argwhere(scores >= cutoffs).tolist()}
    assert first.resolved + second.resolved < scores.size / 5
