"""Fingerprints against sets of shingles, and edited texts against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.llm import fingerprints
from blotter.llm.fingerprints import add_fingerprint, compare_edited, containment, document_fingerprints, likeness, merged
from tests.llm.texts import ODD, prose, table


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(*[words[k:] for k in range(5)])) or ({tuple(words)} if words else set())


@pytest.mark.parametrize("fraction, allowed", [(1.0, 1e-9), (0.25, 0.12)])
def test_likeness_of_sets(spark, fraction, allowed):
    base = prose(1, 2000).split()
    texts = [" ".join(base[a:b]) for a, b in ((0, 2000), (0, 1000), (500, 1500), (1900, 2000), (0, 3))] + ODD
    rows = add_fingerprint(table(spark, texts).select(F.monotonically_increasing_id().alias("k"), "text"), "text", "prints", fraction)
    rows = rows.repartition(1).cache()
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.k") <= F.col("b.k"))
    one, other = F.col("a.prints"), F.col("b.prints")
    both = merged(one, other, fraction)
    found = pairs.select("a.text", F.col("b.text").alias("other"), likeness(one, other).alias("like"), containment(one, both).alias("within"))
    for r in found.collect():
        a, b = shingles(r.text), shingles(r.other)
        if min(len(a), len(b)) > 50 or fraction == 1.0:
            assert abs(r.like - (len(a & b) / len(a | b) if a | b else 1)) <= allowed
        assert r.within == 1 or fraction < 1 and len(a) < 50


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_edited_texts_take_the_next_document(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", rows_per_bucket)
    texts = [prose(k, 3 + 5 * k) for k in range(9)] + ODD
    ids = [10**k if k % 2 else -7 * k for k in range(len(texts))]
    rows = sorted(zip(ids, texts), key=lambda r: -r[0])
    wanted = {}
    for k, (key, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        wanted[key] = (len(text), text[: len(text) - half] + following[:half])
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"next": F.lit(1), "fingerprint": F.lit("kept")})
    assert {r.doc_id: (r.n_chars, r.edited) for r in compare_edited(documents).collect()} == wanted


def test_repeated_and_missing_ids(spark):
    rows = [(5, "b c"), (5, "a b"), (None, "x y"), (None, None)]
    found = compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.edited for r in found) == ["", "a b", "b ", "x a"]
    assert compare_edited(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert len(compare_edited(spark.createDataFrame(rows[2:], "doc_id long, text string")).collect()) == 2


def test_documents_get_digests_and_likeness(spark, sf001):
    rows = document_fingerprints(spark, sf001).collect()
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = sorted(documents, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    prints = {}
    for r in rows:
        text, following = documents[r.doc_id], documents[after[r.doc_id]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.near_next == 1) or text != following
    long = [r for r in rows if r.n_chars > 2000]
    assert sum(r.near_edited > r.near_next or r.near_next > 0.5 for r in long) > 0.98 * len(long)
