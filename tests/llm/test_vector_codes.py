"""Vector codes against plain Python."""

import math
import random

from pyspark.sql import functions as F

from blotter.llm.vector_codes import ENTRIES, PARTS, ROUNDS, SCALE, codebook_digest, compress_vectors, embedding_codes


def plain_codes(rows):
    """Code and error of each (vec_id, vector), and the codebooks, by comparing everything with everything."""
    cut = [[[math.floor(SCALE * x) for x in v[k * len(v) // PARTS : (k + 1) * len(v) // PARTS]] for k in range(PARTS)] for _, v in rows]
    books = [[parts[k] for parts in cut[:ENTRIES]] for k in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(ROUNDS):
        for k in range(PARTS):
            near = [nearest(parts[k], books[k])[1] for parts in cut]
            for e in range(len(books[k])):
                own = [parts[k] for parts, n in zip(cut, near) if n == e]
                if own:
                    books[k][e] = [sum(x) // len(own) for x in zip(*own)]
    found = {}
    for (key, _), parts in zip(rows, cut):
        best = [nearest(parts[k], books[k]) for k in range(PARTS)]
        found[key] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best))
    return found, books


def embeddings(spark, rows):
    """Rows vec_id, embedding, label and columns whose names the job uses itself."""
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return table.withColumns({"code": F.lit("kept"), "error": F.lit(0.5), "vector": F.lit(1), "part": F.create_map(F.lit(1), F.lit(2))})


def test_codes_match_plain_quantization(spark):
    rng = random.Random(4)
    # Few values, so that many parts begin alike, repeat and lie equally near to several entries.
    rows = [(k, [rng.choice([-1.5, -0.25, 0.0, 0.1, 2.0]) for _ in range(24)], k % 3 or None) for k in range(400)]
    rows += [(1000 + k, rows[7][1], 2) for k in range(100)]
    odd = [(-3, None, 1), (-2, [0.5] * 23 + [float("nan")], 1), (-1, [None] + [0.5] * 23, 1), (5000, [1.0] * 8, 1), (5001, [math.inf] * 24, 1)]
    codes, codebooks = compress_vectors(embeddings(spark, rows + odd).repartition(5))
    wanted, books = plain_codes([(key, vector) for key, vector, _ in rows])
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == wanted
    assert [book.tolist() for book in codebooks] == books


def test_few_rows_and_none(spark):
    codes, _ = compress_vectors(embeddings(spark, [(2, [0.25] * 8, None), (2, [0.25] * 8, None)]))
    assert [(r.vec_id, r.code, r.error) for r in codes.collect()] == [(2, "00" * PARTS, 0)] * 2
    for rows in ([], [(1, None, 1)]):
        codes, codebooks = compress_vectors(embeddings(spark, rows))
        assert codes.collect() == [] and codebook_digest(codebooks) == codebook_digest([])


def test_errors_are_summed_over_labels(spark, sf001):
    rows = embedding_codes(spark, sf001).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1
