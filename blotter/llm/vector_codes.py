"""Short codes for vectors: product quantization in whole numbers, assigned along a trie.

Vectors are cut into parts, and a part's code is the nearest entry of the
codebook at its position. Only distinct parts, with their numbers, take part in
learning. In lexicographic order they are the leaves of a trie over their
components. A depth-first traversal keeps the distances to all entries that the
path has added up so far, so parts that begin alike share that sum. A leaf takes
the nearest entry and adds its components to it as often as the part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import discard, stored
from blotter.llm.vector_search import whole_vectors

PARTS = 8
#: Entries of a codebook; a code shows each in two hexadecimal digits.
ENTRIES = 16
ROUNDS = 6
#: A component x counts as floor(SCALE * x).
SCALE = 4096
#: Leaves that are traversed at once.
_LEAVES = 1 << 14


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the first of equally near ones) and its squared distance.

    Both hold whole numbers in rows. parts may have any order, but parts that
    begin alike share work only where they are neighbours.
    """
    depth = parts.shape[1]
    code, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    # Distances of the last leaf's path, at each depth; the next run continues from there.
    path = np.zeros((depth + 1, 1, len(entries)), np.int64)
    before = None
    for at in range(0, len(parts), _LEAVES):
        leaves = parts[at : at + _LEAVES]
        changed = np.ones(leaves.shape, bool)
        changed[1:] = leaves[1:] != leaves[:-1]
        if before is not None:
            changed[0] = leaves[0] != before
        branches = np.logical_or.accumulate(changed, axis=1)
        node, sums = np.zeros(len(leaves), np.int64), path[0]
        for k in range(depth):
            new = np.flatnonzero(branches[:, k])
            steps = leaves[new, k, None] - entries[:, k]
            sums = np.concatenate([path[k + 1], sums[node[new]] + steps * steps])
            path[k + 1] = sums[-1:]
            node = np.cumsum(branches[:, k])
        best = sums.argmin(1)
        code[at : at + _LEAVES] = best[node]
        distance[at : at + _LEAVES] = sums[np.arange(len(sums)), best][node]
        before = leaves[-1]
    return code, distance


def _edges(width: int) -> list[int]:
    """Where the parts of a vector begin, and where the last one ends."""
    return [k * width // PARTS for k in range(PARTS + 1)]


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and the number of each row among them."""
    order = np.lexsort(rows.T[::-1]) if rows.shape[1] else np.arange(len(rows))
    ordered = rows[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(1)][: len(rows)]
    number = np.empty(len(rows), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], number


def _distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """Rows (part, components, n): every distinct part at its position, neighbours together."""
    edges = _edges(width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("vector"), width)
            for part, (begin, end) in enumerate(zip(edges, edges[1:])):
                distinct, number = _distinct(rows[:, begin:end])
                starts = np.arange(len(distinct) + 1, dtype=np.int32) * (end - begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(distinct), part)), pa.ListArray.from_arrays(starts, pa.array(distinct.ravel())),
                     pa.array(np.bincount(number, minlength=len(distinct)))],
                    names=["part", "components", "n"],
                )

    counted = stored(vectors.mapInArrow(cut, "part long, components array<long>, n long").groupBy("part", "components").agg(F.sum("n").alias("n")))
    return stored(counted.repartitionByRange("part", "components").sortWithinPartitions("part", "components"))


def _next_entries(parts: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry is the rounded-down mean of the parts nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, n = (batch.column(k).to_numpy() for k in ("part", "n"))
            for part in np.unique(number):
                own, entries = np.flatnonzero(number == part), codebooks[part]
                rows = _rows(batch.column("components").take(pa.array(own)), entries.shape[1])
                code, _ = nearest_entries(rows, entries)
                total = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
                np.add.at(total, code, np.c_[n[own], rows * n[own, None]])
                entry, place = np.indices(total.shape)
                columns = (np.full(total.size, part), entry.ravel(), place.ravel(), total.ravel())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["part", "entry", "place", "total"])

    sums = parts.mapInArrow(add, "part long, entry long, place long, total long")
    totals = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in codebooks]
    # One row for each number in the codebooks.
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.part][row.entry, row.place] = row.total
    return [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), book) for t, book in zip(totals, codebooks)]


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """A codebook (entry, component) for each part of the vectors, learned from all of them.

    vectors has vec_id and vector (whole numbers, all of one length). The first
    entries are the parts of the ENTRIES rows with the smallest vec_id; fewer rows
    make fewer entries. An entry that is nearest to no part stays as it is.
    Without rows the codebooks are empty.
    """
    first = vectors.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return [np.zeros((0, 0), np.int64)] * PARTS
    width = len(first[0])
    edges, rows = _edges(width), _rows(first, width)
    codebooks = [rows[:, a:b] for a, b in zip(edges, edges[1:])]
    parts = _distinct_parts(vectors, width)
    for _ in range(ROUNDS):
        codebooks = _next_entries(parts, codebooks)
    discard(parts)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Replace vector by code (two hexadecimal digits a part) and error, the squared distance from what it stands for.

    The other columns stay as they are; they may not be named code or error.
    """
    width = sum(book.shape[1] for book in codebooks)
    edges = _edges(width)
    others = [c for c in vectors.columns if c != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("vector"), width)
            codes, error = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for part, (begin, end) in enumerate(zip(edges, edges[1:])):
                distinct, number = _distinct(rows[:, begin:end])
                code, distance = nearest_entries(distinct, codebooks[part])
                codes[:, part] = code[number]
                error += distance[number]
            digits = codes.tobytes().hex()
            texts = [digits[at : at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(error)], names=[*others, "code", "error"]
            )

    kinds = vectors.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return vectors.mapInArrow(encode, kinds)


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable embeddings, as rows (vec_id, label, code, error), and their codebooks.

    Rows take no part whose embedding is NULL, holds a NULL or non-finite
    component, or has another length than that of the smallest vec_id. Rows with
    the same vec_id are all kept. Other columns are ignored. Components so large
    that squared distances pass 64 bits raise a ValueError.
    """
    vectors = whole_vectors(embeddings, SCALE, ("label",))
    first = vectors.orderBy("vec_id", "vector").select(F.size("vector")).first()
    width = first[0] if first else 0
    vectors = vectors.where(F.size("vector") == width)
    largest = vectors.select(F.max(F.expr("greatest(array_max(vector), -array_min(vector))"))).first()[0] or 0
    if largest > isqrt((1 << 62) // max(width, 1)) // 2:
        raise ValueError(f"a component of {largest / SCALE} is too large for exact distances")
    codebooks = learn_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = stored(codes)
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
