"""Exact top-k search by inner product, in three phases with a uniform threshold.

A score is the sum of a head, from the components where the queries are largest,
and a tail from the others. First every task lists the rows that lead by their
head, with their whole scores: the k-th best of them is a score that the answer
cannot fall below. That cutoff goes out to all tasks. The tail is at most the
product of both tails' lengths, so the head tells which rows can reach the
cutoff. Only their tails are resolved, and those that reach it are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Share of the queries' squared lengths that the head holds at least.
HEAD = 0.75
#: Queries that are sent to all tasks together; more are answered in turns.
QUERIES_AT_ONCE = 8_192
#: Scores that a task holds at once.
SCORES_AT_ONCE = 2_000_000


def whole_vectors(embeddings: DataFrame, scale: int = 256, others: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, others and, as vector, the embedding with each component x as floor(scale * x).

    Vectors that are NULL, or hold a NULL or non-finite component, are left out.
    """
    usable = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))")
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", *others, vector.alias("vector"))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = max(sizes.max(initial=0), 1) if width is None else width
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """Of rows (query, score, vec_id), the k best of each query, ties to the smaller vec_id."""
    rows = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < k]


class Scorer:
    """Scores rows of vectors against all queries, tails only where they can matter."""

    def __init__(self, ids: np.ndarray, wanted: np.ndarray, cutoffs: np.ndarray | None, k: int):
        weight = np.square(wanted).sum(0)
        order = np.argsort(-weight, kind="stable")
        head = int(np.searchsorted(np.cumsum(weight[order]), HEAD * weight.sum())) + 1
        self.ids, self.cutoffs, self.k = ids, cutoffs, k
        self.head, self.tail = order[:head], order[head:]
        self.wanted_head, self.wanted_tail = wanted[:, self.head].T, wanted[:, self.tail]
        self.reach = np.sqrt(np.square(self.wanted_tail).sum(1))
        #: Scores whose tail was computed.
        self.resolved = 0

    def __call__(self, own: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Found (query, score, vec_id): the leaders by head, or all rows that reach the cutoffs."""
        scores = rows[:, self.head] @ self.wanted_head
        scores[own[:, None] == self.ids] = -np.inf
        tails = rows[:, self.tail]
        if self.cutoffs is None:
            row = np.argpartition(-scores, min(self.k, len(scores)) - 1, axis=0)[: self.k]
            row, query = row.ravel(), np.tile(np.arange(len(self.ids)), len(row))
            able = scores[row, query] > -np.inf
            row, query = row[able], query[able]
        else:
            # Lengths are rounded, so the bound is widened by more than rounding can take away.
            most = np.outer(np.sqrt(np.square(tails).sum(1)) * (1 + 1e-9), self.reach)
            most += scores
            row, query = np.nonzero((most >= self.cutoffs) & (scores > -np.inf))
        self.resolved += len(row)
        total = scores[row, query]
        step = max(1, SCORES_AT_ONCE // max(1, len(self.tail)))
        for at in range(0, len(row), step):
            part = slice(at, at + step)
            total[part] += np.einsum("ij,ij->i", tails[row[part]], self.wanted_tail[query[part]])
        if self.cutoffs is not None:
            enough = total >= self.cutoffs[query]
            row, query, total = row[enough], query[enough], total[enough]
        return np.stack([query, total.astype(np.int64), own[row]])


def _scan(vectors: DataFrame, queries: tuple[np.ndarray, np.ndarray], cutoffs: np.ndarray | None, k: int) -> DataFrame:
    """The k best rows (query, score, vec_id) of each task among its leaders, or among all that reach the cutoffs."""
    shared = vectors.sparkSession.sparkContext.broadcast((*queries, cutoffs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, least = shared.value
        scorer = Scorer(ids, wanted, least, k)
        kept: list[np.ndarray] = []
        for batch in batches:
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                own = part.column("vec_id").to_numpy(zero_copy_only=False)
                kept = [_best([*kept, scorer(own, _matrix(part.column("vector"), wanted.shape[1]))], k)]
        for found in kept:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query", "score", "vec_id"])

    return vectors.mapInArrow(search, "query long, score long, vec_id long")


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of vectors with the highest inner product, for each row of queries.

    Both have vec_id (long) and vector (whole numbers as doubles, see
    whole_vectors). Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id. Rows with the query's own vec_id are no
    candidates, and rows without a vec_id take no part. A query with fewer
    than k candidates gets all of them. Vectors of other lengths are compared
    as if the shorter one ended in zeros. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.where("vec_id IS NOT NULL"), queries.where("vec_id IS NOT NULL")
    turns = -(-queries.count() // QUERIES_AT_ONCE)
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for turn in range(turns):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow()
        if not table.num_rows:
            continue
        ids, wanted = table["vec_id"].to_numpy(), _matrix(table["vector"])
        leaders = _scan(vectors, (ids, wanted), None, k).withColumn("rank", F.row_number().over(by_score))
        safe = leaders.where(F.col("rank") == k).select("query", "score").toArrow()
        cutoffs = np.full(len(ids), -np.inf)
        cutoffs[safe["query"].to_numpy()] = safe["score"].to_numpy()
        found = _scan(vectors, (ids, wanted), cutoffs, k).withColumn("rank", F.row_number().over(by_score))
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        out = out.unionByName(
            found.where(F.col("rank") <= k).join(names, "query").select("query_id", "rank", "vec_id", "score")
        )
    return out


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"))
