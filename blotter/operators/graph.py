"""Connected components of a graph held as DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).  Edges are kept
oriented from the larger id to the smaller one:

* large-star: every vertex links each larger neighbour to the smallest
  id among itself and its neighbours;
* small-star: every vertex links itself and each smaller neighbour to the
  smallest of them.

Both steps keep the components unchanged and shrink their depth; the
rounds stop when the edges form stars (no edge target is itself an edge
source), and each star's centre is its component's smallest id.  This
takes O(log^2 n) rounds at worst and a handful in practice.  Each round
is a few shuffles of the edge list, checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor costs one
round.  Vertices without edges never enter the rounds.

Before the rounds, edges are range-partitioned by id and each partition
is contracted locally (one task per partition, so a task holds only its
own range of edges).  When ids are laid out so that
nearby vertices get nearby ids, as packed grid cells are, most of each
component is solved inside one partition and only the seams between
partitions are left for the global rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def _large_star(e: DataFrame) -> DataFrame:
    adj = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    low = adj.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    # Repeated edges are harmless here; the small-star step removes them.
    return (
        adj.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Edges run larger -> smaller, so a vertex's smaller neighbours are its edge targets.
    low = e.groupBy("src").agg(F.min("dst").alias("m"))
    linked = e.join(low, "src")
    return (
        linked.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .unionByName(low.select("src", F.col("m").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def smallest_linked(n: int, a, b):
    """For each of the vertices 0 to n - 1, the smallest one that the edges between a and b link it to."""
    import numpy as np

    root = np.arange(n)
    while len(a):
        one, other = root[a], root[b]
        low = np.minimum(one, other)
        np.minimum.at(root, one, low)
        np.minimum.at(root, other, low)
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _contract_partition(batches):
    """One partition's edges contracted; yields each vertex's edge to its local root."""
    import numpy as np
    import pandas as pd

    srcs, dsts = [], []
    for pdf in batches:
        srcs.append(pdf["src"].to_numpy(dtype="int64"))
        dsts.append(pdf["dst"].to_numpy(dtype="int64"))
    if not srcs:
        return
    s = np.concatenate(srcs)
    d = np.concatenate(dsts)
    if len(s) == 0:
        return
    ids, inv = np.unique(np.concatenate([s, d]), return_inverse=True)
    # Ids are sorted, so the smallest index is the smallest id.
    roots = smallest_linked(len(ids), inv[: len(s)], inv[len(s) :])
    keep = roots != np.arange(len(ids))
    yield pd.DataFrame({"src": ids[keep], "dst": ids[roots[keep]]})


def contract_locally(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Edges with the same components, each partition's share reduced to stars.

    ``edges`` holds bigint ``src`` and ``dst``.  Range partitioning by
    ``src`` keeps runs of nearby ids together.
    """
    n = partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartitionByRange(n, "src").mapInPandas(
        _contract_partition, schema="src long, dst long"
    )


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Component label (the smallest vertex id of the component) of every vertex.

    ``vertices`` has a bigint column ``id``; ``edges`` has bigint ``src``
    and ``dst`` with values among the ids.  Returns (id, component).
    """
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("src"),
            F.least("src", "dst").alias("dst"),
        )
        .distinct()
    )
    e = contract_locally(e).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        deep = e.join(e.select(F.col("src").alias("dst")).distinct(), "dst").limit(1).count()
        if deep == 0:
            labels = e.select(F.col("src").alias("id"), F.col("dst").alias("component"))
            return (
                vertices.select("id")
                .distinct()
                .join(labels, "id", "left")
                .select("id", F.coalesce("component", "id").alias("component"))
            )
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
