"""Near-duplicate documents: many hash minima, banding, and verified links.

A document is the set of its word shingles. Documents whose minima agree
in a whole band share a bucket. In each bucket all sets are compared with two
leaders, so the work grows with the bucket and not with its pairs; only where
that leaves a bucket in several components are those compared with each other.
Every link is confirmed on the full sets. Equal sets are one node throughout,
so a document that was copied a million times costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.storage import finished, stored
from blotter.llm.textbytes import NOT_SPACE, TextBlock, blocks, mix

#: Least similarity of linked sets, in hundredths of their union.
LEAST_PERCENT = 80
#: With 40 bands of 6 minima, two sets of similarity 0.8 share a bucket in all but 5 of a million cases.
BANDS, MINIMA_PER_BAND = 40, 6
#: Sets of a bucket that are compared at once with as many others.
SETS_PER_BLOCK = 256
#: Bytes kept of each shingle's hash.
KEPT_BYTES = 6

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * MINIMA_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, BANDS * MINIMA_PER_BAND, dtype=np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, sorted; a shorter text is one shingle."""
    block = TextBlock(texts, lower=True)
    begin, end, text = block.words(NOT_SPACE)
    names = block.hashes(begin, end)
    total = names.copy()
    for k in range(1, words):
        following = np.zeros_like(names)
        following[:-k] = np.where(text[k:] == text[:-k], names[k:], 0)
        total = mix(total) + following
    first = np.r_[True, text[1:] != text[:-1]] if len(text) else np.zeros(0, bool)
    whole = np.zeros(len(text), bool)
    full = max(len(text) - words + 1, 0)
    whole[:full] = text[words - 1 :] == text[:full]
    short = first & ~whole
    keep = whole | short
    text, shingles = text[keep], mix(total[keep])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])] if len(text) else np.zeros(0, bool)
    return text[new], shingles[new]


def _bands(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket (set, band) of each set's minima; sets begin at starts."""
    low = shingles.astype(np.uint32)
    out = np.zeros((len(starts), BANDS), np.uint64)
    values = np.empty_like(low)
    for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
        np.multiply(low, factor, out=values)
        values += term
        band = k // MINIMA_PER_BAND
        out[:, band] = mix(out[:, band] + np.minimum.reduceat(values, starts) + np.uint64(k + 1))
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            text, shingles = shingle_sets(part.column("text"), words)
            rows, starts = np.unique(text, return_index=True)
            sizes = np.zeros(part.num_rows, np.int64)
            sizes[rows] = np.diff(starts, append=len(text))
            names = np.zeros(part.num_rows, np.uint64)
            buckets = np.zeros((part.num_rows, BANDS), np.uint64)
            if len(starts):
                names[rows] = mix(np.add.reduceat(mix(shingles), starts))
                buckets[rows] = _bands(shingles, starts)
            kept = (shingles >> np.uint64(64 - 8 * KEPT_BYTES)).view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]
            ends = np.r_[0, np.cumsum(sizes * KEPT_BYTES)].astype(np.int64)
            members = pa.Array.from_buffers(
                pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(kept.tobytes())]
            ).cast(pa.binary())
            lists = pa.ListArray.from_arrays(
                np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, pa.array(buckets.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in range(part.num_columns - 1)), pa.array(sizes), pa.array(names.view(np.int64)), lists, members],
                names=[*part.schema.names[:-1], "n_shingles", "name", "buckets", "members"],
            )


def _read(members: bytes) -> np.ndarray:
    """The kept hashes of a set, sorted."""
    out = np.zeros((len(members) // KEPT_BYTES, 8), np.uint8)
    out[:, :KEPT_BYTES] = np.frombuffer(members, np.uint8).reshape(-1, KEPT_BYTES)
    return out.view(np.uint64)[:, 0]


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
            both = len(np.intersect1d(_read(one), _read(other), assume_unique=True))
            keep.append(100 * both >= LEAST_PERCENT * ((len(one) + len(other)) // KEPT_BYTES - both))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs (a, b) of names, those whose sets are linked."""
    pairs = pairs.join(sets.select(F.col("name").alias("a"), F.col("members").alias("one")), "a")
    pairs = pairs.join(sets.select(F.col("name").alias("b"), F.col("members").alias("other")), "b")
    small, large = F.least(F.length("one"), F.length("other")), F.greatest(F.length("one"), F.length("other"))
    return pairs.where(100 * small >= LEAST_PERCENT * large).select("a", "b", "one", "other").mapInArrow(_alike, "a long, b long")


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links (a, b) between all sets of a group that are in different components."""
    names, component = table["name"].to_numpy(), table["component"].to_numpy()
    sets = [_read(x) for x in table["members"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int((count > 1).sum()), 2048):
        part = slice(*np.searchsorted(column, [at, at + 2048]))
        has = np.zeros((len(sets), 2048), np.float32)
        has[row[part], column[part] - at] = 1
        both += has @ has.T
    linked = 100 * both >= LEAST_PERCENT * (sizes[:, None] + sizes - both)
    one, other = np.nonzero(linked & (component[:, None] != component) & (names[:, None] < names))
    return pa.table({"a": names[one], "b": names[other]})


def _links_between_components(placed: DataFrame, components: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share a bucket but were left in different components.

    A bucket's sets are dealt into blocks, and each task compares two blocks.
    """
    of = components.withColumnRenamed("node", "name")
    apart = placed.join(of, "name", "left").select("name", "bucket", F.coalesce("component", "name").alias("component"))
    divided = apart.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / SETS_PER_BLOCK).alias("blocks")
    )
    apart = apart.join(stored(divided.where("low <> high").select("bucket", "blocks")), "bucket")
    apart = apart.withColumn("own", F.pmod(F.xxhash64("name"), "blocks")).join(members.select("name", "members"), "name")
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    blocks_of = apart.groupBy("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return blocks_of.applyInArrow(_compare_blocks, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, words: int = 5) -> DataFrame:
    """Add n_shingles and group to rows with a text column, which is left out.

    Other columns stay as they are, but for those named n_shingles, group, name,
    buckets or members, which are left out too.

    Rows whose sets are linked, directly or through others, have the same
    group (long). A text without words has no shingles and no group (NULL).
    Shingles are that many words in a row. Words are runs without white space,
    with A-Z lower-cased; a text of fewer words is one shingle as a whole.
    """
    others = [c for c in documents.columns if c not in ("text", "n_shingles", "group", "name", "buckets", "members")]
    rows = documents.select(*others, "text")
    kinds = rows.drop("text").withColumns({"n_shingles": F.lit(0).cast("long"), "name": F.lit(0).cast("long")})
    kinds = kinds.withColumns({"buckets": F.array().cast("array<long>"), "members": F.lit(b"")}).schema
    prints = stored(rows.mapInArrow(lambda batches: _fingerprints(batches, words), kinds))
    sets = prints.where("n_shingles > 0")

    placed = sets.select("name", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("name").alias("low"), F.max("name").alias("high"))
    placed = stored(placed.join(stored(shared.where("low <> high")), "bucket").distinct())
    leaders = F.explode(F.array("low", "high")).alias("b")
    pairs = placed.select(F.col("name").alias("a"), leaders).where("a <> b")
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = placed.select("name").distinct()
    # Copies go before their sets are shuffled.
    members = stored(sets.select("name", "members").dropDuplicates(["name"]).join(wanted, "name", "left_semi"))
    links = stored(_confirmed(pairs, members))
    components = stored(connected_components(links))
    found = stored(_links_between_components(placed, components, members))
    if not found.isEmpty():
        components = stored(connected_components(links.union(found)))
    groups = components.select(F.col("node").alias("name"), F.col("component").alias("group"))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("group", "name")).alias("group")
    return prints.select(*others, "n_shingles", "name").join(groups, "name", "left").select(*others, "n_shingles", group)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document by two-word shingles, named by its smallest doc_id, which is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    grouped = finished(lambda: near_duplicate_groups(documents, words=2))
    first = stored(grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id")))
    named = grouped.join(first, "group", "left")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
