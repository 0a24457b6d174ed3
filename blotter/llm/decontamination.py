"""Benchmark passages in training texts, found by spaced seeds.

A mask looks at some of the next words and ignores the others, so a passage is
still met where words of it were replaced. The hashes of all masks at all
places of the benchmark are joined to those of the training texts. Each hit
suggests an alignment of item and text; all words are then compared along it,
and that count decides. Items made from one template share most of their words.
They are sought by the places that tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import finished, stored
from blotter.llm.textbytes import ALPHANUMERIC, TextBlock, blocks, mix

#: 1 for a word that must agree, 0 for one that may differ.
MASKS = ("11101011", "1101100111", "110010110011")
#: Short items offer few places, so these looser masks serve items of fewer than SHORT words too.
SHORT_MASKS = ("1111", "11011", "101011")
SHORT = 33
#: A text holds an item if it has at least this share of the item's words.
LEAST_SHARE = 0.5
#: It also holds one if, in an overlap, so many more words agree than differ, whatever share of the item that is.
LONG_OVERLAP = 30
#: An overlap of fewer agreeing words is chance, unless it is the whole item.
LEAST_WORDS = 6
#: A hash that more items have comes from their template and finds none of them, unless an item has no rarer one.
TEMPLATE_ITEMS = 20
#: Slots of the table that tells tasks which hashes the benchmark may have; it never outgrows them.
SLOTS = 1 << 24
#: Words compared at once.
_CELLS = 1 << 22


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of every word, and how many words each text has."""
    block = TextBlock(texts, lower=True)
    begin, end, text = block.words(ALPHANUMERIC)
    return block.hashes(begin, end), text, np.bincount(text, minlength=len(texts))


def _seeds(names: np.ndarray, text: np.ndarray, masks: list[str]) -> tuple[np.ndarray, ...]:
    """First word (among all), mask and hash of every place of every mask."""
    found = [(np.zeros(0, np.int64),) * 3]
    for number, mask in enumerate(masks):
        n = len(text) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number + 1, np.uint64)
        for k, care in enumerate(mask):
            if care == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + names[k : k + n]
        whole = np.flatnonzero(text[:n] == text[len(mask) - 1 :])
        found.append((whole, np.full(len(whole), number), mix(total[whole]).view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _packed(names: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The words of each text as 32-bit numbers; none is 0."""
    offsets = np.r_[0, np.cumsum(4 * counts)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(names.astype(np.uint32))])


def _short_names(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(32)) | np.uint64(1)


def _item_seeds(batches: Iterator[pa.RecordBatch], masks: list[str]) -> Iterator[pa.RecordBatch]:
    length = np.array([len(m) for m in masks])
    for batch in batches:
        for part in blocks(batch):
            names, item, counts = _words(part.column("text"))
            at, mask, seed = _seeds(names, item, masks)
            size = counts[item[at]]
            # The masks after the spaced ones are as long as the item that they serve.
            spaced = len(MASKS) + len(SHORT_MASKS)
            useful = np.where(mask < len(MASKS), True, np.where(mask < spaced, size < SHORT, size == length[mask]))
            at, seed = at[useful], seed[useful]
            place = at - (np.cumsum(counts) - counts)[item[at]]
            yield pa.RecordBatch.from_arrays(
                [part.column("_item").take(pa.array(item[at])), pa.array(place), pa.array(seed)],
                names=["_item", "_item_place", "seed"],
            )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            names, _, counts = _words(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("_item"), _packed(_short_names(names), counts)], names=["_item", "_item_words"]
            )


def _telling(seeds: DataFrame) -> DataFrame:
    """The seeds that tell items apart: those of at most TEMPLATE_ITEMS items, or an item's rarest."""
    spread = seeds.groupBy("seed").agg(F.count_distinct("_item").alias("_items"))
    common = spread.where(F.col("_items") > TEMPLATE_ITEMS)
    marked = stored(seeds.join(common, "seed", "left").withColumn("_items", F.coalesce("_items", F.lit(TEMPLATE_ITEMS))))
    rarest = marked.groupBy("_item").agg(F.min("_items").alias("_least"))
    return marked.join(rarest, "_item").where("_items = _least").select("_item", "_item_place", "seed")


def _overlaps(text: np.ndarray, item: np.ndarray, shift: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Agreeing words (alignment, word of the item): all of them, and those in the overlap around the hits.

    Item word k stands against text word shift + k. first and last are the
    item's words where the first and last hit begin. An overlap reaches from
    there as far as more words agree than differ.
    """
    place = shift[:, None] + np.arange(len(item))
    same = (text[place.clip(0, len(text) - 1)] == item) & (place >= 0) & (place < len(text))
    balance = np.zeros((len(shift), len(item) + 1), np.int32)
    np.cumsum(2 * same.astype(np.int32) - 1, axis=1, out=balance[:, 1:])
    edge = np.arange(len(item) + 1)
    begin = np.where(edge <= first[:, None], balance, len(item) + 1).argmin(1)
    end = np.where(edge > last[:, None], balance, -len(item) - 1).argmax(1)
    return same, same & (edge[:-1] >= begin[:, None]) & (edge[:-1] < end[:, None])


def _in_long_overlaps(shift: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Alignments, ordered by shift, that alone or with their neighbours make a long overlap."""
    long = np.zeros(len(shift), bool)
    for rows in np.split(np.arange(len(shift)), np.flatnonzero(np.diff(shift) > LEAST_WORDS) + 1):
        balance = np.cumsum(np.r_[0, np.where(near[rows].any(0), 1, -1)])
        long[rows] = (balance - np.minimum.accumulate(balance)).max() >= LONG_OVERLAP
    return long


def _held(text: np.ndarray, item: np.ndarray, shift: np.ndarray, place: np.ndarray) -> tuple[float, int, int] | None:
    """Share of the item's words that the text holds, and its first and last such word; None if it does not hold the item.

    Each hit has a shift (its place in the text less that in the item) and a
    place in the item.
    """
    order = np.lexsort((place, shift))
    shift, place = shift[order], place[order]
    new = np.flatnonzero(np.diff(shift, prepend=shift[0] - 1))
    shift, first, last = shift[new], place[new], place[np.r_[new[1:], len(place)] - 1]
    least = min(LEAST_WORDS, len(item))
    shifts, agreeing = [], []
    for part in np.array_split(np.arange(len(shift)), len(shift) * len(item) // _CELLS + 1):
        same, near = _overlaps(text, item, shift[part], first[part], last[part])
        # An alignment that holds enough of the item alone counts with all its words.
        near = np.where((same.sum(1) >= LEAST_SHARE * len(item))[:, None], same, near)
        good = near.sum(1) >= least
        shifts.append(shift[part][good])
        agreeing.append(near[good])
    shift, near = np.concatenate(shifts), np.concatenate(agreeing)
    if not len(shift):
        return None
    # Inserted and missing words split a passage into several alignments.
    if near.any(0).mean() < LEAST_SHARE:
        long = _in_long_overlaps(shift, near)
        shift, near = shift[long], near[long]
    if not len(shift):
        return None
    return float(near.any(0).mean()), int((shift + near.argmax(1)).min()), int((shift + len(item) - 1 - near[:, ::-1].argmax(1)).max())


def _judge(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = batch.column("_hits")
        edges = hits.offsets.to_numpy() - hits.offsets[0].as_py()
        shift, place = (hits.flatten().field(k).to_numpy() for k in (0, 1))
        rows, found = [], []
        for row, (text, item) in enumerate(zip(batch.column("_words"), batch.column("_item_words"))):
            own = slice(edges[row], edges[row + 1])
            text, item = (np.frombuffer(x.as_buffer(), np.uint32) for x in (text, item))
            held = _held(text, item, shift[own], place[own])
            if held:
                rows.append(row)
                found.append(held)
        share, first, last = zip(*found) if found else ((), (), ())
        own = batch.select([*kept, "_item"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
            names=[*kept, "_item", "share", "first_word", "last_word"],
        )


def find_benchmark_passages(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that texts hold: the other columns of texts, item_id, share, first_word, last_word.

    texts has a text column, benchmark has item_id and text. A row tells
    which share of the item's words a text has in agreeing places, and between
    which of its words. The share is at least LEAST_SHARE, or less where a long
    passage of the item stands in the text (LONG_OVERLAP). Words are runs of letters and
    digits, A-Z lower-cased. Items of up to LEAST_WORDS words must be there
    whole. Where more than TEMPLATE_ITEMS items share words, a text must also have
    some that tell an item from the others. NULL and empty texts and items hold nothing. Columns of texts that are
    named like the new ones are left out.
    """
    spark = texts.sparkSession
    kept = [c for c in texts.columns if c not in ("text", "item_id", "share", "first_word", "last_word")]
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    longest = benchmark.select(F.max(F.size(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))).first()[0] or 0
    masks = [*MASKS, *SHORT_MASKS, *("1" * n for n in range(1, LEAST_WORDS))]
    named = benchmark.where("text IS NOT NULL").select("item_id", F.xxhash64("text").alias("_item"), "text")
    items = named.select("_item", "text").distinct()
    seeds = stored(items.mapInArrow(lambda batches: _item_seeds(batches, masks), "_item long, _item_place long, seed long"))
    seeds = stored(_telling(seeds))
    item_words = stored(items.mapInArrow(_item_words, "_item long, _item_words binary"))
    slots = np.zeros(SLOTS, bool)
    slots[seeds.select(F.pmod("seed", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    known = spark.sparkContext.broadcast(np.packbits(slots))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            for part in blocks(batch):
                names, text, counts = _words(part.column("text"))
                at, _, seed = _seeds(names, text, masks)
                hit = np.flatnonzero(table[seed & (SLOTS - 1)])
                hit = hit[np.argsort(at[hit], kind="stable")]
                at, seed = at[hit], seed[hit]
                # Words that no item can reach from a hit are blanked, which takes hardly any space.
                reach = np.bincount((at - longest).clip(0), minlength=len(text) + 1)
                reach -= np.bincount((at + longest).clip(0, len(text)), minlength=len(text) + 1)
                names = np.where(np.cumsum(reach)[:-1] > 0, _short_names(names), np.uint64(0))
                number = np.bincount(text[at], minlength=len(counts))
                rows = pa.array(np.flatnonzero(number))
                place = at - (np.cumsum(counts) - counts)[text[at]]
                hits = pa.StructArray.from_arrays([pa.array(place), pa.array(seed)], names=["place", "seed"])
                edges = pa.array(np.r_[0, np.cumsum(number[number > 0])].astype(np.int32))
                own = part.select(["_row", *kept]).take(rows)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, _packed(names, counts).take(rows), pa.ListArray.from_arrays(edges, hits)],
                    names=["_row", *kept, "_words", "_seeds"],
                )

    rows = texts.select(F.monotonically_increasing_id().alias("_row"), *kept, "text")
    schema = rows.drop("text").withColumns({
        "_words": F.lit(b""), "_seeds": F.lit(None).cast("array<struct<place: long, seed: long>>"),
    }).schema
    met = stored(rows.mapInArrow(scan, schema))
    hits = met.select("_row", F.inline("_seeds")).join(seeds, "seed")
    alignments = hits.groupBy("_row", "_item").agg(
        F.collect_set(F.struct((F.col("place") - F.col("_item_place")).alias("shift"), "_item_place")).alias("_hits")
    )
    pairs = alignments.join(met.drop("_seeds"), "_row").join(item_words, "_item")
    schema = pairs.select(
        *kept, "_item", F.lit(0.0).alias("share"), *(F.lit(0).cast("long").alias(c) for c in ("first_word", "last_word"))
    ).schema
    held = pairs.select(*kept, "_item", "_words", "_item_words", "_hits").mapInArrow(lambda batches: _judge(batches, kept), schema)
    ids = named.select("_item", "item_id").distinct()
    return held.join(ids, "_item").select(*kept, "item_id", "share", "first_word", "last_word")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its words and where they stand."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return finished(lambda: find_benchmark_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
