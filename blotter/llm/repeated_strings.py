"""Removing long byte strings that occur more than once in a corpus.

Prefix doubling ranks ever longer strings and goes on only with those that are
not unique yet. Here it starts from anchors, places that the surrounding bytes
choose, so that equal passages have their anchors in the same places. Every
window of LENGTH bytes belongs to the anchor nearest to its middle. The bytes
around the anchors are ranked first, then what blocks of neighbouring windows
have in common, then single windows where blocks differ in part; in each round
Spark groups equal strings and drops what occurs once. Strings are ranked by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.storage import discard, stored
from blotter.llm.textbytes import TextBlock, blocks, mix

#: Bytes of a string that may occur only once.
LENGTH = 200
HALF = LENGTH // 2
#: Bytes on each side of an anchor that all of its windows hold; they also decide where anchors are.
CORE = 32
#: An anchor is the least hash among as many neighbours on each side.
NEIGHBOURS = 24
REACH = HALF - CORE
#: Windows in one block, at first and in the next round.
ALL, SOME = 128, 8
#: Bits of the Bloom filter that tells tasks which strings a round needs; it never outgrows them.
SLOTS = 1 << 27
#: Where in a string's hash its slots are read; the parts do not overlap.
PROBES = (0, 32)
#: Slots in one of Spark's bitmaps.
PAGE = 1 << 15


def _anchors(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Text and place of each anchor, and the first and last middle of its windows.

    A window without an anchor near its middle is its own anchor.
    """
    data, starts = block.data, block.starts
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | (eight[step:] << np.uint64(8 * step))
    names = ((eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    least = names
    for step in (1, 2, 4, 8, 16, 17):  # 49 in all
        least = np.minimum(least[:-step], least[step:])
    at = np.flatnonzero(names[NEIGHBOURS : NEIGHBOURS + len(least)] == least) + NEIGHBOURS
    text = np.searchsorted(starts, at, "right") - 1
    inside = (at - CORE >= starts[text]) & (at + CORE <= starts[text + 1])
    at, text = at[inside], text[inside]
    far = 4 * REACH
    same = text[1:] == text[:-1]
    before = np.r_[-far, np.where(same, at[:-1], at[1:] - far)][: len(at)]
    after = np.r_[np.where(same, at[1:], at[:-1] + far), at[-1:] + far]
    low = np.maximum.reduce([(before + at) // 2 + 1, at - REACH, starts[text] + HALF])
    high = np.minimum.reduce([(at + after) // 2, at + REACH, starts[text + 1] - HALF])
    keep = low <= high
    text, at, low, high = text[keep], at[keep], low[keep], high[keep]
    open_ = np.zeros(len(data) + 2, np.int32)
    long = np.flatnonzero(np.diff(starts) >= LENGTH)
    np.add.at(open_, starts[long] + HALF, 1)
    np.add.at(open_, starts[long + 1] - HALF + 1, -1)
    np.add.at(open_, low, -1)
    np.add.at(open_, high + 1, 1)
    alone = np.flatnonzero(np.cumsum(open_, out=open_) > 0)
    text = np.r_[text, np.searchsorted(starts, alone, "right") - 1]
    return text, np.r_[at, alone], np.r_[low, alone], np.r_[high, alone]


def _wholes(block: TextBlock, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of everything that an anchor's windows cover, and where the anchor stands in it."""
    shape = ((at - low) * 128 + high - at + 1).astype(np.uint64)
    return mix(block.hashes(low - HALF, high + HALF) + shape * np.uint64(0xD6E8FEB86659FD93))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            block = TextBlock(part.column("text"))
            text, at, low, high = _anchors(block)
            core = block.hashes(np.maximum(at - CORE, 0), np.minimum(at + CORE, len(block.data)))
            place = ((at - block.starts[text]) << 16) | ((low - at + REACH) << 8) | (high - at + REACH)
            yield pa.RecordBatch.from_arrays(
                [part.column("_text").take(pa.array(text)), pa.array(place), pa.array(core.view(np.int64)),
                 pa.array(_wholes(block, at, low, high).view(np.int64))],
                names=["_text", "place", "core", "whole"],
            )


def _known(bits: np.ndarray, whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Whether the filter holds the parts."""
    found = np.ones(len(whole), bool)
    for probe in PROBES:
        slot = ((whole >> probe) + part * 0x2545F491) & (SLOTS - 1)
        found &= (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
    return found


def _rank(texts: DataFrame, wanted: DataFrame, coarse: int, fine: int) -> DataFrame:
    """Blocks of fine windows in the wanted blocks (whole, part) of coarse windows.

    common names the string that all windows of a block hold, covered everything
    that they cover; both tell where it lies around the anchor. The filter may let
    further blocks through, which costs time but changes no result.
    """
    slots = F.array(*[F.expr(f"(shiftright(whole, {probe}) + part * {0x2545F491}L) & {SLOTS - 1}L") for probe in PROBES])
    pages = wanted.select(F.explode(slots).alias("slot")).groupBy(F.expr(f"slot div {PAGE}").alias("page"))
    bits = np.zeros((SLOTS // PAGE, PAGE // 8), np.uint8)
    for row in pages.agg(F.expr(f"bitmap_construct_agg(slot % {PAGE})").alias("bits")).collect():
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(bits.ravel())

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in batches:
            for part in blocks(batch):
                block = TextBlock(part.column("text"))
                _, at, low, high = _anchors(block)
                whole, first = np.unique(_wholes(block, at, low, high).view(np.int64), return_index=True)
                at, low, high = at[first], (low - at)[first], (high - at)[first]
                useful = _known(wanted, whole, low // coarse) | _known(wanted, whole, high // coarse) | (high - low >= coarse)
                whole, at, low, high = whole[useful], at[useful], low[useful], high[useful]
                begin = low // fine
                count = high // fine - begin + 1
                row = np.repeat(np.arange(len(at)), count)
                own = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                hit = _known(wanted, whole[row], own * fine // coarse)
                row, own = row[hit], own[hit]
                common = block.hashes(at[row] + own * fine + fine - 1 - HALF, at[row] + own * fine + HALF)
                common = mix(common + (own + HALF).astype(np.uint64))
                left, right = np.maximum(own * fine, low[row]), np.minimum(own * fine + fine - 1, high[row])
                shape = ((left + HALF) * 256 + right + HALF).astype(np.uint64)
                covered = mix(block.hashes(at[row] + left - HALF, at[row] + right + HALF) + shape * np.uint64(0xD6E8FEB86659FD93))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (whole[row], own, common.view(np.int64), covered.view(np.int64))],
                    names=["whole", "part", "common", "covered"],
                )

    return texts.mapInArrow(rank, "whole long, part long, common long, covered long")


def _repeated_windows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Runs of windows (whole, low, high) that repeat elsewhere, of the wanted wholes."""
    wanted = wanted.select("whole", F.explode(F.expr("array(-1L, 0L)")).alias("part"))
    parts = stored(_rank(texts, wanted, ALL, SOME).distinct())
    kinds = stored(parts.groupBy("covered").agg(
        F.count("*").alias("n"), F.min(F.struct("whole", "part")).alias("first"), F.first("common").alias("common")
    ))
    # Windows need ranking only where blocks share a string but not all they cover; one block of each kind does.
    several = stored(kinds.groupBy("common").count().where("count > 1").select("common"))
    edges = stored(kinds.join(several, "common").select("first.whole", "first.part"))
    windows = stored(_rank(texts, edges, SOME, 1).select("whole", "part", "common").distinct())
    repeated = stored(windows.groupBy("common").count().where("count > 1").select("common"))
    low = F.col("part") * SOME
    found = parts.join(kinds.where("n > 1").select("covered"), "covered").select("whole", low.alias("low"), (low + SOME - 1).alias("high"))
    found = stored(found.union(windows.join(repeated, "common").select("whole", "part", "part")))
    discard(parts, kinds, several, edges, windows, repeated)
    # At most one row for each window of an anchor meets here.
    order = Window.partitionBy("whole").orderBy("low", "high")
    gap = F.col("low") > F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1
    runs = found.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("run", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("whole", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run")


def _repeated_places(texts: DataFrame) -> DataFrame:
    """For each text (by _text), the bytes to remove: spans as from * 2**32 + to, overlapping ones too."""
    everywhere = stored(texts.mapInArrow(_anchor_rows, "_text long, place long, core long, whole long"))
    cores = stored(everywhere.groupBy("core").count().where("count > 1").select("core"))
    anchors = stored(everywhere.join(cores, "core"))
    discard(everywhere, cores)
    kinds = stored(anchors.groupBy("core", "whole").count())
    whole = kinds.where("count > 1").select("whole", F.lit(-REACH).alias("low"), F.lit(REACH).alias("high"))
    several = stored(kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    spans = stored(whole.union(_repeated_windows(texts, kinds.join(several, "core").select("whole"))))
    at, low, high = F.expr("place >> 16"), F.expr(f"((place >> 8) & 255) - {REACH}"), F.expr(f"(place & 255) - {REACH}")
    begin = at + F.greatest(low, "low") - HALF
    end = at + F.least(high, "high") + HALF
    found = anchors.join(spans, "whole").select("_text", (begin * (1 << 32) + end).alias("span"))
    return stored(found.groupBy("_text").agg(F.collect_set("span").alias("_spans")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            block = TextBlock(part.column("text"))
            spans = part.column("_spans")
            row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            span = spans.flatten().to_numpy()
            depth = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(depth, block.starts[row] + (span >> 32), 1)
            np.add.at(depth, block.starts[row] + (span & 0xFFFFFFFF), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept = block.data[~gone].tobytes()
            before = np.r_[0, np.cumsum(~gone)][block.starts]
            edge = np.r_[False, gone[:-1]]
            edge[block.starts[:-1][np.diff(block.starts) > 0]] = False
            runs = np.r_[0, np.cumsum(gone & ~edge)][block.starts]
            texts = pa.array([kept[a:b] for a, b in zip(before, before[1:])], pa.binary())
            others = [part.column(k) for k in range(part.num_columns - 2)]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(np.diff(block.starts)), pa.array(np.diff(runs)), texts],
                names=[*part.schema.names[:-2], "n_bytes", "n_spans", "kept"],
            )


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of LENGTH bytes with another occurrence in the texts.

    All occurrences go, the first one too; they may overlap or lie in one
    text, but never cross texts. The text column is replaced by n_bytes (of
    the whole text in UTF-8), n_spans (runs cut) and kept (the bytes left, which
    may begin or end within a character). A NULL text counts as empty.
    """
    others = [c for c in documents.columns if c not in ("text", "n_bytes", "n_spans", "kept")]
    rows = documents.select(*others, F.coalesce("text", F.lit("")).alias("text")).withColumn("_text", F.xxhash64("text"))
    places = _repeated_places(rows.select("_text", "text"))
    rows = rows.join(places, "_text", "left").select(*others, "text", F.coalesce("_spans", F.array().cast("array<long>")).alias("_spans"))
    kinds = rows.drop("text", "_spans").withColumns({"n_bytes": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")})
    return rows.mapInArrow(_remove, kinds.withColumn("kept", F.lit(b"")).schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is cut from every document because it repeats, and a digest of what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_strings(documents)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
