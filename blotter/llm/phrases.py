"""Phrases whose words stand together more often than they stand apart.

Every word is the beginning of a suffix: itself and the words after it. In sorted
order, suffixes that begin with the same phrase stand together, so the size of
that stretch is the phrase's count. A multikey quicksort finds the stretches word
by word: it parts suffixes into those with a smaller, the same and a greater word,
goes on to the next word with the same ones, and abandons what is too rare.
Spark routes suffixes to tasks by their leading words, and leaves out those whose
leading words are too rare in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.slots import broadcast_slots, may_hold
from blotter.llm.storage import discard, finished, stored
from blotter.llm.textbytes import TextBlock, blocks, mix, shorter
from blotter.session import checked_broadcast

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences that a phrase needs.
LEAST_COUNT = 30
#: A phrase goes if a longer one around it has this many hundredths of its occurrences.
COVERED_PERCENT = 80
#: Phrases listed of each language.
LISTED = 2000
#: Leading words with more different suffixes are dealt to several tasks.
SUFFIXES_PER_LEAD = 10_000
#: Suffixes that one task sorts.
SUFFIXES_PER_TASK = 2_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[9, 32]] = False
_SUFFIX = [f"w{k}" for k in range(1, LONGEST + 1)]


class _Words:
    """The words of some texts: where they stand, names that differ between languages, and which follow each other."""

    def __init__(self, texts: pa.Array, language: np.ndarray):
        self.block = TextBlock(texts, lower=True)
        self.begin, self.end, self.text = self.block.words(_IN_WORD)
        names = mix(self.block.hashes(self.begin, self.end) + mix(language.view(np.uint64))[self.text])
        self.names = np.maximum(names, np.uint64(1))
        piece = np.cumsum(_BREAKS[self.block.data])[self.begin] + self.text
        self.followed = np.r_[piece[1:] == piece[:-1], False][: len(piece)]

    def pairs(self) -> np.ndarray:
        """Name of each word with the one after it."""
        return mix(mix(self.names) + np.r_[self.names[1:], self.names[:1]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Words]]:
    for batch in batches:
        for part in blocks(batch):
            language = part.column("_lang").to_numpy()
            for texts in shorter(part.column("text"), _BREAKS):
                yield part.column("lang"), _Words(texts, language)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _scan(batches):
        names, first, n = np.unique(words.names, return_index=True, return_counts=True)
        begin, length = words.begin[first], (words.end - words.begin)[first]
        edges = np.r_[0, np.cumsum(length)]
        data = words.block.data[np.arange(edges[-1]) + np.repeat(begin - edges[:-1], length)]
        texts = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(words.text[first])), pa.array(names.view(np.int64)), texts, pa.array(n)], names=["lang", "name", "word", "n"]
        )


def _stretches(keys: list[np.ndarray], number: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """One suffix, depth and size of every stretch of suffixes that agree in their first keys.

    0 ends a suffix. Stretches from the second key on are abandoned below the
    least size; those of the first may be parts of larger ones.
    """
    todo = [(np.arange(len(number)), 0)] if len(number) else []
    while todo:
        suffixes, depth = todo.pop()
        words = keys[depth][suffixes]
        pivot = words[len(words) // 2]
        for side in (suffixes[words < pivot], suffixes[words > pivot]):
            if len(side) and (depth == 0 or number[side].sum() >= least):
                todo.append((side, depth))
        same = suffixes[words == pivot]
        size = int(number[same].sum())
        if pivot == 0 or depth and size < least:
            continue
        yield int(same[0]), depth, size
        if depth + 1 < len(keys) and size >= least:
            todo.append((same, depth + 1))


def _count(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of a task's suffixes, with their sizes; the two leading words are one key."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    names = [table[c].to_numpy() for c in _SUFFIX]
    lead = mix(mix(names[0].view(np.uint64)) + names[1].view(np.uint64)) | np.uint64(1)
    found = list(_stretches([lead, *names[2:]], table["n"].to_numpy(), least))
    row, depth, size = np.array(found, np.int64).reshape(-1, 3).T
    columns = [np.where(depth + 2 > k, names[k][row], 0) for k in range(LONGEST)]
    yield pa.RecordBatch.from_arrays(
        [table["lang"].combine_chunks().take(pa.array(row)), *(pa.array(c) for c in columns), pa.array(size)], names=["lang", *_SUFFIX, "n"]
    )


def _suffixes(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Distinct suffixes (lang, w1 to w4, n) up to the first pair of words that is too rare in all texts."""
    frequent = broadcast_slots(words.where(F.col("n") >= least), "name")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _scan(batches):
            known = may_hold(frequent.value, words.names)
            found = words.pairs()[words.followed & known & np.r_[known[1:], False][: len(known)]]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["pair"])

    counted = texts.mapInArrow(pairs, "pair long").groupBy("pair").count()
    together = broadcast_slots(stored(counted.where(F.col("count") >= least).select("pair")), "pair")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _scan(batches):
            known = may_hold(frequent.value, words.names)
            goes_on = words.followed & known & np.r_[known[1:], False][: len(known)] & may_hold(together.value, words.pairs())
            at = np.flatnonzero(goes_on)
            goes_on, names = np.r_[goes_on, np.zeros(LONGEST, bool)], np.r_[words.names, np.zeros(LONGEST, np.uint64)]
            columns, open_ = [names[at]], np.ones(len(at), bool)
            for k in range(1, LONGEST):
                open_ &= goes_on[at + k - 1]
                columns.append(np.where(open_, names[at + k], 0).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(words.text[at])), *(pa.array(c.view(np.int64)) for c in columns)], names=["lang", *_SUFFIX]
            )

    kinds = ", ".join(f"{c} long" for c in _SUFFIX)
    return stored(texts.mapInArrow(suffixes, f"lang string, {kinds}").groupBy("lang", *_SUFFIX).agg(F.count("*").alias("n")))


def _frequent_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """Rows (lang, words, n): all phrases of two words or more with at least so many occurrences."""
    wide = suffixes.groupBy("w1", "w2").count().where(F.col("count") > SUFFIXES_PER_LEAD).select("w1", "w2", F.lit(True).alias("wide"))
    routed = suffixes.join(checked_broadcast(stored(wide)), ["w1", "w2"], "left").select(
        "lang", *_SUFFIX, "n", F.when(F.col("wide"), F.col("w3")).alias("third")
    )
    tasks = max(int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), suffixes.count() // SUFFIXES_PER_TASK)
    kinds = ", ".join(f"{c} long" for c in _SUFFIX)
    sizes = routed.repartition(tasks, "w1", "w2", "third").drop("third").mapInArrow(
        lambda batches: _count(batches, least), f"lang string, {kinds}, n long"
    )
    phrases = sizes.groupBy("lang", F.array_remove(F.array(*_SUFFIX), 0).alias("words")).agg(F.sum("n").alias("n"))
    return stored(phrases.where(F.col("n") >= least))


def mine_phrases(texts: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The phrases of each language whose words belong together most.

    texts has text and lang; other columns are ignored. A NULL lang is und, a
    NULL text is empty. A-Z are lower-cased. Phrases are 2 to 4 words in a row
    without punctuation or a line break between them, and have at least so many
    occurrences (a). Cut in two, a phrase scores 2000000 * a / (l + r), rounded
    down, where l and r count the parts; the cut with the lowest score holds. A
    phrase within a longer one that accounts for COVERED_PERCENT of it goes.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, the highest scores first, then the highest a, then by phrase. Words are
    told apart by 64-bit hashes.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("_lang", F.xxhash64("lang"))
    words = texts.mapInArrow(_distinct_words, "lang string, name long, word string, n long")
    words = stored(words.groupBy("lang", "name", "word").agg(F.sum("n").alias("n")))
    suffixes = _suffixes(texts, words, least)
    phrases = _frequent_phrases(suffixes, least)
    discard(suffixes)

    counts = phrases.select("words", "n").union(words.where(F.col("n") >= least).select(F.array("name"), "n"))
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    left, right = (counts.select(F.col("words").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    score = F.expr("CAST(2000000 AS DECIMAL(38, 0)) * a div (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    cuts = cuts.join(left, "left").join(right, "right").groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inside = F.expr("""flatten(transform(sequence(2, size(words) - 1),
        m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))""")
    around = phrases.where(F.size("words") > 2).select(F.explode(inside).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= COVERED_PERCENT * F.col("a"), F.lit(False))
    kept = cuts.join(around, "words", "left").where(~covered).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")

    # Texts are fetched only for what can be listed; equal scores are told apart by them.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    kept = stored(kept.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= listed).drop("rank"))
    named = kept.select("words", F.posexplode("words").alias("place", "name")).join(words.select("name", "word"), "name")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x.word), " ")
    named = named.groupBy("words").agg(phrase.alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    found = kept.join(named, "words").withColumn("rank", rank).where(F.col("rank") <= listed)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language in the documents whose words belong together most."""
    return finished(lambda: mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")))
