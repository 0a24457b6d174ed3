"""License statements in texts, found by diagonal voting.

All runs of neighbouring words in a text are joined by their hashes to the
places where license texts have the same run. Each match votes for a diagonal,
the text position less the place in the license. A whole statement puts all
votes on one diagonal; inserted or missing words move later votes to another
one nearby, so neighbouring diagonals are merged. The matches of merged
diagonals are then followed through the text: only words that stand there in
the order of the license count for the share that decides.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever they stand word for word, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Short statements that may be changed a little, by label. Whole texts lie in license_texts, named by label.
STATEMENTS = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc0", "dedicated all copyright and related rights to the public domain worldwide"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
]
#: Share of a license text's words that must be there.
LEAST_SHARE = 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Matches in the order of the text, followed as long as they go on in the license. A match that goes back is
#: passed over; one from further away starts anew. best is the most words met in one go, and start where they begin.
_FOLLOW = """aggregate(
    matches,
    named_struct('at', -1, 'place', -1, 'begin', -1, 'words', 0, 'start', -1, 'best', 0),
    (run, x) -> if(
        run.at >= 0 AND x.place > run.place AND abs(x.at - x.place - run.at + run.place) <= shift,
        named_struct(
            'at', x.at, 'place', x.place, 'begin', run.begin, 'words', run.words + least(length, x.place - run.place),
            'start', if(run.words + least(length, x.place - run.place) > run.best, run.begin, run.start),
            'best', greatest(run.best, run.words + least(length, x.place - run.place))
        ),
        if(
            run.at >= 0 AND x.at - run.at <= shift, run,
            named_struct(
                'at', x.at, 'place', x.place, 'begin', x.at, 'words', length,
                'start', if(length > run.best, x.at, run.start), 'best', greatest(run.best, length)
            )
        )
    )
)"""


def license_texts() -> list[tuple[str, str]]:
    """Label and text of the statements and of the whole licenses and license notices that come with this package."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return STATEMENTS + sorted((f.name.removesuffix(".txt"), f.read_text()) for f in files if f.name.endswith(".txt"))


def _runs(texts: DataFrame, *kept: str) -> DataFrame:
    """The kept columns, size (number of words), and the hashes of the two and three words from each place at."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    words = texts.select(*kept, F.coalesce(found, F.array().cast("array<string>")).alias("_words"))
    runs = F.expr(
        "transform(_words, (word, i) -> struct(xxhash64(word, get(_words, i + 1)) AS pair, "
        "xxhash64(word, get(_words, i + 1), get(_words, i + 2)) AS triple))"
    )
    placed = words.select(*kept, F.size("_words").alias("size"), F.posexplode_outer(runs).alias("at", "run"))
    return placed.select(*kept, "size", "at", "run.pair", "run.triple")


def _templates(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """The runs of all phrases (two words) and licenses (three words), with their places there."""
    texts = [(label, text, True, 2) for label, text in PHRASES.items()] + [(*x, False, 3) for x in licenses]
    rows = [(number, *row) for number, row in enumerate(texts)]
    table = spark.createDataFrame(rows, "template int, label string, text string, exact boolean, length int")
    runs = _runs(table, "template", "label", "exact", "length").where("at + length <= size")
    # Words that differ in number shift the rest of a license; longer ones may differ more.
    shift = F.when(F.col("exact"), 0).otherwise(F.greatest(F.lit(2), F.floor(F.col("size") / 10).cast("int")))
    return runs.select(
        "template", "label", "exact", "length", F.col("size").alias("whole"), shift.alias("shift"),
        F.col("at").alias("place"), "pair", F.col("triple").alias("template_triple"),
    )


def scan_licenses(texts: DataFrame, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add what rows with a text column say about licenses.

    n_words counts the words (letters and digits, A-Z lower-cased). places
    lists the phrases that stand there word for word and the licenses found,
    each with label, exact, first word and share of its words. licenses are
    pairs of label and text, license_texts() unless given; each needs three
    words at least. They go to every task, so they should stay below some
    hundred thousand words. A NULL or empty text has no words and no places.
    Rows are never dropped. Columns of texts that are named n_words or places
    are replaced; others keep their values.
    """
    spark = texts.sparkSession
    names = [c for c in texts.columns if c not in ("text", "n_words", "places")]
    kept = F.struct(*names).alias("_kept") if names else F.lit(0).alias("_kept")
    rows = _runs(texts.select(F.monotonically_increasing_id().alias("_row"), kept, "text"), "_row", "_kept")
    templates = F.broadcast(_templates(spark, license_texts() if licenses is None else licenses))
    same = (rows["pair"] == templates["pair"]) & (F.col("exact") | (F.col("triple") == F.col("template_triple")))
    # A text without any match keeps its first word's row.
    found = rows.join(templates, same, "left").where("template IS NOT NULL OR at IS NULL OR at = 0")
    template = ["_row", "template", "label", "exact", "length", "whole", "shift"]
    # All steps work on one text's matches, so they are dealt once.
    votes = found.repartition("_row").groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_list(F.struct("at", "place")).alias("votes"), F.first("_kept").alias("_kept"), F.first("size").alias("_n")
    )
    ordered = Window.partitionBy("_row", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > F.col("shift"), F.lit(True))
    merged = votes.withColumn("_far", far.cast("int")).withColumn("group", F.sum("_far").over(ordered)).groupBy(*template, "group").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("matches"), F.first("_kept").alias("_kept"), F.first("_n").alias("_n")
    )
    followed = merged.withColumn("run", F.when(F.col("template").isNotNull(), F.expr(_FOLLOW)))
    share = F.col("run.best") / F.col("whole")
    held = share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)
    place = F.struct(F.col("run.start").cast("long").alias("first_word"), "label", "exact", share.alias("share"))
    out = followed.groupBy("_row").agg(
        F.first("_kept").alias("_kept"), F.first("_n").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(held, place))).alias("places"),
    )
    return out.select(*[F.col("_kept")[name].alias(name) for name in names], "n_words", "places")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with where its plain license phrases stand."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("places", lambda x: x.exact)
    starts = F.transform(base, lambda x: x.first_word)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x.label))), ",")
    return scan_licenses(documents).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda x: x.share)), F.lit(0.0)).alias("score"),
    )
