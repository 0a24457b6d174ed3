"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns, further ones included and
whatever they are called; the last returns packed sequences. run() writes each
stage's result to the shared folder; a named run that was stopped goes on from
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_benchmark_passages
from blotter.llm.language import UNDETERMINED, identify_languages, train_on
from blotter.llm.near_duplicates import near_duplicate_groups
from blotter.llm.packing import default_tokenizer, pack_pieces, token_pieces
from blotter.llm.personal_data import mask_personal_data
from blotter.llm.storage import discard, finished, stored, stored_before
from blotter.session import output_dir


def _texts(docs: DataFrame) -> DataFrame:
    """The texts, with all other columns in one, so that no operator meets their names."""
    return docs.select(F.struct(F.lit(0), *(c for c in docs.columns if c != "text")).alias("others"), "text")


def _with_others(rows: DataFrame, docs: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of docs again, some of them with new values."""
    return rows.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the language that the text is written in; texts without any letters go."""
    predicted = identify_languages(_texts(docs), train_on(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return _with_others(predicted, docs, {"text": F.col("text"), "lang": F.col("lang_pred")})


def _named(docs: DataFrame) -> DataFrame:
    """doc_id, text and its hash _text, which name a row, and the whole row as _row, whatever its columns are called."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("_text"), F.struct(*docs.columns).alias("_row"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id.

    Texts without words are no duplicates of anything and stay.
    """
    named = _named(docs)
    grouped = finished(lambda: near_duplicate_groups(named.select("doc_id", "_text", "text")))
    copies = grouped.where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "_text")).alias("first")
    )
    first = copies.select("first.doc_id", "first._text", F.lit(True).alias("_first"))
    wordless = grouped.where("group IS NULL").select("doc_id", "_text", F.lit(False).alias("_first"))
    kept = stored(first.union(wordless).distinct())
    same = named["doc_id"].eqNullSafe(kept["doc_id"]) & (named["_text"] == kept["_text"])
    rows = named.join(kept, same).select(named["doc_id"], named["_text"], "_row", "_first")
    # Rows that agree in doc_id and text are copies too.
    copy = Window.partitionBy("doc_id", "_text").orderBy("doc_id", "_text")
    rows = rows.withColumn("_copy", F.row_number().over(copy))
    return rows.where("_copy = 1 OR NOT _first").select("_row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    named = _named(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    passages = lambda: find_benchmark_passages(named.select("doc_id", "_text", "text"), benchmark)
    found = finished(lambda: passages().select("doc_id", "_text").distinct())
    same = named["doc_id"].eqNullSafe(found["doc_id"]) & (named["_text"] == found["_text"])
    return named.join(found, same, "left_anti").select("_row.*")


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; no document goes."""
    masked = mask_personal_data(_texts(docs))
    return _with_others(masked, docs, {"text": F.col("text"), "n_chars": F.length("text").cast("long")})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece, with its token ids, its place in a training sequence."""
    return pack_pieces(token_pieces(docs, default_tokenizer(), keep_ids=True))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the documents table in sf_dir.

    With a name, a run that was stopped goes on after the last stage that a run
    of the same name finished, and a finished one is read again. Of the tables that
    this run writes, only the result stays.
    """
    folders = [f"{output_dir(spark)}/corpus/{name}/{k}" if name else None for k in range(len(STAGES))]
    docs, first = spark.read.parquet(f"{sf_dir}/documents.parquet"), 0
    for k in reversed(range(len(STAGES) if name else 0)):
        if (before := stored_before(spark, folders[k])) is not None:
            docs, first = before, k + 1
            break
    for k in range(first, len(STAGES)):
        result = finished(lambda: STAGES[k][1](spark, docs, sf_dir), folders[k])
        if k > first:
            discard(docs)
        docs = result
    return docs
