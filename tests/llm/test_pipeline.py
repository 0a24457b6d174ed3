"""The whole pipeline on a small sample of documents."""

import uuid

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("doc_id") < 150)
    docs = docs.union(docs.where("doc_id < 5")).union(docs.where("doc_id = 7").withColumn("text", F.lit(None).cast("string")))
    # Further columns, named like some that the stages make themselves.
    more = ("score", "group", "name", "share", "item_id", "_text", "_row", "_first", "lang_pred", "personal_data", "others")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in more})
    docs = docs.withColumn("seen", F.create_map(F.lit("id"), "doc_id"))
    names, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == names
        changed = [F.col(f"`{name}`") != F.concat(F.lit(name), "doc_id") for name in more]
        assert docs.where(F.greatest(*changed) | (F.col("seen")["id"] != F.col("doc_id"))).count() == 0
        counts.append(docs.count())
    assert counts[1] == counts[0] - 1  # the NULL text
    assert 100 < counts[2] <= 150 and counts[3] <= counts[2] and counts[4] == counts[3]
    assert docs.where("text LIKE '%@mail%'").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("ids IS NULL OR size(ids) != length").count() == 0


def test_a_stopped_run_goes_on_where_it_was(spark, sf001, monkeypatch):
    calls = []

    def stage(name, fail=False):
        def work(spark, docs, folder):
            calls.append(name)
            if fail:
                raise RuntimeError("stopped for this test")
            return stored(docs.where(F.col("doc_id") % 2 == 0)).withColumn("doc_id", F.expr("doc_id div 2"))
        return name, work

    name = uuid.uuid4().hex
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", fail=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf001, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    counts = [corpus_pipeline.run(spark, sf001, name).count() for _ in range(2)]
    assert calls == ["a", "b", "c", "c"] and counts == [125, 125]
