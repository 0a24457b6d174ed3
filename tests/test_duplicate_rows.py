"""Repeated rows, found without shuffling the others."""

from pyspark.sql import functions as F

from blotter.plans.quality import duplicate_rows


def test_only_rows_with_marked_hashes_are_shuffled(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 2 == 0, F.lit("even")).alias("kind"))
    again = rows.where("id % 500 < 2")
    df = rows.union(again).union(again.where("id = 1"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        found = duplicate_rows(df)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set(key, before)
    expected = {(i + k, None if k else "even", 3 if i + k == 1 else 2) for i in range(0, 5000, 500) for k in (0, 1)}
    assert got == expected
