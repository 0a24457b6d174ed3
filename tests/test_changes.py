"""The log of what a refresh changes, against hand-worked answers and plain counting."""

from collections import Counter

from blotter.plans import jobs
from blotter.plans.changes import table_changes
from blotter.plans.inputs import load_clean
from blotter.plans.reports import PUBLISHED_TABLES, build_report


def test_repeats_nulls_and_new_columns(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, `2017` long")
    after = spark.createDataFrame([("a", 1, None), (None, 2, None), ("b", 3, 4), ("b", 3, 4)], "k string, `2017` long, `2018` long")
    # One ("a", 1) and ("b", 3) without 2018 go; two ("b", 3, 4) come.
    assert [tuple(r) for r in table_changes(before, after).collect()] == [(4, 4, 2, 2, ["2018"])]
    assert [tuple(r) for r in table_changes(before.limit(0), before.limit(0)).collect()] == [(0, 0, 0, 0, [])]


def test_log_covers_every_published_table(spark, odd):
    log = {r.report_table: r for r in jobs.refresh_change_log(spark, odd).collect()}
    assert set(log) == {table for _, table in PUBLISHED_TABLES}
    assert all(r.rows_before - r.removed + r.added == r.rows_after for r in log.values())
    t = load_clean(spark, odd)
    for name, table in PUBLISHED_TABLES:
        assert log[table].rows_before == build_report(name, t.c, t.o, t.d).count()
    years = Counter(r.YEAR for r in t.c.select("YEAR").collect())
    arrived = Counter(r.YEAR for r in spark.read.parquet(f"{odd}/incident_updates.parquet").select("YEAR").collect())
    changed = sum(1 for y in years if arrived[y])
    assert (log["year_crime_count"].removed, log["year_crime_count"].added) == (changed, len(arrived))
