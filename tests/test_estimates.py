"""Estimates stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from blotter.functions.columns import planar_distance_km
from blotter.plans import jobs
from blotter.sources import tables
from tests.compare import run_duck


def test_approx_distinct_within_five_percent(spark, root):
    d = f"{root}/sf0.1"
    got = {r[0]: r[1] for r in jobs.approx_distinct_incidents_by_district(spark, d).collect()}
    _, exact = run_duck(
        d,
        "SELECT DISTRICT, count(DISTINCT INCIDENT_NUMBER) FROM incidents "
        "WHERE DISTRICT IS NOT NULL AND INCIDENT_NUMBER IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_median_rank_within_one_percent(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_median_distance_by_district(spark, odd).collect()}
    raw = tables.read_incidents(spark, odd).where("DISTRICT IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL")
    dist = raw.select("DISTRICT", planar_distance_km("Lat", "Long").alias("d"))
    for district, values in dist.groupBy("DISTRICT").agg(F.sort_array(F.collect_list("d"))).collect():
        rows, median = got[district]
        assert rows == len(values)
        below = sum(1 for v in values if v < median)
        at_or_below = sum(1 for v in values if v <= median)
        tol = 0.01 * rows
        assert below - tol <= rows / 2 <= at_or_below + tol


def test_top_streets_meet_share(spark, odd):
    got = {r[0]: r[1] for r in jobs.approx_top_streets(spark, odd).collect()}
    _, exact = run_duck(odd, "SELECT STREET, count(*) FROM incidents WHERE STREET IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in exact)
    for street, count in exact:
        if count >= 0.01 * n:
            assert street in got
        if count < 0.009 * n:
            assert street not in got
        if street in got:
            assert abs(got[street] - count) <= 0.001 * n


def test_sampled_counts_scale_to_totals(spark, root):
    d = f"{root}/sf0.1"
    est = jobs.sampled_group_year_counts(spark, d)
    assert est.columns == ["OFFENSE_CODE_GROUP", "YEAR", "est_rows"]
    total = est.agg(F.sum("est_rows")).first()[0]
    n = tables.read_incidents(spark, d).count()
    # A 1% Bernoulli sample of ~200k rows: the total is within 10% with overwhelming odds.
    assert abs(total - n) <= 0.1 * n
