"""Small operators: windows, top rows, Python column functions and column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.columns import (
    blank_to_null,
    case_when,
    clock_time_is,
    collapsed_upper,
    fill_null_default,
    haversine_km,
    is_blank,
    planar_distance_km,
    trimmed_upper,
    weekday_name,
)
from blotter.operators.aggregates import (
    argmax_with_ties,
    running_sum,
    top_n,
    top_one_per_group,
    with_partition_max,
)
from blotter.operators.udf import apply_python


def test_partition_max_and_argmax(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 1, 1)], "k string, h int, count long")
    got = sorted(tuple(r) for r in with_partition_max(df, ["k"], "count", "m").collect())
    assert got == [("a", 1, 5, 5), ("a", 2, 5, 5), ("a", 3, 4, 5), ("b", 1, 1, 1)]
    assert sorted(tuple(r) for r in argmax_with_ties(df, ["k"]).collect()) == [("a", 1, 5), ("a", 2, 5), ("b", 1, 1)]


def test_top_one_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame([("d", None, 2), ("d", "B", 2), ("d", "A", 1)], "k string, g string, count long")
    got = top_one_per_group(df, ["k"], [F.desc("count"), F.asc_nulls_last("g")]).collect()
    assert [tuple(r) for r in got] == [("d", "B", 2)]


def test_running_sum_uses_range_frame(spark):
    df = spark.createDataFrame([("a", 2016, 1), ("a", 2017, 3), ("a", 2018, 2)], "k string, y int, n long")
    got = [r["run"] for r in running_sum(df, ["k"], ["y"], "n", "run").orderBy("y").collect()]
    assert got == [1, 4, 6]


def test_top_n_is_sorted(spark):
    df = spark.range(100).withColumn("v", (F.col("id") * 37) % 101)
    expected = sorted(((i * 37) % 101 for i in range(100)), reverse=True)[:3]
    assert [r["v"] for r in top_n(df, 3, [F.desc("v")]).collect()] == expected


def test_python_function_sees_nulls(spark):
    df = spark.createDataFrame([("E2",), (None,)], "DISTRICT string")
    out = apply_python(df, "DISTRICT", lambda v: "missing" if v is None else v.lower(), "string")
    assert sorted(r[0] for r in out.collect()) == ["e2", "missing"]


def test_column_expressions(spark):
    row = spark.createDataFrame(
        [(None, " ", "  Robbery ", "a   b", dt.datetime(2017, 1, 1, 21, 30, 0, 500000), 42.35, -71.06)],
        "s string, ra string, g string, st string, ts timestamp_ntz, lat double, long double",
    ).select(
        fill_null_default("s", "N").alias("fill"),
        blank_to_null("ra").alias("blank"),
        case_when(F.col("s") == "Y", F.lit(1), F.lit(0)).alias("cw"),
        trimmed_upper("g").alias("tu"),
        collapsed_upper("st").alias("cu"),
        is_blank("ra").alias("isb"),
        clock_time_is("ts", "21:30:00").alias("clock"),
        weekday_name("ts").alias("wd"),
        planar_distance_km("lat", "long").alias("flat"),
        haversine_km("lat", "long").alias("globe"),
    ).first()
    assert row["fill"] == "N" and row["blank"] is None and row["cw"] == 0
    assert row["tu"] == "ROBBERY" and row["cu"] == "A B" and row["isb"] is True
    assert row["clock"] is True and row["wd"] == "Sunday"
    assert abs(row["flat"] - 111 * ((42.35 - 42.33397849555639) ** 2 + (-71.06 + 71.09079628933894) ** 2) ** 0.5) < 1e-9
    assert 2.5 < row["globe"] < 3.5


def test_recommended_settings_apply_and_override(spark):
    from blotter.session import RECOMMENDED_CONF, apply_recommended_conf

    keys = list(RECOMMENDED_CONF)
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        apply_recommended_conf(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"})
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_command_line_runs_a_job(spark, odd, tmp_path):
    from blotter.__main__ import job_names, main

    assert "refresh_all_reports" in job_names() and "incidents_by_year" in job_names()
    out = str(tmp_path / "by_year")
    assert main(["incidents_by_year", odd, "--output", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert sum(n for _, n in got) == spark.read.parquet(f"{odd}/incidents.parquet").count()


def test_clock_time_ignores_the_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2017-03-12 02:30:00' AS t")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.where(clock_time_is("t", "02:30:00")).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
