"""Relations between reports that must hold on any data, and stable sort orders."""

from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents, first_listed_names
from blotter.plans import jobs, reports
from blotter.sources import tables


def test_month_pivot_column_totals_equal_year_counts(spark, odd):
    pivot = jobs.month_year_pivot(spark, odd)
    totals = pivot.agg(*[F.sum(F.col(f"`{y}`")).alias(y) for y in pivot.columns[1:]]).first()
    by_year = {str(r["YEAR"]): r["count"] for r in jobs.incidents_by_year(spark, odd).collect()}
    assert totals.asDict() == by_year


def test_year_counts_sum_to_table_size(spark, odd):
    total = jobs.incidents_by_year(spark, odd).agg(F.sum("count")).first()[0]
    assert total == tables.read_incidents(spark, odd).count()


def test_running_count_ends_at_district_total(spark, odd):
    rc = jobs.district_running_count(spark, odd)
    last = rc.groupBy("DISTRICT").agg(F.max_by("rolling_count_incidents", "YEAR").alias("last"))
    totals = rc.groupBy("DISTRICT").agg(F.sum("count_incidents").alias("total"))
    assert last.join(totals, "DISTRICT").where("last != total").count() == 0


def test_unused_codes_share_nothing_with_facts(spark, odd):
    unused = jobs.unused_offense_codes(spark, odd)
    used = tables.read_incidents(spark, odd).select(F.col("OFFENSE_CODE").alias("CODE"))
    assert unused.join(used, "CODE").count() == 0


def test_repartitioning_changes_no_result(spark, odd):
    raw = tables.read_incidents(spark, odd)
    o = first_listed_names(tables.read_offense_codes(spark, odd))
    d = tables.read_police_districts(spark, odd)
    for name, _ in reports.PUBLISHED_TABLES:
        a = reports.build_report(name, clean_incidents(raw), o, d)
        b = reports.build_report(name, clean_incidents(raw.repartition(37)), o, d)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())), name


def test_sorted_reports_come_in_order(spark, odd):
    years = [r["YEAR"] for r in jobs.incidents_by_year(spark, odd).collect()]
    assert years == sorted(years)
    areas = [tuple(r) for r in jobs.shootings_by_reporting_area(spark, odd).collect()]
    assert areas == sorted(areas, key=lambda r: (-r[1], r[0]))
    streets = [tuple(r) for r in jobs.homicides_by_street(spark, odd).collect()]
    assert streets == sorted(streets, key=lambda r: (-r[1], r[0]))
    districts = [r["DISTRICT"] for r in jobs.robbery_by_district(spark, odd).collect()]
    assert districts == sorted(districts)
    months = [r["MONTH"] for r in jobs.month_year_pivot(spark, odd).collect()]
    assert months == sorted(months)


def test_first_listed_name_wins_over_smaller_later_name(spark):
    rows = [(5, "ZEBRA", 1), (5, "APPLE", 2), (6, "X", 3), (6, "X", 3)]
    df = spark.createDataFrame(rows, "CODE int, NAME string, SEQ long")
    assert sorted(tuple(r) for r in first_listed_names(df).collect()) == [(5, "ZEBRA"), (6, "X")]


def test_cleaning_changes_only_two_columns(spark, odd):
    raw = tables.read_incidents(spark, odd)
    clean = clean_incidents(raw)
    assert clean.count() == raw.count()
    assert "OFFENSE_DESCRIPTION" not in clean.columns
    assert clean.where("SHOOTING IS NULL").count() == 0
    assert clean.where("REPORTING_AREA = ' '").count() == 0
    blanks = raw.where("REPORTING_AREA = ' '").count()
    assert clean.where("REPORTING_AREA IS NULL").count() == raw.where("REPORTING_AREA IS NULL").count() + blanks
