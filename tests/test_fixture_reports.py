"""The published reports on the hand-written fixture, against hand-worked answers."""

import tempfile

import pytest

from blotter.plans import jobs
from tests.fixture import ts, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="blotter-fixture-") + "/t")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_vandalism_dates_use_first_listed_name(spark, fixture_dir):
    got = rows(jobs.vandalism_dates_2017(spark, fixture_dir))
    assert got == sorted(
        [(ts("2017-01-01 21:30:00"), "VANDALISM"), (ts("2017-01-01 21:30:01"), "VANDALISM")], key=repr
    )


def test_unverified_district_rows(spark, fixture_dir):
    assert rows(jobs.unverified_district_rows(spark, fixture_dir)) == [
        ("I3", 20, "Robbery", "District Not Verifed")
    ]


def test_robbery_by_year(spark, fixture_dir):
    df = jobs.robbery_by_year(spark, fixture_dir)
    assert df.columns == ["YEAR", "Total Robbery in Year"]
    assert [tuple(r) for r in df.collect()] == [(2016, 2), (2017, 1)]


def test_unused_codes_ignore_null_fact_codes(spark, fixture_dir):
    assert rows(jobs.unused_offense_codes(spark, fixture_dir)) == [(40, "ARSON")]


def test_offenses_at_exact_second(spark, fixture_dir):
    assert rows(jobs.offenses_sunday_2130(spark, fixture_dir)) == [("MUGGING",), ("VANDALISM",)]


def test_district_running_count(spark, fixture_dir):
    assert rows(jobs.district_running_count(spark, fixture_dir)) == sorted(
        [("A1", 2016, 1, 1), ("A1", 2017, 3, 4), ("B2", 2018, 2, 2), ("Z8", 2016, 1, 1), ("Z9", 2016, 1, 1)],
        key=repr,
    )


def test_month_year_pivot_has_null_cells(spark, fixture_dir):
    df = jobs.month_year_pivot(spark, fixture_dir)
    assert df.columns == ["MONTH", "2016", "2017", "2018"]
    assert [tuple(r) for r in df.collect()] == [(1, None, 3, 2), (8, 4, None, None)]


def test_robbery_by_district_keeps_unknown_codes(spark, fixture_dir):
    assert [tuple(r) for r in jobs.robbery_by_district(spark, fixture_dir).collect()] == [
        ("A1", "North", 1),
        ("Z9", None, 1),
    ]


def test_peak_hour_keeps_ties(spark, fixture_dir):
    assert rows(jobs.peak_hour_by_weekday(spark, fixture_dir)) == sorted(
        [("Sunday", 21, 3), ("Monday", 9, 2), ("Monday", 10, 2), ("Tuesday", 0, 2)], key=repr
    )


def test_top_group_one_row_per_district(spark, fixture_dir):
    assert rows(jobs.top_offense_group_by_district(spark, fixture_dir)) == sorted(
        [
            ("A1", "North", "Vandalism", 2),
            ("B2", "South", "Auto Theft", 1),
            ("Z8", None, "Homicide", 1),
            ("Z9", None, "Robbery", 1),
        ],
        key=repr,
    )


def test_counts_by_year(spark, fixture_dir):
    assert [tuple(r) for r in jobs.incidents_by_year(spark, fixture_dir).collect()] == [
        (2016, 4),
        (2017, 3),
        (2018, 2),
    ]
    assert [tuple(r) for r in jobs.verbal_disputes_2018(spark, fixture_dir).collect()] == [(1,)]
    assert [tuple(r) for r in jobs.auto_theft_by_year(spark, fixture_dir).collect()] == [(2018, 1)]


def test_rankings(spark, fixture_dir):
    assert [tuple(r) for r in jobs.shootings_by_reporting_area(spark, fixture_dir).collect()] == [
        ("5", 2),
        ("7", 1),
    ]
    assert [tuple(r) for r in jobs.homicides_by_street(spark, fixture_dir).collect()] == [("ELM ST", 1)]


def test_radius_pivot_uses_flat_grid(spark, fixture_dir):
    df = jobs.radius_group_year_pivot(spark, fixture_dir)
    assert [tuple(r) for r in df.collect()] == [
        ("Auto Theft", None, None, 1),
        ("Homicide", 1, None, None),
        ("Robbery", 1, 1, None),
        ("Vandalism", None, 1, None),
        ("Verbal Disputes", None, None, 1),
    ]


def test_month_sets_merge_unknown_districts(spark, fixture_dir):
    got = [tuple(r) for r in jobs.offense_groups_by_district_aug_2016(spark, fixture_dir).collect()]
    assert got == [(None, ["Homicide", "Robbery"]), ("North", ["Homicide"])]


def test_great_circle_radius_differs_from_flat_grid(spark, fixture_dir):
    got = dict(tuple(r) for r in jobs.great_circle_radius_group_counts(spark, fixture_dir).collect())
    # I6 is 122 km out on the flat grid but about 90 km on the globe; I4 is
    # about 105 km out on the globe.
    assert got == {"Vandalism": 1, "Robbery": 1, "Homicide": 2, "Verbal Disputes": 1, "Auto Theft": 1}
