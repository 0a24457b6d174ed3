"""The seventeen published incident reports.

Each report is a function of the clean tables: ``c`` the clean incident
table, ``o`` the offense code lookup reduced to its first-listed names,
``d`` the police district lookup.  Parameters default to the values the
published reports use.  For reports that only count, ``c`` may also be a
table of counts (see :mod:`blotter.plans.summary`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import HQ_LAT, HQ_LONG, clock_time_is, planar_distance_km
from blotter.operators.aggregates import (
    argmax_with_ties,
    collect_sorted_set,
    global_count,
    group_count,
    pivot_count,
    running_sum,
    top_one_per_group,
)
from blotter.operators.lookups import attach_district_name, attach_offense_name, unused_codes
from blotter.plans.summary import NEAR_KM, by_place, by_time, rows_of

UNVERIFIED_LABEL = "District Not Verifed"


def vandalism_dates(c: DataFrame, o: DataFrame, name: str = "VANDALISM", year: int = 2017) -> DataFrame:
    """Event times of every row of one year whose code's first-listed name is ``name``.

    The name filter applies to the deduplicated lookup, so a code whose
    first listing has another name never matches.
    """
    named = o.where(F.col("NAME") == name)
    return attach_offense_name(c.where(F.col("YEAR") == year), named).select(
        "OCCURRED_ON_DATE", F.col("NAME").alias("Name")
    )


def unverified_district_rows(c: DataFrame, label: str = UNVERIFIED_LABEL) -> DataFrame:
    """Rows with no district, the label standing in for the district."""
    return c.where(F.col("DISTRICT").isNull()).select(
        "INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP", F.lit(label).alias("DISTRICT")
    )


def group_by_year(c: DataFrame, group: str | None = None, name: str = "count") -> DataFrame:
    """Rows per stored YEAR, of one category when ``group`` is given, by year."""
    rows = c if group is None else c.where(F.col("OFFENSE_CODE_GROUP") == group)
    return group_count(rows, "YEAR", name=name, n=rows_of(c)).orderBy("YEAR")


def robbery_by_year(c: DataFrame, group: str = "Robbery") -> DataFrame:
    return group_by_year(c, group, f"Total {group} in Year")


def unused_offense_codes(c: DataFrame, o: DataFrame) -> DataFrame:
    """Lookup codes that no incident row uses."""
    return unused_codes(o, c, "CODE", "OFFENSE_CODE").select("CODE", "NAME")


def offenses_at_time(
    c: DataFrame, o: DataFrame, day: str = "Sunday", time: str = "21:30:00"
) -> DataFrame:
    """Offense names of rows on one weekday at one clock second, repeats kept."""
    rows = c.where((F.col("DAY_OF_WEEK") == day) & clock_time_is("OCCURRED_ON_DATE", time))
    return attach_offense_name(rows, o).select("NAME")


def district_running_count(c: DataFrame) -> DataFrame:
    """Incident numbers per district and year, and the running total over years."""
    numbered = F.sum("numbered_rows") if "numbered_rows" in c.columns else F.count("INCIDENT_NUMBER")
    counts = group_count(c.where(F.col("DISTRICT").isNotNull()), "DISTRICT", "YEAR", name="count_incidents", n=numbered)
    return running_sum(counts, ["DISTRICT"], ["YEAR"], "count_incidents", "rolling_count_incidents")


def month_year_pivot(c: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Rows by MONTH (rows) and YEAR (columns); empty cells NULL."""
    return pivot_count(c, "MONTH", "YEAR", years, rows_of(c)).orderBy("MONTH")


def group_by_district(c: DataFrame, d: DataFrame, group: str = "Robbery") -> DataFrame:
    """Rows of one category per non-NULL district, with the district's name."""
    rows = c.where((F.col("OFFENSE_CODE_GROUP") == group) & F.col("DISTRICT").isNotNull())
    counts = group_count(rows, "DISTRICT", n=rows_of(c))
    return attach_district_name(counts, d).select("DISTRICT", "District_Name", "count").orderBy(
        "DISTRICT"
    )


def peak_hour_by_weekday(c: DataFrame) -> DataFrame:
    """Busiest hour of each weekday, all ties kept."""
    return argmax_with_ties(group_count(c, "DAY_OF_WEEK", "HOUR", n=rows_of(c)), ["DAY_OF_WEEK"]).select(
        "DAY_OF_WEEK", "HOUR", "count"
    )


def top_offense_group_by_district(c: DataFrame, d: DataFrame) -> DataFrame:
    """Commonest category per non-NULL district, exactly one row each.

    Ties go to the category first in binary order, NULL last.
    """
    counts = group_count(c.where(F.col("DISTRICT").isNotNull()), "DISTRICT", "OFFENSE_CODE_GROUP", n=rows_of(c))
    top = top_one_per_group(
        counts, ["DISTRICT"], [F.desc("count"), F.asc_nulls_last("OFFENSE_CODE_GROUP")]
    )
    return attach_district_name(top, d).select(
        "DISTRICT", "District_Name", "OFFENSE_CODE_GROUP", "count"
    )


def incidents_by_year(c: DataFrame) -> DataFrame:
    return group_by_year(c)


def group_year_count(c: DataFrame, group: str = "Verbal Disputes", year: int = 2018) -> DataFrame:
    """Rows of one category in one year, always one row."""
    rows = c.where((F.col("OFFENSE_CODE_GROUP") == group) & (F.col("YEAR") == year))
    return global_count(rows, n=rows_of(c))


def auto_theft_by_year(c: DataFrame, group: str = "Auto Theft") -> DataFrame:
    return group_by_year(c, group)


def shootings_by_reporting_area(c: DataFrame) -> DataFrame:
    """Reporting areas ranked by shooting rows, ties by area."""
    rows = c.where((F.col("SHOOTING") == "Y") & F.col("REPORTING_AREA").isNotNull())
    return group_count(rows, "REPORTING_AREA", n=rows_of(c)).orderBy(F.desc("count"), "REPORTING_AREA")


def group_by_street(c: DataFrame, group: str = "Homicide") -> DataFrame:
    """Streets ranked by rows of one category, ties by street."""
    rows = c.where((F.col("OFFENSE_CODE_GROUP") == group) & F.col("STREET").isNotNull())
    return group_count(rows, "STREET", n=rows_of(c)).orderBy(F.desc("count"), "STREET")


def radius_group_year_pivot(
    c: DataFrame,
    lat: float = HQ_LAT,
    long: float = HQ_LONG,
    km: float = NEAR_KM,
    years: list[int] | None = None,
) -> DataFrame:
    """Category-by-year counts of rows within a flat-grid radius of a point.

    A summary has such counts for the default radius only.
    """
    if "near_rows" in c.columns:
        rows, n = c.where("near_rows > 0"), F.sum("near_rows")
    else:
        rows, n = c.where(planar_distance_km("Lat", "Long", lat, long) <= km), None
    return pivot_count(rows, "OFFENSE_CODE_GROUP", "YEAR", years, n).orderBy("OFFENSE_CODE_GROUP")


def offense_groups_by_district_month(
    c: DataFrame, d: DataFrame, year: int = 2016, month: int = 8
) -> DataFrame:
    """Sorted distinct categories per district name in one month.

    Unknown district codes share the NULL name and merge into one row.
    """
    rows = c.where(
        (F.col("YEAR") == year) & (F.col("MONTH") == month) & F.col("DISTRICT").isNotNull()
    ).select("DISTRICT", "OFFENSE_CODE_GROUP")
    # Reduce to distinct (district, category) pairs before the lookup join.
    pairs = rows.distinct()
    named = attach_district_name(pairs, d)
    return collect_sorted_set(named, ["District_Name"], "OFFENSE_CODE_GROUP", "CRIME_GROUP").orderBy(
        "District_Name"
    )


# Destination table of each published report, in publishing order.
PUBLISHED_TABLES = [
    ("vandalism_dates_2017", "vandalism_2017"),
    ("unverified_district_rows", "fill_na"),
    ("robbery_by_year", "total_robbery"),
    ("unused_offense_codes", "missing_offences"),
    ("offenses_sunday_2130", "sunday_2130"),
    ("district_running_count", "rolling_count"),
    ("month_year_pivot", "pivot_YEAR"),
    ("robbery_by_district", "robbery_in_each_district"),
    ("peak_hour_by_weekday", "Day_incident_hour"),
    ("top_offense_group_by_district", "district_crime_count"),
    ("incidents_by_year", "year_crime_count"),
    ("verbal_disputes_2018", "verbal_dispute"),
    ("auto_theft_by_year", "auto_theft"),
    ("shootings_by_reporting_area", "shooting_df"),
    ("homicides_by_street", "homicide_df"),
    ("radius_group_year_pivot", "crimes_year_radius"),
    ("offense_groups_by_district_aug_2016", "list_crimes_aug_2016"),
]


# Reports that a summary answers by its counts per place; peak_hour_by_weekday takes those per time.
COUNTED_BY_PLACE = (
    "robbery_by_year",
    "district_running_count",
    "month_year_pivot",
    "robbery_by_district",
    "top_offense_group_by_district",
    "incidents_by_year",
    "verbal_disputes_2018",
    "auto_theft_by_year",
    "radius_group_year_pivot",
    "offense_groups_by_district_aug_2016",
)


# Reports that need few incident rows, which few_rows finds for all of them at once.
FROM_FEW_ROWS = (
    "vandalism_dates_2017",
    "unverified_district_rows",
    "offenses_sunday_2130",
    "shootings_by_reporting_area",
    "homicides_by_street",
)


def few_rows(c: DataFrame, o: DataFrame) -> DataFrame:
    """The rows of ``c`` that any report of FROM_FEW_ROWS takes, each once, in the columns they need.

    Those reports come out the same from these rows as from ``c``, which is
    then read once for all of them.
    """
    named = attach_offense_name(c, o.where(F.col("NAME") == "VANDALISM"), "left")
    return named.where(
        ((F.col("YEAR") == 2017) & F.col("NAME").isNotNull())
        | F.col("DISTRICT").isNull()
        | ((F.col("DAY_OF_WEEK") == "Sunday") & clock_time_is("OCCURRED_ON_DATE", "21:30:00"))
        | (F.col("SHOOTING") == "Y")
        | (F.col("OFFENSE_CODE_GROUP") == "Homicide")
    ).select(
        "INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP", "DISTRICT", "REPORTING_AREA",
        "SHOOTING", "OCCURRED_ON_DATE", "YEAR", "DAY_OF_WEEK", "STREET",
    )


def build_report(
    name: str,
    c: DataFrame,
    o: DataFrame,
    d: DataFrame,
    summary: DataFrame | None = None,
    few: DataFrame | None = None,
) -> DataFrame:
    """One published report by name, over the clean tables.

    With a summary of ``c`` or its :func:`few_rows`, the reports that these answer don't read ``c``.
    """
    if few is not None and name in FROM_FEW_ROWS:
        c = few
    if summary is not None and name in COUNTED_BY_PLACE:
        c = by_place(summary)
    elif summary is not None and name == "peak_hour_by_weekday":
        c = by_time(summary)
    builders = {
        "vandalism_dates_2017": lambda: vandalism_dates(c, o),
        "unverified_district_rows": lambda: unverified_district_rows(c),
        "robbery_by_year": lambda: robbery_by_year(c),
        "unused_offense_codes": lambda: unused_offense_codes(c, o),
        "offenses_sunday_2130": lambda: offenses_at_time(c, o),
        "district_running_count": lambda: district_running_count(c),
        "month_year_pivot": lambda: month_year_pivot(c),
        "robbery_by_district": lambda: group_by_district(c, d),
        "peak_hour_by_weekday": lambda: peak_hour_by_weekday(c),
        "top_offense_group_by_district": lambda: top_offense_group_by_district(c, d),
        "incidents_by_year": lambda: incidents_by_year(c),
        "verbal_disputes_2018": lambda: group_year_count(c),
        "auto_theft_by_year": lambda: auto_theft_by_year(c),
        "shootings_by_reporting_area": lambda: shootings_by_reporting_area(c),
        "homicides_by_street": lambda: group_by_street(c),
        "radius_group_year_pivot": lambda: radius_group_year_pivot(c),
        "offense_groups_by_district_aug_2016": lambda: offense_groups_by_district_month(c, d),
    }
    return builders[name]()
