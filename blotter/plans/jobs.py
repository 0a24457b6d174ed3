"""Entry points: one function per job, taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Each function
returns the job's result as a DataFrame; jobs with side effects (writes,
streams) do their work in a fresh folder under the cluster's shared
folder and return the table they produced.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean_incidents
from blotter.plans import (
    analytics, changes, estimates, feed, hotspots, models, patrol, quality, register, repair, reports, screening,
)
from blotter.plans.inputs import CleanTables, load_clean
from blotter.plans.publish import (
    load_clean_incidents,
    load_clean_offense_codes,
    maintain_report_summary,
    publish_report_checked,
    refresh_all_reports,
)
from blotter.session import output_dir
from blotter.sources import tables
from blotter.sources.releases import Releases


def _report(name: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        t = load_clean(spark, data_dir)
        return reports.build_report(name, t.c, t.o, t.d)

    job.__name__ = name
    job.__doc__ = doc
    return job


vandalism_dates_2017 = _report(
    "vandalism_dates_2017", "Event times of 2017 rows whose code's first-listed name is VANDALISM."
)
unverified_district_rows = _report(
    "unverified_district_rows", "Rows without a district, labelled 'District Not Verifed'."
)
robbery_by_year = _report("robbery_by_year", "Robbery rows per year, as 'Total Robbery in Year'.")
unused_offense_codes = _report("unused_offense_codes", "Lookup codes that no incident row uses.")
offenses_sunday_2130 = _report(
    "offenses_sunday_2130", "Offense names of rows on a Sunday at exactly 21:30:00."
)
district_running_count = _report(
    "district_running_count", "Incident numbers per district and year, with the running total over years."
)
month_year_pivot = _report("month_year_pivot", "Rows by month (rows) and year (one column per year).")
robbery_by_district = _report(
    "robbery_by_district", "Robbery rows per district, with the district's name."
)
peak_hour_by_weekday = _report(
    "peak_hour_by_weekday", "The busiest hour or hours of each weekday, ties kept."
)
top_offense_group_by_district = _report(
    "top_offense_group_by_district", "The commonest category of each district, exactly one row each."
)
incidents_by_year = _report("incidents_by_year", "All rows per year.")
verbal_disputes_2018 = _report(
    "verbal_disputes_2018", "Verbal Disputes rows in 2018, as a one-row table."
)
auto_theft_by_year = _report("auto_theft_by_year", "Auto Theft rows per year.")
shootings_by_reporting_area = _report(
    "shootings_by_reporting_area", "Reporting areas ranked by shooting rows."
)
homicides_by_street = _report("homicides_by_street", "Streets ranked by Homicide rows.")
radius_group_year_pivot = _report(
    "radius_group_year_pivot",
    "Rows per category and year within 111 km of headquarters on the flat grid.",
)
offense_groups_by_district_aug_2016 = _report(
    "offense_groups_by_district_aug_2016",
    "Sorted distinct categories per district name in August 2016.",
)


# Further analyses over the clean tables.



def _over_clean(fn, *parts: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        t = load_clean(spark, data_dir)
        return fn(*[getattr(t, p) for p in parts])

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


district_daily_rolling_7day = _over_clean(analytics.district_daily_rolling_7day, "c")
district_daily_spikes = _over_clean(analytics.district_daily_spikes, "c")
top_offense_names_by_year = _over_clean(analytics.top_offense_names_by_year, "c", "o")
ucr_part_year_counts = _over_clean(analytics.ucr_part_year_counts, "c")
daily_incident_counts = _over_clean(analytics.daily_incident_counts, "c")
district_month_running_count = _over_clean(analytics.district_month_running_count, "c")
weekday_hour_matrix = _over_clean(analytics.weekday_hour_matrix, "c")
peak_hour_by_offense_group = _over_clean(analytics.peak_hour_by_offense_group, "c")
offense_group_share_by_district = _over_clean(analytics.offense_group_share_by_district, "c")
offense_group_year_change = _over_clean(analytics.offense_group_year_change, "c")
top_streets_by_district = _over_clean(analytics.top_streets_by_district, "c")
shooting_rate_by_district = _over_clean(analytics.shooting_rate_by_district, "c")
distinct_incidents_by_district_year = _over_clean(
    analytics.distinct_incidents_by_district_year, "c"
)
offense_name_counts = _over_clean(analytics.offense_name_counts, "c", "o")
unknown_district_codes = _over_clean(analytics.unknown_district_codes, "c", "d")
offense_codes_preview = _over_clean(analytics.offense_codes_preview, "o")
incident_distance_to_hq = _over_clean(analytics.incident_distance_to_hq, "c")
great_circle_radius_group_counts = _over_clean(analytics.great_circle_radius_group_counts, "c")
year_month_group_rollup = _over_clean(analytics.year_month_group_rollup, "c")
grid_cell_counts = _over_clean(analytics.grid_cell_counts, "c")
district_centroids = _over_clean(analytics.district_centroids, "c")
district_year_pivot = _over_clean(analytics.district_year_pivot, "c")
offense_group_variants = _over_clean(analytics.offense_group_variants, "c")
street_name_variants = _over_clean(analytics.street_name_variants, "c")
code_group_conflicts = _over_clean(analytics.code_group_conflicts, "c")
chronic_locations = _over_clean(analytics.chronic_locations, "c")
offense_group_pairs = _over_clean(analytics.offense_group_pairs, "c")
coordinate_quality_by_district = _over_clean(quality.coordinate_quality_by_district, "c")
approx_distinct_incidents_by_district = _over_clean(
    estimates.approx_distinct_incidents_by_district, "c"
)
approx_median_distance_by_district = _over_clean(estimates.approx_median_distance_by_district, "c")
approx_top_streets = _over_clean(estimates.approx_top_streets, "c")
sampled_group_year_counts = _over_clean(estimates.sampled_group_year_counts, "c")


def unknown_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense codes used by incidents that no listing of the lookup has."""
    t = load_clean(spark, data_dir)
    return analytics.unknown_offense_codes(t.c, tables.read_offense_codes(spark, data_dir))


# Analyses of the raw rows.


def multi_offense_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents recorded with two or more distinct offense rows."""
    return analytics.multi_offense_incidents(tables.read_incidents(spark, data_dir))


def duplicate_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows that occur more than once, with their number of copies."""
    return quality.duplicate_rows(tables.read_incidents(spark, data_dir))


def null_profile_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and blank values per column of the incident extract."""
    return quality.null_profile(tables.read_incidents(spark, data_dir))


def calendar_field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored calendar fields disagree with the event time."""
    return quality.calendar_field_mismatches(tables.read_incidents(spark, data_dir))


def check_inputs_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input and whether a refresh may go on."""
    return quality.input_row_counts(
        {
            name: tables.read_table(spark, data_dir, name)
            for name in ("incidents", "offense_codes", "police_districts")
        }
    )


def repair_incident_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with missing categories and places filled from the table's own evidence."""
    return repair.repair_incident_gaps(tables.read_incidents(spark, data_dir))


def assign_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A district for every incident row without a known one, from the rows around the same place."""
    return repair.assign_missing_districts(
        tables.read_incidents(spark, data_dir), tables.read_police_districts(spark, data_dir)
    )


# Patrol planning.


def district_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row's distance to the police station of its own district."""
    return patrol.district_station_distance(
        tables.read_incidents(spark, data_dir), tables.read_table(spark, data_dir, "district_stations")
    )


def district_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and year-to-date rows per district and category, against the periods before."""
    return patrol.district_period_comparison(tables.read_incidents(spark, data_dir))


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burglaries that follow another one nearby within four weeks."""
    return patrol.near_repeat_burglaries(tables.read_incidents(spark, data_dir))


# Analyses of the incident feed.


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the files that have arrived change in each published table."""
    before = load_clean(spark, data_dir)
    updates = clean_incidents(tables.read_incident_updates(spark, data_dir))
    after = CleanTables(c=before.c.unionByName(updates.select(*before.c.columns)), o=before.o, d=before.d)
    return changes.refresh_change_log(before, after)


def update_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered incident file: size, repeats, incidents, time range and late rows."""
    return feed.update_batch_summary(tables.read_incident_updates(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each delivered file's rows arrive, by lateness bucket."""
    return feed.feed_lateness_profile(tables.read_incident_updates(spark, data_dir))


def amended_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that arriving files extend after the base extract."""
    return feed.amended_incidents(
        tables.read_incidents(spark, data_dir), tables.read_incident_updates(spark, data_dir)
    )


def estimate_unreported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each week of the feed have yet to arrive."""
    return feed.estimate_unreported_rows(tables.read_incident_updates(spark, data_dir))


def screen_arriving_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pass sound rows of the received files on, and return the faulty ones with the reasons.

    Both are kept in ``folder``, where a file that was screened before adds nothing. By
    default each ``data_dir`` has its own one in :func:`blotter.session.output_dir`.
    """
    folder = folder or f"{output_dir(spark)}/screened/{sha256(data_dir.encode()).hexdigest()[:16]}"
    return screening.screen_rows(
        spark,
        tables.read_incident_updates(spark, data_dir),
        tables.read_offense_codes(spark, data_dir),
        tables.read_police_districts(spark, data_dir),
        folder,
    )


def build_incident_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the register of all incidents in the base extract and the received files, and return it."""
    releases = Releases(spark, f"{output_dir(spark)}/incident_register")
    sources = tables.read_incidents(spark, data_dir), tables.read_incident_updates(spark, data_dir)
    releases.publish(lambda sink: sink.replace(register.incident_register(*sources), "register"))
    return releases.read("register")


# Spatial hot spots and learned models.

density_hotspot_regions = _over_clean(hotspots.density_hotspot_regions, "c")
hotspot_kmeans = _over_clean(hotspots.hotspot_kmeans, "c")
shooting_risk_model = _over_clean(models.shooting_risk_model, "c")
district_weekly_forecast = _over_clean(models.district_weekly_forecast, "c")


def incident_proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of three or more same-day incidents chained within 100 metres."""
    return hotspots.incident_proximity_clusters(tables.read_incidents(spark, data_dir))


__all__ = [name for name in dir() if not name.startswith('_')]
