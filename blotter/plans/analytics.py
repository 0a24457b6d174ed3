"""Further incident analyses: daily and monthly trends, rankings, shares,
year-over-year change, rollups, spatial grids and spelling variants.

Inputs are the clean incident table ``c`` (or the raw extract where a
report is about the raw rows), the first-listed offense names ``o`` and
the police districts ``d``.  Every analysis aggregates before it ranks or
windows, so windows only ever see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from blotter.functions.columns import (
    HQ_LAT,
    HQ_LONG,
    calendar_date,
    collapsed_upper,
    haversine_km,
    is_geocoded,
    planar_distance_km,
    trimmed_upper,
)
from blotter.operators.aggregates import (
    argmax_with_ties,
    fill_date_gaps,
    group_count,
    pivot_count,
    rank_within,
    share_of_partition,
    top_k_with_ties,
)
from blotter.operators.lookups import attach_offense_name, unknown_keys


def _shot():
    """1 for a row with SHOOTING exactly 'Y', else 0."""
    return (F.col("SHOOTING") == "Y").cast("long")


def _with_district(c: DataFrame) -> DataFrame:
    return c.where(F.col("DISTRICT").isNotNull())


def _daily_district_counts(c: DataFrame) -> DataFrame:
    return group_count(
        _with_district(c).select("DISTRICT", calendar_date("OCCURRED_ON_DATE").alias("incident_date")),
        "DISTRICT",
        "incident_date",
    )


def district_daily_rolling_7day(c: DataFrame) -> DataFrame:
    """Per district and day with rows: the day's count and the 7-day total ending that day."""
    daily = _daily_district_counts(c).withColumn("_day", F.unix_date("incident_date"))
    w = W.partitionBy("DISTRICT").orderBy("_day").rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("count").over(w)).drop("_day")


def district_daily_spikes(c: DataFrame, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """District-days whose count exceeds the mean plus ``sigmas`` population
    standard deviations of the previous ``days`` daily counts (zeros included).

    The calendar of each district is filled from its first to its last
    date with rows, so quiet days count as 0 in the baseline.
    """
    filled = fill_date_gaps(_daily_district_counts(c), ["DISTRICT"], "incident_date", "count")
    w = W.partitionBy("DISTRICT").orderBy("incident_date").rowsBetween(-days, -1)
    first = W.partitionBy("DISTRICT")
    scored = filled.select(
        "DISTRICT",
        "incident_date",
        "count",
        F.min("incident_date").over(first).alias("_first"),
        F.avg(F.col("count").cast("double")).over(w).alias("baseline_mean"),
        F.stddev_pop(F.col("count").cast("double")).over(w).alias("baseline_sd"),
    )
    considered = F.datediff("incident_date", "_first") >= days
    return scored.where(
        considered
        & (F.col("count") > 0)
        & (F.col("count") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).drop("_first")


def top_offense_names_by_year(c: DataFrame, o: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest offense names of each year, ties kept."""
    named = attach_offense_name(c.select("YEAR", "OFFENSE_CODE"), o)
    counts = group_count(named, "YEAR", "NAME")
    return top_k_with_ties(counts, ["YEAR"], k)


def ucr_part_year_counts(c: DataFrame) -> DataFrame:
    """Rows and shooting rows per crime-reporting part and year."""
    return c.groupBy("UCR_PART", "YEAR").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_shot()).alias("shootings")
    )


def daily_incident_counts(c: DataFrame) -> DataFrame:
    """Rows, distinct incidents and shooting rows per calendar day."""
    return (
        c.withColumn("incident_date", calendar_date("OCCURRED_ON_DATE"))
        .groupBy("incident_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("INCIDENT_NUMBER").alias("incidents"),
            F.sum(_shot()).alias("shootings"),
        )
    )


def district_month_running_count(c: DataFrame) -> DataFrame:
    """Rows per district and month, and the running total over the district's months."""
    counts = group_count(_with_district(c), "DISTRICT", "YEAR", "MONTH")
    w = W.partitionBy("DISTRICT").orderBy("YEAR", "MONTH").rowsBetween(
        W.unboundedPreceding, W.currentRow
    )
    return counts.withColumn("running_count", F.sum("count").over(w))


def weekday_hour_matrix(c: DataFrame) -> DataFrame:
    """Rows per weekday and hour, with the hour's share of its weekday."""
    return share_of_partition(group_count(c, "DAY_OF_WEEK", "HOUR"), ["DAY_OF_WEEK"], "count", "share")


def peak_hour_by_offense_group(c: DataFrame) -> DataFrame:
    """The busiest hour or hours of each category, ties kept."""
    return argmax_with_ties(group_count(c, "OFFENSE_CODE_GROUP", "HOUR"), ["OFFENSE_CODE_GROUP"])


def offense_group_share_by_district(c: DataFrame) -> DataFrame:
    """Each category's count, share of its district and rank within it."""
    counts = group_count(_with_district(c), "DISTRICT", "OFFENSE_CODE_GROUP")
    shared = share_of_partition(counts, ["DISTRICT"], "count", "share")
    return rank_within(shared, ["DISTRICT"])


def offense_group_year_change(c: DataFrame) -> DataFrame:
    """Count per category and year, the count of the year before, and the change."""
    counts = group_count(c, "OFFENSE_CODE_GROUP", "YEAR")
    w = W.partitionBy("OFFENSE_CODE_GROUP").orderBy("YEAR").rangeBetween(-1, -1)
    return counts.withColumn("prev_count", F.sum("count").over(w)).withColumn(
        "change", F.col("count") - F.col("prev_count")
    )


def top_streets_by_district(c: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest streets of each district, ties kept."""
    rows = _with_district(c).where(F.col("STREET").isNotNull())
    return top_k_with_ties(group_count(rows, "DISTRICT", "STREET"), ["DISTRICT"], k)


def shooting_rate_by_district(c: DataFrame) -> DataFrame:
    """Rows, shooting rows and shooting rate per district and year."""
    return (
        _with_district(c)
        .groupBy("DISTRICT", "YEAR")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(_shot()).alias("shootings"))
        .withColumn("rate", F.col("shootings") / F.col("rows"))
    )


def distinct_incidents_by_district_year(c: DataFrame) -> DataFrame:
    """Offense rows and distinct incident numbers per district and year."""
    return (
        _with_district(c)
        .groupBy("DISTRICT", "YEAR")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("INCIDENT_NUMBER").alias("incidents"))
    )


def offense_name_counts(c: DataFrame, o: DataFrame) -> DataFrame:
    """Rows and distinct used codes per first-listed offense name."""
    named = attach_offense_name(c.select("OFFENSE_CODE"), o)
    return named.groupBy("NAME").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("OFFENSE_CODE").alias("codes")
    )


def _key_usage(c: DataFrame, key: str) -> DataFrame:
    return c.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("OCCURRED_ON_DATE").alias("first_seen"),
        F.max("OCCURRED_ON_DATE").alias("last_seen"),
    )


def unknown_offense_codes(c: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Codes used by incidents but listed nowhere in the lookup."""
    return unknown_keys(_key_usage(c, "OFFENSE_CODE"), offense_codes, "OFFENSE_CODE", "CODE")


def unknown_district_codes(c: DataFrame, d: DataFrame) -> DataFrame:
    """District codes used by incidents but missing from the district table."""
    return unknown_keys(_key_usage(c, "DISTRICT"), d, "DISTRICT", "District_Code")


def offense_codes_preview(o: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest codes of the deduplicated lookup, in code order."""
    return o.select("CODE", "NAME").orderBy("CODE").limit(n)


def incident_distance_to_hq(
    c: DataFrame, lat: float = HQ_LAT, long: float = HQ_LONG, km: float = 111.0
) -> DataFrame:
    """Every row with its flat-grid distance to a point and whether it is within ``km``."""
    dist = planar_distance_km("Lat", "Long", lat, long)
    return c.select(
        "INCIDENT_NUMBER", "OFFENSE_CODE_GROUP", "Lat", "Long", dist.alias("distance_km")
    ).withColumn("within_radius", F.col("distance_km") <= km)


def great_circle_radius_group_counts(
    c: DataFrame, lat: float = HQ_LAT, long: float = HQ_LONG, km: float = 100.0
) -> DataFrame:
    """Rows per category within ``km`` of a point on the globe (haversine)."""
    rows = c.where(
        F.col("Lat").isNotNull()
        & F.col("Long").isNotNull()
        & (haversine_km("Lat", "Long", lat, long) <= km)
    )
    return group_count(rows, "OFFENSE_CODE_GROUP", name="rows")


def year_month_group_rollup(c: DataFrame) -> DataFrame:
    """Counts per (year, month, category), with month, year and grand subtotals.

    ``level`` is the number of grouped columns: 3 for the detail rows down
    to 0 for the grand total.
    """
    return (
        c.rollup("YEAR", "MONTH", "OFFENSE_CODE_GROUP")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
        .select(
            (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
            "YEAR",
            "MONTH",
            "OFFENSE_CODE_GROUP",
            "count",
        )
    )


def grid_cell_counts(c: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Rows and shooting rows per square cell of 1/``cells_per_degree`` degree."""
    rows = c.where(is_geocoded())
    return (
        rows.select(
            F.floor(F.col("Lat") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("Long") * cells_per_degree).cast("int").alias("cell_long"),
            _shot().alias("_shot"),
        )
        .groupBy("cell_lat", "cell_long")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_shot").alias("shootings"))
    )


def district_centroids(c: DataFrame) -> DataFrame:
    """Mean location of each district's geocoded rows."""
    return (
        _with_district(c)
        .where(is_geocoded())
        .groupBy("DISTRICT")
        .agg(
            F.count(F.lit(1)).alias("rows_used"),
            F.avg("Lat").alias("mean_lat"),
            F.avg("Long").alias("mean_long"),
        )
    )


def district_year_pivot(c: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Rows by DISTRICT (rows, NULL included) and YEAR (columns); empty cells NULL."""
    return pivot_count(c, "DISTRICT", "YEAR", years).orderBy("DISTRICT")


def _spelling_variants(c: DataFrame, column: str, normal) -> DataFrame:
    per_spelling = group_count(c.where(F.col(column).isNotNull()), column, name="_n")
    return (
        per_spelling.withColumn("normal_form", normal(column))
        .groupBy("normal_form")
        .agg(
            F.sort_array(F.collect_list(column)).alias("variants"),
            F.sum("_n").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def offense_group_variants(c: DataFrame) -> DataFrame:
    """Categories spelled several ways that differ only in case or surrounding space."""
    return _spelling_variants(c, "OFFENSE_CODE_GROUP", trimmed_upper)


def street_name_variants(c: DataFrame) -> DataFrame:
    """Streets spelled several ways that differ only in case or white space."""
    return _spelling_variants(c, "STREET", collapsed_upper)


def code_group_conflicts(c: DataFrame) -> DataFrame:
    """Offense codes that incident rows file under two or more categories."""
    pairs = group_count(
        c.where(F.col("OFFENSE_CODE").isNotNull() & F.col("OFFENSE_CODE_GROUP").isNotNull()),
        "OFFENSE_CODE",
        "OFFENSE_CODE_GROUP",
        name="_n",
    )
    return (
        pairs.groupBy("OFFENSE_CODE")
        .agg(
            F.sort_array(F.collect_list("OFFENSE_CODE_GROUP")).alias("groups"),
            F.sum("_n").alias("rows"),
        )
        .where(F.size("groups") >= 2)
    )


def multi_offense_incidents(raw: DataFrame) -> DataFrame:
    """Incidents recorded with two or more distinct offense rows.

    Exact repeated rows count once; arrays hold the distinct non-NULL
    categories and codes, sorted.
    """
    distinct_rows = raw.where(F.col("INCIDENT_NUMBER").isNotNull()).distinct()
    return (
        distinct_rows.groupBy("INCIDENT_NUMBER")
        .agg(
            F.count(F.lit(1)).alias("offense_rows"),
            F.sort_array(F.collect_set("OFFENSE_CODE_GROUP")).alias("groups"),
            F.sort_array(F.collect_set("OFFENSE_CODE")).alias("codes"),
            F.min("OCCURRED_ON_DATE").alias("first_occurred"),
        )
        .where(F.col("offense_rows") >= 2)
    )


def offense_group_pairs(c: DataFrame) -> DataFrame:
    """Categories recorded together on one incident, and how much more often than chance.

    lift is the number of incidents with both, divided by the number expected
    if the two were independent. Every incident emits its categories' pairs,
    each category paired with itself, and one NULL pair, so a single pass
    counts pairs, categories and incidents.
    """
    sets = (
        c.where("INCIDENT_NUMBER IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL")
        .groupBy("INCIDENT_NUMBER")
        .agg(F.collect_set("OFFENSE_CODE_GROUP").alias("_groups"))
    )
    first = sets.select("_groups", F.explode(F.array_append("_groups", F.lit(None))).alias("group_a"))
    pairs = first.select(
        "group_a",
        F.explode(
            F.when(F.col("group_a").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
                F.filter("_groups", lambda g: g >= F.col("group_a"))
            )
        ).alias("group_b"),
    )
    # One row per pair of categories.
    counts = pairs.groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("incidents")).checkpoint()
    single = counts.where("group_a = group_b")
    of_a = single.select("group_a", F.col("incidents").alias("_a"))
    of_b = single.select("group_b", F.col("incidents").alias("_b"))
    every = counts.where("group_a IS NULL").agg(F.sum("incidents")).first()[0] or 0
    return (
        counts.where("group_a < group_b")
        .join(of_a, "group_a")
        .join(of_b, "group_b")
        .select(
            "group_a",
            "group_b",
            "incidents",
            (F.col("incidents").cast("double") * every / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )


def chronic_locations(c: DataFrame, min_days: int = 5) -> DataFrame:
    """Exact geocoded places with incidents on at least ``min_days`` distinct days.

    Rows are first reduced to one row per (place, day), so a place holding
    many rows is combined map-side before the per-place summary.
    """
    per_day = (
        c.where(is_geocoded())
        .groupBy("Lat", "Long", calendar_date("OCCURRED_ON_DATE").alias("d"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_day.groupBy("Lat", "Long")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("_rows").cast("long").alias("rows"),
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
        )
        .where(F.col("days") >= min_days)
    )
