"""Jobs for planning patrols: station distances, near repeats and the command briefing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import KM_PER_DEGREE, calendar_date, is_geocoded, planar_distance_km
from blotter.session import checked_broadcast


def district_station_distance(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every incident row with its flat-grid distance to the station of its own district.

    distance_km is NULL for rows without a place, a district or a station.
    """
    own = checked_broadcast(
        stations.select("District_Code", F.col("Lat").alias("_lat"), F.col("Long").alias("_long"))
    )
    return raw.join(own, raw["DISTRICT"] == own["District_Code"], "left").select(
        "INCIDENT_NUMBER",
        "DISTRICT",
        "Lat",
        "Long",
        planar_distance_km("Lat", "Long", F.col("_lat"), F.col("_long")).alias("distance_km"),
    )


def _wall_clock(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def district_period_comparison(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Rows per district and category, of late and this year so far, against the periods before.

    ``as_of`` is the last day that counts, by default the table's latest. The
    last 28 days are compared with the 28 days before them, and the year up to
    that day with the same part of the year before. A change is relative to the
    earlier period, and NULL where that had no rows.
    """
    if as_of is None:
        latest = raw.agg(calendar_date(F.max("OCCURRED_ON_DATE"))).first()[0]
        as_of = latest or dt.date(1970, 1, 1)  # without rows, any day gives the same empty result
    day = dt.timedelta(days=1)
    leap_day = (as_of.month, as_of.day) == (2, 29)
    year_ago = as_of.replace(year=as_of.year - 1, day=28 if leap_day else as_of.day)
    # First day and last day of each period.
    periods = {
        "last_28d": (as_of - 27 * day, as_of),
        "prev_28d": (as_of - 55 * day, as_of - 28 * day),
        "ytd": (as_of.replace(month=1, day=1), as_of),
        "prev_ytd": (year_ago.replace(month=1, day=1), year_ago),
    }
    when = F.col("OCCURRED_ON_DATE")
    inside = {
        name: (when >= _wall_clock(first)) & (when < _wall_clock(last + day))
        for name, (first, last) in periods.items()
    }
    in_any = inside["last_28d"] | inside["prev_28d"] | inside["ytd"] | inside["prev_ytd"]
    counts = (
        raw.where(F.col("DISTRICT").isNotNull() & in_any)
        .groupBy("DISTRICT", "OFFENSE_CODE_GROUP")
        .agg(*[F.count_if(condition).alias(name) for name, condition in inside.items()])
    )

    def change(now: str, before: str) -> Column:
        return F.try_divide(F.col(now) - F.col(before), F.col(before))

    return counts.select(
        "DISTRICT",
        "OFFENSE_CODE_GROUP",
        "last_28d",
        "prev_28d",
        change("last_28d", "prev_28d").alias("change_28d"),
        "ytd",
        "prev_ytd",
        change("ytd", "prev_ytd").alias("change_ytd"),
    )


def near_repeat_burglaries(
    raw: DataFrame, group: str = "Residential Burglary", radius_km: float = 0.4, days: int = 28
) -> DataFrame:
    """Incidents of a category that follow another one nearby within ``days`` days.

    Rows meet in square cells as wide as the radius and in periods of ``days``
    days: each earlier row is sent to the nine cells around it, in its own
    period and the next, so the work grows with how crowded a place is within
    two periods and not with the length of the history.
    """
    side = radius_km / KM_PER_DEGREE * (1 + 1e-9)

    def cell(c: str) -> Column:
        # Places far off the globe share the outermost cells.
        return F.floor(F.greatest(F.lit(-1e6), F.least(F.lit(1e6), F.col(c))) / side)

    rows = (
        raw.where((F.col("OFFENSE_CODE_GROUP") == group) & F.col("INCIDENT_NUMBER").isNotNull() & is_geocoded())
        .select("INCIDENT_NUMBER", "OCCURRED_ON_DATE", "Lat", "Long")
        .distinct()
        .select(
            "*",
            cell("Lat").alias("row"),
            cell("Long").alias("column"),
            F.floor(F.unix_date(calendar_date("OCCURRED_ON_DATE")) / days).alias("period"),
        )
    )
    steps = F.array(*[
        F.struct(F.lit(i).alias("row"), F.lit(j).alias("column"), F.lit(k).alias("period"))
        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (0, 1)
    ])
    earlier = rows.select("*", F.explode(steps).alias("step")).select(
        F.col("INCIDENT_NUMBER").alias("earlier"),
        F.col("OCCURRED_ON_DATE").alias("earlier_time"),
        F.col("Lat").alias("earlier_lat"),
        F.col("Long").alias("earlier_long"),
        *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in ("row", "column", "period")],
    )
    follows = (
        (F.col("INCIDENT_NUMBER") != F.col("earlier"))
        & (F.col("OCCURRED_ON_DATE") > F.col("earlier_time"))
        & (F.col("OCCURRED_ON_DATE") <= F.col("earlier_time") + F.make_dt_interval(F.lit(days)))
        & (planar_distance_km("Lat", "Long", F.col("earlier_lat"), F.col("earlier_long")) <= radius_km)
    )
    return (
        rows.join(earlier, ["row", "column", "period"])
        .where(follows)
        .groupBy("INCIDENT_NUMBER", "earlier")
        .agg(F.max("earlier_time").alias("latest"))
        .groupBy("INCIDENT_NUMBER")
        .agg(F.count(F.lit(1)).alias("earlier_incidents"), F.max("latest").alias("latest_earlier"))
    )
