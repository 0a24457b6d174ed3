"""Column expressions: cleaning, distances, clock times and normal forms.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The headquarters point the radius reports measure from (degrees).
HQ_LAT = 42.33397849555639
HQ_LONG = -71.09079628933894
# Kilometres per degree in the flat-grid distance.
KM_PER_DEGREE = 111.0
# Mean Earth radius for great-circle distances (km).
EARTH_RADIUS_KM = 6371.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null_default(c: str | Column, default) -> Column:
    """NULL becomes ``default``; every other value stays."""
    return F.coalesce(_c(c), F.lit(default))


def blank_to_null(c: str | Column, sentinel: str = " ") -> Column:
    """A value exactly equal to ``sentinel`` becomes NULL; nothing is trimmed."""
    return F.nullif(_c(c), F.lit(sentinel))


def case_when(cond: Column, then, otherwise) -> Column:
    """Two-branch conditional; a NULL condition takes the ``otherwise`` branch."""
    return F.when(cond, then).otherwise(otherwise)


def planar_distance_km(
    lat: str | Column, long: str | Column, lat0: float | Column = HQ_LAT, long0: float | Column = HQ_LONG
) -> Column:
    """111 km per degree times the Euclidean distance in degrees (a flat grid).

    NULL when either coordinate is NULL.
    """
    dlat = _c(lat) - F.lit(lat0)
    dlong = _c(long) - F.lit(long0)
    return F.lit(KM_PER_DEGREE) * F.sqrt(F.pow(dlat, 2) + F.pow(dlong, 2))


def haversine_km(
    lat: str | Column, long: str | Column, lat0: float = HQ_LAT, long0: float = HQ_LONG
) -> Column:
    """Great-circle distance on a sphere of radius 6371 km (haversine formula)."""
    phi1 = F.radians(_c(lat))
    phi0 = F.radians(F.lit(lat0))
    dphi = phi1 - phi0
    dlmb = F.radians(_c(long)) - F.radians(F.lit(long0))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi0) * F.cos(phi1) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def clock_time_is(ts: str | Column, hhmmss: str) -> Column:
    """True when a timestamp shows exactly this hour, minute and second.

    Fractions of a second are ignored: 21:30:00.5 matches '21:30:00',
    21:30:01 does not.
    """
    hour, minute, second = (int(part) for part in hhmmss.split(":"))
    return (F.hour(_c(ts)) == hour) & (F.minute(_c(ts)) == minute) & (F.second(_c(ts)) == second)


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no time-zone shift."""
    return F.to_date(_c(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name with an initial capital, e.g. ``Sunday``."""
    return F.date_format(_c(ts), "EEEE")


def is_placeholder_point(lat: str | Column = "Lat", long: str | Column = "Long") -> Column:
    """The (-1.0, -1.0) placeholder some sources use for an un-geocoded row."""
    return (_c(lat) == -1.0) & (_c(long) == -1.0)


def is_geocoded(lat: str | Column = "Lat", long: str | Column = "Long") -> Column:
    """Both coordinates present and not the placeholder."""
    return _c(lat).isNotNull() & _c(long).isNotNull() & ~is_placeholder_point(lat, long)


def trimmed_upper(c: str | Column) -> Column:
    """Text without leading or trailing white space (Unicode included), upper-cased."""
    return F.upper(F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", ""))


def collapsed_upper(c: str | Column) -> Column:
    """Like :func:`trimmed_upper`, and inner runs of white space become one space."""
    return F.regexp_replace(trimmed_upper(c), r"(?U)\s+", " ")


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty or only white space (Unicode included)."""
    return _c(c).isNotNull() & F.regexp_like(_c(c), F.lit(r"(?U)^\s*$"))


def ntz_as_utc_instant(ts: str | Column) -> Column:
    """A wall-clock timestamp read as UTC, as an instant (timestamp with time zone).

    Built from the wall-clock fields with the UTC zone, so the session
    time zone (and its daylight-saving shifts) plays no part.
    """
    c = _c(ts)
    return F.make_timestamp(
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.date_part(F.lit("SECOND"), c),
        F.lit("UTC"),
    )
