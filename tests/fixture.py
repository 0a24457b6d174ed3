"""A hand-written nine-row incident extract with its code lookups.

All rows are made up for the tests.  They plant the edge cases the
reports must get right: repeated codes in the lookup whose first name is
not the alphabetically smallest, a reporting area of one space, a time
one second past the searched one, a placeholder point, unknown district
codes, a NULL offense code, ties for the busiest hour and category, and
points on either side of the flat-grid and great-circle radii.
"""

import datetime as dt

from blotter import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


INCIDENT_ROWS = [
    ("I1", 10, "Vandalism", "x", "A1", "5", None, ts("2017-01-01 21:30:00"), 2017, 1, "Sunday", 21, "Part Two", "ELM ST", 42.35, -71.06, None),
    ("I1", 20, "Robbery", "x", "A1", "5", "Y", ts("2017-01-01 21:30:00"), 2017, 1, "Sunday", 21, "Part One", "ELM ST", 42.35, -71.06, None),
    ("I2", 10, "Vandalism", "x", "A1", " ", "Y", ts("2017-01-01 21:30:01"), 2017, 1, "Sunday", 21, "Part Two", None, None, None, None),
    ("I3", 20, "Robbery", "x", None, "7", None, ts("2016-08-01 09:00:00"), 2016, 8, "Monday", 9, "Part One", "OAK ST", -1.0, -1.0, None),
    ("I4", 20, "Robbery", "x", "Z9", "7", "Y", ts("2016-08-01 09:00:00"), 2016, 8, "Monday", 9, "Part One", "OAK ST", 43.28, -71.09, None),
    ("I5", 30, "Homicide", "x", "A1", "5", "Y", ts("2016-08-01 10:00:00"), 2016, 8, "Monday", 10, "Part One", "ELM ST", 42.33, -71.09, None),
    ("I6", 30, "Homicide", "x", "Z8", None, None, ts("2016-08-01 10:00:00"), 2016, 8, "Monday", 10, "Part One", None, 42.33, -69.99, None),
    ("I7", 99, "Verbal Disputes", "x", "B2", "9", None, ts("2018-01-02 00:00:00"), 2018, 1, "Tuesday", 0, "Part Three", "ASH ST", 42.30, -71.08, None),
    ("I8", None, "Auto Theft", "x", "B2", "9", None, ts("2018-01-02 00:00:00"), 2018, 1, "Tuesday", 0, "Part One", "ASH ST", 42.30, -71.08, None),
]

OFFENSE_CODE_ROWS = [
    (10, "VANDALISM", 1),
    (10, "GRAFFITI", 2),
    (20, "MUGGING", 3),
    (30, "MURDER", 4),
    (40, "ARSON", 5),
]

DISTRICT_ROWS = [("A1", "North"), ("B2", "South")]


def write_fixture(spark, folder: str) -> str:
    """Write the fixture as ``<folder>/<table>.parquet`` and return ``folder``."""
    spark.createDataFrame(INCIDENT_ROWS, schemas.INCIDENTS).coalesce(1).write.parquet(
        f"{folder}/incidents.parquet"
    )
    spark.createDataFrame(OFFENSE_CODE_ROWS, schemas.OFFENSE_CODES).coalesce(1).write.parquet(
        f"{folder}/offense_codes.parquet"
    )
    spark.createDataFrame(DISTRICT_ROWS, schemas.POLICE_DISTRICTS).coalesce(1).write.parquet(
        f"{folder}/police_districts.parquet"
    )
    return folder
