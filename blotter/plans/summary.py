"""One small table of counts that answers most reports.

The summary counts incident rows by year, month, district and category, and by
weekday and hour, in one scan. Summaries add up, so new files are counted alone
and added. The report functions take either incident rows or such counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import planar_distance_km

PLACE_KEYS = ("YEAR", "MONTH", "DISTRICT", "OFFENSE_CODE_GROUP")
TIME_KEYS = ("DAY_OF_WEEK", "HOUR")
MEASURES = ("rows", "numbered_rows", "shootings", "near_rows")
#: Radius of near_rows around headquarters, on the flat grid.
NEAR_KM = 111.0


def summarize(c: DataFrame) -> DataFrame:
    """Counts of incident rows by PLACE_KEYS and by TIME_KEYS; by_time tells the two apart.

    numbered_rows have an incident number, near_rows lie within NEAR_KM.
    """
    keys = [*PLACE_KEYS, *TIME_KEYS]
    return c.groupingSets([list(PLACE_KEYS), list(TIME_KEYS)], *keys).agg(
        (F.grouping("HOUR") == 0).alias("by_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count("INCIDENT_NUMBER").alias("numbered_rows"),
        F.count_if(F.col("SHOOTING") == "Y").alias("shootings"),
        F.count_if(planar_distance_km("Lat", "Long") <= NEAR_KM).alias("near_rows"),
    )


def add_up(*summaries: DataFrame) -> DataFrame:
    """The summary of all rows that the summaries count."""
    return reduce(DataFrame.unionByName, summaries).groupBy(*PLACE_KEYS, *TIME_KEYS, "by_time").agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )


def by_place(summary: DataFrame) -> DataFrame:
    return summary.where(~F.col("by_time")).select(*PLACE_KEYS, *MEASURES)


def by_time(summary: DataFrame) -> DataFrame:
    return summary.where("by_time").select(*TIME_KEYS, *MEASURES)


def rows_of(table: DataFrame) -> Column:
    """Number of incident rows: of the table's own, or of those that it counts."""
    return F.coalesce(F.sum("rows"), F.lit(0)) if "rows" in table.columns else F.count(F.lit(1))
