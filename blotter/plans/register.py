"""The incident register: one record per incident, from all of its offense rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schemas import INCIDENTS

#: Crime-reporting parts from the most serious one; anything else comes after them.
PARTS_BY_SERIOUSNESS = ["Part One", "Part Two", "Part Three"]


def incident_register(*sources: DataFrame) -> DataFrame:
    """One row per incident number, over all rows of the sources; equal rows count once.

    The district is the one that most rows have. The main offense is that of the
    most serious row, of equally serious ones the earliest. Ties go to the lowest
    value, with NULL last. Rows are first reduced per incident and district, so
    no task gathers the rows of an incident.
    """
    rows = sources[0].select(*INCIDENTS.names)
    for more in sources[1:]:
        rows = rows.union(more.select(*INCIDENTS.names))
    rows = rows.where("INCIDENT_NUMBER IS NOT NULL").distinct()
    seriousness = F.coalesce(
        *[F.when(F.col("UCR_PART") == part, rank) for rank, part in enumerate(PARTS_BY_SERIOUSNESS)],
        F.lit(len(PARTS_BY_SERIOUSNESS)),
    )
    offense = F.struct(
        seriousness.alias("seriousness"),
        F.isnull("OCCURRED_ON_DATE"), "OCCURRED_ON_DATE",
        F.isnull("OFFENSE_CODE"), "OFFENSE_CODE",
        F.isnull("OFFENSE_CODE_GROUP"), "OFFENSE_CODE_GROUP",
    )
    per_district = rows.groupBy("INCIDENT_NUMBER", "DISTRICT").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("OCCURRED_ON_DATE").alias("first"),
        F.coalesce(F.bool_or(F.col("SHOOTING") == "Y"), F.lit(False)).alias("shot"),
        F.min(offense).alias("main"),
    )
    commonest = F.min(F.when(F.col("DISTRICT").isNotNull(), F.struct(-F.col("n"), "DISTRICT")))
    return per_district.groupBy("INCIDENT_NUMBER").agg(
        F.sum("n").alias("offense_rows"),
        F.min("first").alias("first_occurred"),
        F.bool_or("shot").alias("shooting"),
        commonest["DISTRICT"].alias("DISTRICT"),
        F.min("main")["OFFENSE_CODE"].alias("main_code"),
        F.min("main")["OFFENSE_CODE_GROUP"].alias("main_group"),
    )
