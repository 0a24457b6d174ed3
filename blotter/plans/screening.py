"""Screening of arriving incident rows: sound rows are passed on, faulty ones set aside with the reasons."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.columns import planar_distance_km, weekday_name
from blotter.schemas import INCIDENT_UPDATES
from blotter.session import checked_broadcast
from blotter.sources.tables import read_parquet

#: Rows further than this from headquarters are misplaced.
FARTHEST_KM = 111.0

QUARANTINE = T.StructType([*INCIDENT_UPDATES.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def with_faults(rows: DataFrame, offense_codes: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``reasons``, the sorted names of each incident row's faults; empty for a sound row.

    ``calendar``: a stored calendar field disagrees with the event time.
    ``code``, ``district``: the value is missing from its lookup.
    ``number``: there is no incident number. ``place``: the coordinates lie
    outside the region, as the placeholder does. A missing code, district or
    coordinate is no fault.
    """
    codes = checked_broadcast(offense_codes.select(F.col("CODE").alias("_code")).distinct())
    names = checked_broadcast(districts.select(F.col("District_Code").alias("_district")).distinct())
    at = F.col("OCCURRED_ON_DATE")
    calendar = {"YEAR": F.year(at), "MONTH": F.month(at), "DAY_OF_WEEK": weekday_name(at), "HOUR": F.hour(at)}
    faults = {
        "calendar": ~reduce(and_, [F.col(field).eqNullSafe(value) for field, value in calendar.items()]),
        "code": F.col("OFFENSE_CODE").isNotNull() & F.col("_code").isNull(),
        "district": F.col("DISTRICT").isNotNull() & F.col("_district").isNull(),
        "number": F.col("INCIDENT_NUMBER").isNull(),
        "place": planar_distance_km("Lat", "Long") > FARTHEST_KM,
    }
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return (
        rows.join(codes, F.col("OFFENSE_CODE") == F.col("_code"), "left")
        .join(names, F.col("DISTRICT") == F.col("_district"), "left")
        .select(*[rows[c] for c in rows.columns], reasons.alias("reasons"))
    )


def _same_row(a: DataFrame, b: DataFrame):
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in INCIDENT_UPDATES.names])


def screen_rows(
    spark: SparkSession, rows: DataFrame, offense_codes: DataFrame, districts: DataFrame, folder: str
) -> DataFrame:
    """Add the arriving rows to the tables ``accepted`` and ``quarantine`` in ``folder``.

    Each distinct row is decided once: rows that either table holds already are
    left out, so a file that is delivered again adds nothing, and a run that
    stopped between the two tables is completed by the next one. To have
    rows judged anew, say after a lookup was corrected, remove them from the quarantine.
    Returns the rows of ``rows`` that are in quarantine.
    """
    accepted, quarantine = f"{folder}/accepted", f"{folder}/quarantine"
    for path, schema in ((accepted, INCIDENT_UPDATES), (quarantine, QUARANTINE)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    arrived = rows.select(*INCIDENT_UPDATES.names).distinct()
    # Equal rows come from one file, so only the files at hand are looked up.
    span = rows.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
    at_hand = F.col("batch_id").between(span["first"], span["last"])

    def held(path: str, schema: T.StructType) -> DataFrame:
        return read_parquet(spark, path, schema).where(at_hand)

    decided = held(accepted, INCIDENT_UPDATES).union(held(quarantine, QUARANTINE).drop("reasons"))
    new = arrived.join(decided, _same_row(arrived, decided), "left_anti")
    screened = with_faults(new, offense_codes, districts).checkpoint()
    screened.where(F.size("reasons") == 0).drop("reasons").write.mode("append").parquet(accepted)
    screened.where(F.size("reasons") > 0).write.mode("append").parquet(quarantine)
    set_aside = held(quarantine, QUARANTINE)
    return set_aside.join(rows, _same_row(set_aside, rows), "left_semi")
