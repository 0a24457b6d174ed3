"""Filling gaps of the incident table from its own evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import collapsed_upper, is_geocoded
from blotter.operators.cleaning import clean_incidents
from blotter.session import checked_broadcast


def repair_incident_gaps(raw: DataFrame) -> DataFrame:
    """Every incident row, with missing categories and places filled where others show them.

    A missing category becomes the commonest one of the same offense code (of
    equally common ones the first by code point). A missing place becomes the
    mean place of the same district and street, however the street is spaced
    or capitalised. Without such evidence the value is NULL. The evidence has
    one row per code and per street, so the incident rows are not shuffled.
    """
    rows = raw.select(
        "INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP", "DISTRICT", "STREET", "Lat", "Long",
        F.nullif(collapsed_upper("STREET"), F.lit("")).alias("_street"),
    )
    per_code = (
        rows.where("OFFENSE_CODE IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL")
        .groupBy("OFFENSE_CODE", "OFFENSE_CODE_GROUP")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("OFFENSE_CODE").alias("_code"))
        .agg(F.min(F.struct(-F.col("_n"), "OFFENSE_CODE_GROUP"))["OFFENSE_CODE_GROUP"].alias("_group"))
        .checkpoint()
    )
    per_street = (
        rows.where(is_geocoded() & F.col("DISTRICT").isNotNull() & F.col("_street").isNotNull())
        .groupBy(F.col("DISTRICT").alias("_of"), F.col("_street").alias("_on"))
        .agg(F.avg("Lat").alias("_lat"), F.avg("Long").alias("_long"))
        .checkpoint()
    )
    no_group, no_place = F.col("OFFENSE_CODE_GROUP").isNull(), ~is_geocoded()
    same_street = (F.col("DISTRICT") == F.col("_of")) & (F.col("_street") == F.col("_on"))
    return (
        rows.join(checked_broadcast(per_code), F.col("OFFENSE_CODE") == F.col("_code"), "left")
        .join(checked_broadcast(per_street), same_street, "left")
        .select(
            "INCIDENT_NUMBER",
            "OFFENSE_CODE",
            F.coalesce("OFFENSE_CODE_GROUP", "_group").alias("OFFENSE_CODE_GROUP"),
            "DISTRICT",
            "STREET",
            F.when(no_place, F.col("_lat")).otherwise(F.col("Lat")).alias("Lat"),
            F.when(no_place, F.col("_long")).otherwise(F.col("Long")).alias("Long"),
            (no_group & F.col("_group").isNotNull()).alias("group_filled"),
            (no_place & F.col("_on").isNotNull()).alias("place_filled"),
        )
    )


def _commonest(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: the commonest ``value`` (ties: first by code point), its rows ``n`` and all rows ``total``.

    ``counts`` holds numbers of rows in column ``n``. NULL is never the commonest value.
    """
    per_value = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), value))
    return per_value.groupBy(*keys).agg(
        best[value].alias(value), (-best["n"]).alias("n"), F.sum("n").alias("total")
    )


def clean_newer_exports(export: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rows of the newer export layout as clean incident rows, so that all reports take them.

    The newer layout has no OFFENSE_CODE_GROUP and no UCR_PART, and SHOOTING is '1'
    or '0'. Both missing columns get the commonest value that ``incidents`` has for
    the row's offense code, each on its own, or NULL if it has none.
    """
    counts = (
        incidents.where("OFFENSE_CODE IS NOT NULL")
        .groupBy("OFFENSE_CODE", "OFFENSE_CODE_GROUP", "UCR_PART")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    shooting = F.when(F.col("SHOOTING") == "1", "Y").when(F.col("SHOOTING") == "0", "N").otherwise(F.col("SHOOTING"))
    rows = export.withColumn("SHOOTING", shooting)
    for column in ("OFFENSE_CODE_GROUP", "UCR_PART"):
        per_code = _commonest(counts, ["OFFENSE_CODE"], column).select("OFFENSE_CODE", column)
        rows = rows.join(checked_broadcast(per_code), "OFFENSE_CODE", "left")
    return clean_incidents(rows)


#: Cells per degree, the small cells first.
CELLS_PER_DEGREE = (1000, 100)


def assign_missing_districts(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """A proposed district for every row that has none or an unknown one.

    It is the commonest known district among the rows in the same cell of a
    thousandth of a degree, or of a hundredth where the small cell has no such
    rows. evidence_rows counts the cell's rows with a known district, and share is the part
    that the proposed one has. Rows are counted per cell before anything is joined.
    """
    known = checked_broadcast(districts.select(F.col("District_Code").alias("_known")).distinct())
    cells = {
        f"_{axis}{size}": F.when(is_geocoded(), F.floor(F.col(axis) * size))
        for size in CELLS_PER_DEGREE
        for axis in ("Lat", "Long")
    }
    rows = incidents.select("INCIDENT_NUMBER", "DISTRICT", "Lat", "Long").withColumns(cells)
    counts = (
        rows.where(is_geocoded())
        .join(known, F.col("DISTRICT") == F.col("_known"), "left_semi")
        .groupBy(*cells, F.col("DISTRICT").alias("_near"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    found = rows.join(known, F.col("DISTRICT") == F.col("_known"), "left_anti")
    for size in CELLS_PER_DEGREE:
        keys = [f"_Lat{size}", f"_Long{size}"]
        evidence = _commonest(counts, keys, "_near").select(
            *keys, F.struct(F.col("_near").alias("district"), "n", "total").alias(f"_evidence{size}")
        )
        found = found.join(checked_broadcast(evidence), keys, "left")
    deciding = F.coalesce(*[F.col(f"_evidence{size}") for size in CELLS_PER_DEGREE])
    return found.withColumn("_by", deciding).select(
        "INCIDENT_NUMBER", "DISTRICT", "Lat", "Long",
        F.col("_by.district").alias("proposed"),
        F.coalesce("_by.total", F.lit(0).cast("long")).alias("evidence_rows"),
        (F.col("_by.n") / F.col("_by.total")).alias("share"),
    )
