"""Cleaning of the raw inputs into the tables every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import blank_to_null, fill_null_default
from blotter.schemas import CLEAN_INCIDENT_COLUMNS


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incident table.

    Drops OFFENSE_DESCRIPTION, turns a NULL SHOOTING into 'N' and a
    REPORTING_AREA of exactly one space into NULL.  No row is removed or
    merged and every other value is kept as it is.  Extra leading columns
    (such as a feed's ``batch_id``) are kept in front.
    """
    extra = [c for c in raw.columns if c not in CLEAN_INCIDENT_COLUMNS
             and c not in ("OFFENSE_DESCRIPTION", "received_at")]
    replaced = {
        "SHOOTING": fill_null_default("SHOOTING", "N").alias("SHOOTING"),
        "REPORTING_AREA": blank_to_null("REPORTING_AREA", " ").alias("REPORTING_AREA"),
    }
    cols = [F.col(c) for c in extra]
    cols += [replaced.get(c, F.col(c)) for c in CLEAN_INCIDENT_COLUMNS]
    return raw.select(*cols)


def first_listed_names(offense_codes: DataFrame) -> DataFrame:
    """One (CODE, NAME) per code: the name of its lowest-SEQ listing.

    An aggregate rather than a window, so each task reduces its own rows
    before the shuffle.  Rows equal in SEQ are copies, so ``min_by`` is
    deterministic.
    """
    return (
        offense_codes.where(F.col("CODE").isNotNull())
        .groupBy("CODE")
        .agg(F.min_by("NAME", "SEQ").alias("NAME"))
    )


def dedupe_by_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one whole row per key: the first by ``order``."""
    from pyspark.sql import Window as W

    w = W.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
