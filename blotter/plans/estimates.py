"""Cheap estimates: sketches, approximate quantiles, frequent items and sampling.

Each one runs as a single aggregation whose per-group state has a fixed
size (HyperLogLog++ registers, a quantile summary, one counter per key),
so the cost stays flat per group however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import planar_distance_km


def approx_distinct_incidents_by_district(c: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incident numbers per district."""
    rows = c.where(F.col("DISTRICT").isNotNull() & F.col("INCIDENT_NUMBER").isNotNull())
    return rows.groupBy("DISTRICT").agg(
        F.approx_count_distinct("INCIDENT_NUMBER", rsd=rsd).alias("approx_incidents")
    )


def approx_median_distance_by_district(c: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per district: exact row count and an approximate median flat-grid distance.

    ``percentile_approx`` with this accuracy keeps the rank error below
    1/accuracy of the district's rows.
    """
    rows = c.where(
        F.col("DISTRICT").isNotNull() & F.col("Lat").isNotNull() & F.col("Long").isNotNull()
    ).select("DISTRICT", planar_distance_km("Lat", "Long").alias("_d"))
    return rows.groupBy("DISTRICT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_d", 0.5, accuracy).alias("approx_median"),
    )


def approx_top_streets(c: DataFrame, share: float = 0.01) -> DataFrame:
    """Streets holding at least ``share`` of all street-tagged rows, with their counts.

    Counts are exact (one counter per street, combined map-side), which
    meets any approximation bound.  The per-street counts (one row per
    street) are checkpointed once, so the total and the filter read them
    instead of scanning the incidents twice.
    """
    counts = (
        c.where(F.col("STREET").isNotNull())
        .groupBy("STREET")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def sampled_group_year_counts(c: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Row counts per category and year estimated from a Bernoulli sample."""
    sample = c.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("OFFENSE_CODE_GROUP", "YEAR").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_rows")
    )
