"""Joins of the incident fact table with its code lookups.

The lookups are fixed-size code lists, so they are broadcast after a
size check and the fact table is never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checked_broadcast


def attach_offense_name(incidents: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Attach NAME by OFFENSE_CODE = CODE (inner: rows without a name drop out)."""
    dim = checked_broadcast(names.select("CODE", "NAME"))
    return incidents.join(dim, incidents["OFFENSE_CODE"] == dim["CODE"], how)


def attach_district_name(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach District_Name by exact code match; unknown codes get NULL."""
    dim = checked_broadcast(districts.select("District_Code", "District_Name"))
    return incidents.join(dim, incidents["DISTRICT"] == dim["District_Code"], "left").drop(
        "District_Code"
    )


def unused_codes(lookup: DataFrame, facts: DataFrame, key: str, fact_key: str) -> DataFrame:
    """Lookup rows whose key no fact row uses (NOT EXISTS; NULL fact keys are harmless).

    The fact side is first reduced to its distinct keys, which are few,
    so the anti join's build side stays small at any fact-table size.
    """
    used = facts.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("_k")).distinct()
    return lookup.join(used, lookup[key] == used["_k"], "left_anti")


def unknown_keys(facts: DataFrame, lookup: DataFrame, fact_key: str, key: str) -> DataFrame:
    """Fact rows whose non-NULL key is missing from the lookup."""
    dim = checked_broadcast(lookup.select(F.col(key).alias("_k")).distinct())
    return facts.where(F.col(fact_key).isNotNull()).join(
        dim, facts[fact_key] == dim["_k"], "left_anti"
    )
