"""Loading and cleaning the inputs of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean_incidents, first_listed_names
from blotter.sources import tables


@dataclass
class CleanTables:
    """The clean tables every report reads.

    c: clean incidents, o: first-listed offense names, d: police districts.
    """

    c: DataFrame
    o: DataFrame
    d: DataFrame


def load_clean(spark: SparkSession, data_dir: str) -> CleanTables:
    """Read the three inputs of ``data_dir`` and clean them (lazily)."""
    return CleanTables(
        c=clean_incidents(tables.read_incidents(spark, data_dir)),
        o=first_listed_names(tables.read_offense_codes(spark, data_dir)),
        d=tables.read_police_districts(spark, data_dir),
    )
