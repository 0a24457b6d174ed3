"""Reading the incident tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema (no inference, columns bound by name)."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables stored as ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_updates")


def read_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_codes")


def read_police_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "police_districts")
