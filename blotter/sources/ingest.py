"""Turning CSV exports into the Parquet tables the jobs read.

The incident extract and the two lookups often arrive as CSV files with a
header.  They are read by header into the declared schemas (see
:mod:`blotter.sources.csv`), the offense code lines are numbered in file
order (``SEQ``, so the first listing of a code can be told apart), and
each table is written as ``<out_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.plans.quality import require_non_empty
from blotter.sources.csv import read_csv_by_header, with_line_order


def number_lines(df: DataFrame) -> DataFrame:
    """Add SEQ = 1, 2, ... in file order to a table read from files.

    Each piece of a file that a task reads is counted, and the pieces before
    it tell where its numbers begin; so only the pieces are ever ordered.
    """
    lines = with_line_order(df).select(*df.columns, "SEQ.*")
    pieces = lines.groupBy("f", "b").agg(F.min("i").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = W.orderBy("f", "b").rowsBetween(W.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    numbered = lines.join(pieces, ["f", "b"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("i") - F.col("_first") + 1).cast("long").alias("SEQ"))


def ingest_csv_exports(
    spark: SparkSession,
    incidents_csv: str,
    offense_codes_csv: str,
    districts_csv: str,
    out_dir: str,
    encoding: str = "UTF-8",
) -> dict[str, DataFrame]:
    """Write the three CSV exports as Parquet tables under ``out_dir`` and return them read back.

    Raises :class:`blotter.plans.quality.EmptyInputError` before any write when an export has no records.
    """
    code_schema = T.StructType([f for f in schemas.OFFENSE_CODES.fields if f.name != "SEQ"])
    tables = {
        "incidents": read_csv_by_header(spark, incidents_csv, schemas.INCIDENTS, encoding=encoding, split_files=True),
        "offense_codes": number_lines(
            read_csv_by_header(spark, offense_codes_csv, code_schema, encoding=encoding)
        ).select(*schemas.OFFENSE_CODES.names),
        "police_districts": read_csv_by_header(
            spark, districts_csv, schemas.POLICE_DISTRICTS, encoding=encoding
        ),
    }
    require_non_empty(tables)
    out = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)
    return out
