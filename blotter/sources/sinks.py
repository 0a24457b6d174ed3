"""Where published reports go: a folder of Parquet tables or a JDBC database.

A sink replaces a named table with a report's rows and reads it back, so
each publish can be verified.  Both sinks replace the whole table on
every write; a failed run leaves a table missing or stale until the next
run replaces it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ParquetSink:
    """Tables stored as Parquet folders ``<base_dir>/<table>`` (a shared filesystem)."""

    encodes_arrays = False

    def __init__(self, base_dir: str):
        self.base_dir = base_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}"

    def replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


class JdbcSink:
    """Tables in a database reached over JDBC.

    Arrays are stored as JSON text, since most databases have no array
    column type.  ``num_partitions`` caps the number of concurrent
    connections a write opens; ``batchsize`` sets rows per insert batch.
    """

    encodes_arrays = True

    def __init__(
        self,
        url: str,
        properties: dict[str, str] | None = None,
        num_partitions: int | None = None,
        batchsize: int = 10_000,
    ):
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batchsize = batchsize

    def replace(self, df: DataFrame, table: str) -> None:
        writer = (
            encode_arrays(df)
            .write.format("jdbc")
            .mode("overwrite")
            .option("url", self.url)
            .option("dbtable", table)
            .option("batchsize", self.batchsize)
            .options(**self.properties)
        )
        if self.num_partitions:
            writer = writer.option("numPartitions", self.num_partitions)
        writer.save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", table)
            .option("preferTimestampNTZ", True)
            .options(**self.properties)
            .load()
        )


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table, split into ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def encode_arrays(df: DataFrame) -> DataFrame:
    """Array columns as JSON text; other columns unchanged."""
    cols = [
        F.to_json(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.ArrayType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)
