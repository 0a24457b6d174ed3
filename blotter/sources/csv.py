"""Reading incident CSV exports.

A declared CSV schema binds columns by position, and would silently
mislabel a file whose columns come in another order.  So the file is read
by header with every field as text, then each declared column is picked
by name and cast with ``try_cast`` (a malformed value becomes NULL
instead of failing the job under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sources.csv_records import csv_fields

# Stands for a quoted empty field while the file is read; an empty field without quotes is NULL.
_QUOTED_EMPTY = "\ue000empty\ue001"


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    infer: bool = False,
    encoding: str = "UTF-8",
    split_files: bool = False,
) -> DataFrame:
    """Read a CSV with a header into ``schema``'s columns, matched by name.

    Columns of ``schema`` missing from the file come back as NULL; extra
    file columns are ignored.  With ``infer=True`` Spark infers the types
    instead (one more pass over the file).  ``encoding`` is the file's
    character set (such as ``iso-8859-1``).  Quotes inside a
    quoted field are doubled, and such a field may hold line breaks.  Empty
    quotes are empty text; a field with nothing at all is NULL.  One task reads
    a file from beginning to end, unless ``split_files`` deals large files to
    many tasks; the rows then come in no particular order.
    """
    reader = spark.read.option("header", True).option("preferDate", False).option("encoding", encoding)
    reader = reader.option("multiLine", True).option("escape", '"')
    if infer:
        return reader.option("inferSchema", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    text = reader.option("inferSchema", False).option("emptyValue", _QUOTED_EMPTY).csv(path)
    if split_files:
        options = {"multiLine": "true", "escape": '"', "emptyValue": _QUOTED_EMPTY}
        text = csv_fields(spark, path, text.columns, options, encoding)
    present = {c.lower(): c for c in text.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            value = F.when(F.col(f"`{src}`") == _QUOTED_EMPTY, "").otherwise(F.col(f"`{src}`"))
            cols.append(value.try_cast(field.dataType).alias(field.name))
    return text.select(*cols)


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``SEQ``, an increasing position of each row in file order.

    The file path and split start order the splits; within a split rows
    keep their order.  Used to tell which listing of a code came first.
    """
    return df.withColumn(
        "SEQ",
        F.struct(
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.file_block_start").alias("b"),
            F.monotonically_increasing_id().alias("i"),
        ),
    )
