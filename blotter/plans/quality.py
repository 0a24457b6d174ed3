"""Data-quality reports over the raw inputs: emptiness, repeats, missing
values, calendar-field consistency and coordinate quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.columns import (
    is_blank,
    is_placeholder_point,
    planar_distance_km,
    weekday_name,
)


class EmptyInputError(RuntimeError):
    """An input that must have rows has none."""


def input_row_counts(inputs: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count, ok) row per input; ok when it has rows.

    Each input is counted by its own distributed aggregate; the small
    per-table results are unioned.
    """
    parts = [
        df.groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in inputs.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.withColumn("ok", F.col("row_count") > 0)


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has a row; reads one partition, and more only while it finds none.

    ``DataFrame.isEmpty`` starts on all partitions, and parses a CSV export almost whole.
    """
    return bool(df.select(F.lit(1)).take(1))


def require_non_empty(inputs: dict[str, DataFrame]) -> DataFrame:
    """Raise :class:`EmptyInputError` when any input has no rows; else return the counts."""
    for name, df in inputs.items():
        if not has_rows(df):
            raise EmptyInputError(f"input {name!r} has no rows")
    return input_row_counts(inputs)


# Bits in which the hashes of repeated rows are marked: 4096 bitmaps of 4 KB.
_MARKS = 1 << 27


def duplicate_rows(raw: DataFrame, name: str = "copies") -> DataFrame:
    """Rows equal in every column (NULLs equal) that occur at least twice, with their count.

    Only the hashes of all rows are shuffled.  Those that repeat are marked in
    a set of bits that every task gets; whole rows are shuffled and compared
    where their bit is marked, which few other rows share.
    """
    key = F.xxhash64(*raw.columns)
    # Positions count from 1, as the functions for bitmaps do.
    mark = F.pmod(key, F.lit(_MARKS)) + 1
    repeated = raw.groupBy(key.alias("_hash")).count().where("count >= 2")
    position = F.pmod("_hash", F.lit(_MARKS)) + 1
    marks = repeated.groupBy(F.bitmap_bucket_number(position).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("_bits")
    )
    bit = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        raw.join(F.broadcast(marks), (F.bitmap_bucket_number(mark) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
        .groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) >= 2)
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: total rows, NULL values, and blank text values.

    One aggregation pass computes every count; the wide result row is then
    unpivoted into one row per column.
    """
    string_cols = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, name in enumerate(raw.columns):
        col = F.col(f"`{name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        blank = F.count_if(is_blank(col)) if name in string_cols else F.lit(0).cast("long")
        aggs.append(blank.alias(f"_b{i}"))
    wide = raw.groupBy().agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_b{i}").alias("blank_count"),
            )
            for i, name in enumerate(raw.columns)
        ]
    )
    return wide.select(F.col("_total").alias("total_rows"), F.inline(entries)).select(
        "column_name", "total_rows", "null_count", "blank_count"
    )


def calendar_field_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose stored YEAR, MONTH, DAY_OF_WEEK or HOUR disagrees with OCCURRED_ON_DATE."""
    ts = F.col("OCCURRED_ON_DATE")
    checks = {
        "YEAR": F.year(ts),
        "MONTH": F.month(ts),
        "DAY_OF_WEEK": weekday_name(ts),
        "HOUR": F.hour(ts),
    }
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(~F.col(f).eqNullSafe(v)).alias(f) for f, v in checks.items()]
    wide = raw.groupBy().agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("mismatches")) for f in checks]
    )
    return wide.select("total_rows", F.inline(entries)).select("field", "mismatches", "total_rows")


def coordinate_quality_by_district(c: DataFrame, km: float = 111.0) -> DataFrame:
    """Per district (NULL included): rows, missing, placeholder and out-of-radius coordinates."""
    both = F.col("Lat").isNotNull() & F.col("Long").isNotNull()
    placeholder = both & is_placeholder_point()
    outside = both & ~is_placeholder_point() & (planar_distance_km("Lat", "Long") > km)
    return c.groupBy("DISTRICT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~both).alias("missing"),
        F.count_if(placeholder).alias("placeholder"),
        F.count_if(outside).alias("outside"),
    )
