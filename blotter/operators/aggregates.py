"""Grouped counts, rankings and pivots.

Counts are computed first (with map-side partial aggregation), and any
ranking or window runs over the aggregated rows, so a hot key never
gathers its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def group_count(df: DataFrame, *keys: str, name: str = "count", n: Column | None = None) -> DataFrame:
    """Rows per group, or the aggregate ``n`` of them; NULL is a group."""
    return df.groupBy(*keys).agg((F.count(F.lit(1)) if n is None else n).alias(name))


def global_count(df: DataFrame, name: str = "count", n: Column | None = None) -> DataFrame:
    """All rows as a one-row table; 0 for empty input."""
    return group_count(df, name=name, n=n)


def collect_sorted_set(df: DataFrame, keys: list[str], c: str, name: str) -> DataFrame:
    """Distinct non-NULL values per group, as an array sorted ascending.

    A group whose values are all NULL gets an empty array.  Distinct pairs
    are formed first, so the arrays are built from already-reduced rows.
    """
    pairs = df.select(*keys, c).distinct()
    return pairs.groupBy(*keys).agg(F.sort_array(F.collect_list(c)).alias(name))


def pivot_count(
    df: DataFrame, row: str, column: str, values: list | None = None, n: Column | None = None
) -> DataFrame:
    """Counts of ``row`` by ``column``, one output column per value.

    The rows are read once: their counts per pair of values are few, so they
    are stored, and the present values and the table both come from them.
    Empty cells are NULL.  Output columns are bigint and named by the value's
    text, in ascending order.
    """
    counts = group_count(df, row, column, name="_n", n=n)
    if values is None:
        counts = counts.checkpoint()
    return counts.groupBy(row).pivot(column, values).agg(F.sum("_n"))


def rank_within(
    counts: DataFrame, part: list[str], c: str = "count", name: str = "rank"
) -> DataFrame:
    """1 + the number of rows of the same partition with a strictly higher value."""
    w = W.partitionBy(*part).orderBy(F.desc(c))
    return counts.withColumn(name, F.rank().over(w))


def top_k_with_ties(
    counts: DataFrame, part: list[str], k: int, c: str = "count", name: str = "rank"
) -> DataFrame:
    """Rows whose rank within the partition is at most ``k`` (ties kept)."""
    return rank_within(counts, part, c, name).where(F.col(name) <= k)


def argmax_with_ties(counts: DataFrame, part: list[str], c: str = "count") -> DataFrame:
    """Every row that reaches its partition's maximum of ``c``."""
    return top_k_with_ties(counts, part, 1, c, "_r").drop("_r")


def top_one_per_group(counts: DataFrame, part: list[str], order: list[Column]) -> DataFrame:
    """Exactly one row per partition: the first by ``order``."""
    w = W.partitionBy(*part).orderBy(*order)
    return counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def running_sum(df: DataFrame, part: list[str], order: list[str], c: str, name: str) -> DataFrame:
    """Cumulative sum of ``c`` per partition up to and including the current order value."""
    w = W.partitionBy(*part).orderBy(*order).rangeBetween(W.unboundedPreceding, W.currentRow)
    return df.withColumn(name, F.sum(c).over(w))


def share_of_partition(df: DataFrame, part: list[str], c: str, name: str) -> DataFrame:
    """``c`` divided by the total of ``c`` in its partition."""
    w = W.partitionBy(*part)
    return df.withColumn(name, F.col(c) / F.sum(c).over(w))


def with_partition_max(df: DataFrame, part: list[str], c: str, name: str) -> DataFrame:
    """Put the partition's maximum of ``c`` on every row."""
    return df.withColumn(name, F.max(c).over(W.partitionBy(*part)))


def top_n(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a sorted limit, planned as a top-k per task)."""
    return (df.orderBy(*order) if order else df).limit(n)


def fill_date_gaps(
    counts: DataFrame, part: list[str], date_col: str, value: str, step_days: int = 1
) -> DataFrame:
    """Add rows with ``value`` 0 for the missing dates inside each partition's span.

    One pass over the (already aggregated) rows: each row looks back at the
    previous date of its partition and emits the dates after it up to its own.
    Dates of a partition lie whole steps apart.
    """
    w = W.partitionBy(*part).orderBy(date_col)
    first = F.coalesce(F.date_add(F.lag(date_col).over(w), step_days), F.col(date_col))
    rows = counts.select(*part, F.col(date_col).alias("_d"), F.col(value).cast("long").alias("_v"), first.alias("_first"))
    dates = F.explode(F.sequence("_first", "_d", F.make_interval(days=F.lit(step_days))))
    return rows.select(*part, dates.alias(date_col), "_d", "_v").select(
        *part, date_col, F.when(F.col(date_col) == F.col("_d"), F.col("_v")).otherwise(F.lit(0).cast("long")).alias(value)
    )
