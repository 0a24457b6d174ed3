"""What a refresh changes in the published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.inputs import CleanTables
from blotter.plans.reports import PUBLISHED_TABLES, build_report
from blotter.plans.summary import summarize


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, removed, added and new_columns.

    Repeated rows count each time, NULLs are equal, and a column that one side
    lacks is NULL there.
    """
    both = before.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}), allowMissingColumns=True
    )
    values = [F.col(f"`{c}`") for c in both.columns if c not in ("_before", "_after")]
    times = both.groupBy(*values).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    new = sorted(set(after.columns) - set(before.columns))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    gone = F.col("_before") - F.col("_after")
    return times.agg(
        total(F.col("_before")).alias("rows_before"),
        total(F.col("_after")).alias("rows_after"),
        total(F.greatest(gone, F.lit(0))).alias("removed"),
        total(F.greatest(-gone, F.lit(0))).alias("added"),
    ).withColumn("new_columns", F.array(*[F.lit(c) for c in new]).cast("array<string>"))


def refresh_change_log(before: CleanTables, after: CleanTables) -> DataFrame:
    """For each published table, how its rows differ between two states of the inputs."""
    counts_before, counts_after = (summarize(t.c).checkpoint() for t in (before, after))
    logs = [
        table_changes(
            build_report(name, before.c, before.o, before.d, counts_before),
            build_report(name, after.c, after.o, after.d, counts_after),
        )
        .select(F.lit(table).alias("report_table"), "*")
        for name, table in PUBLISHED_TABLES
    ]
    return reduce(DataFrame.unionByName, logs)
