"""Analyses of the incident feed: per-file summaries, amended incidents and rows still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import ntz_as_utc_instant

LATE_AFTER_HOURS = 30 * 24


def distinct_feed_rows(updates: DataFrame) -> DataFrame:
    """The feed with rows repeated within a file counted once.

    A file delivered twice repeats all its rows under the same batch_id,
    so this also drops a re-delivery.
    """
    return updates.distinct()


def update_batch_summary(updates: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per delivered file: time, rows, distinct rows, incidents, time range, late rows.

    Rows are first reduced to distinct rows with their number of copies,
    then summarised per file, so only two aggregations run.
    """
    copies = updates.groupBy(*updates.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Compared in epoch seconds: exact, whatever the session time zone.
    lag_seconds = F.unix_micros(F.col("received_at")) - F.unix_micros(ntz_as_utc_instant("OCCURRED_ON_DATE"))
    late = lag_seconds > F.lit(late_hours * 3600 * 1_000_000)
    return copies.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("INCIDENT_NUMBER").alias("incidents"),
        F.min("OCCURRED_ON_DATE").alias("min_occurred"),
        F.max("OCCURRED_ON_DATE").alias("max_occurred"),
        F.count_if(late).alias("late_rows"),
    )


def amended_incidents(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Incidents of the base extract that arriving files extend with further rows.

    Both sides are reduced to one row per incident number before the join,
    so the join shuffles one row per incident, not one per offense row.
    """
    base = (
        incidents.where(F.col("INCIDENT_NUMBER").isNotNull())
        .groupBy("INCIDENT_NUMBER")
        .agg(
            F.count(F.lit(1)).alias("base_rows"),
            F.collect_set("OFFENSE_CODE_GROUP").alias("_base_groups"),
        )
    )
    upd = (
        distinct_feed_rows(updates.where(F.col("INCIDENT_NUMBER").isNotNull()))
        .groupBy("INCIDENT_NUMBER")
        .agg(
            F.count(F.lit(1)).alias("update_rows"),
            F.min("batch_id").alias("first_batch_id"),
            F.collect_set("OFFENSE_CODE_GROUP").alias("_upd_groups"),
        )
    )
    return base.join(upd, "INCIDENT_NUMBER").select(
        "INCIDENT_NUMBER",
        "base_rows",
        "update_rows",
        "first_batch_id",
        F.sort_array(F.array_except("_upd_groups", "_base_groups")).alias("new_groups"),
    )


# Lateness buckets (days between event time and file export), lower bounds inclusive.
LATENESS_BUCKETS = [(0, "0-3 days"), (3, "3-30 days"), (30, "30-365 days"), (365, "over 365 days")]


def feed_lateness_profile(updates: DataFrame) -> DataFrame:
    """Per delivered file and lateness bucket: distinct rows and their share of the file.

    Lateness is the time from OCCURRED_ON_DATE (read as UTC) to the file's
    export time, in whole 24-hour days; rows repeated within a file count once.
    """
    rows = distinct_feed_rows(updates)
    hours = (
        F.unix_micros(F.col("received_at")) - F.unix_micros(ntz_as_utc_instant("OCCURRED_ON_DATE"))
    ) / 3.6e9
    days = F.floor(hours / 24)
    bucket = None
    for lower, label in reversed(LATENESS_BUCKETS):
        cond = days >= lower
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit("negative"))
    counts = rows.groupBy("batch_id", bucket.alias("lateness")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("batch_id"))
    )


def _week(day: Column) -> Column:
    """Number of the week, from Monday on, that a day (counted from 1970-01-01, a Thursday) is in."""
    return F.floor((day + 3) / 7)


def estimate_unreported_rows(updates: DataFrame) -> DataFrame:
    """Per week of the feed: rows received so far, rows expected in the end, and those still missing.

    Late rows of earlier weeks show by how much a week's count grows when it gets
    one week older; a recent week is expected to grow alike (the chain-ladder
    method). Repeated rows count once, and so do rows that arrive before they
    occur. The rows are reduced to counts per week of event and arrival, of which
    the driver learns the first and last week only.
    """
    spark = updates.sparkSession
    occurred = _week(F.unix_date(F.to_date("OCCURRED_ON_DATE")))
    arrived = _week(F.floor(F.unix_seconds("received_at") / 86400))
    counts = (
        distinct_feed_rows(updates)
        .groupBy(occurred.alias("occurred"), arrived.alias("arrived"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    first, last = counts.agg(F.min("arrived"), F.max("arrived")).first()
    inside = counts.where(F.col("occurred").between(first, last))
    delay = F.greatest(F.col("arrived") - F.col("occurred"), F.lit(0))
    per_delay = inside.groupBy(delay.alias("age")).agg(F.sum("rows").alias("delayed"))
    per_age = inside.groupBy((F.lit(last) - F.col("occurred")).alias("age")).agg(F.sum("rows").alias("received"))
    # One row per age in weeks; the latest week has age 0.
    ages = spark.range(0 if first is None else last - first + 1).withColumnRenamed("id", "age")
    ages = ages.join(per_delay, "age", "left").join(per_age, "age", "left").na.fill(0)
    by_age = Window.orderBy("age")
    # Rows that weeks of at least this age had at this age, and a week before.
    now = F.sum("delayed").over(by_age) - F.coalesce(
        F.sum("received").over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    before = F.col("now") - F.col("delayed")
    growth = F.when(before > 0, F.col("now") / before).otherwise(1.0)
    to_come = F.coalesce(F.product("growth").over(by_age.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    expected = ages.withColumn("now", now).withColumn("growth", growth).withColumn(
        "expected_rows", F.col("received") * to_come
    )
    monday = (F.lit(last) - F.col("age")) * 7 - 3
    return expected.select(
        F.date_from_unix_date(monday.cast("int")).alias("week_start"),
        F.col("received").alias("received_rows"),
        "expected_rows",
        (F.col("expected_rows") - F.col("received")).alias("missing_rows"),
    )
