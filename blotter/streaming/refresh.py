"""Keeping reports current as incident files arrive.

Every job here survives a stop: its progress lives in a checkpoint
folder, and every write it makes is keyed by the file's ``batch_id`` or
by the micro-batch id, replacing the same output when a micro-batch is
replayed after a failure.  No job keeps per-row state, so state stays
proportional to the number of groups or files, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.columns import calendar_date, ntz_as_utc_instant
from blotter.operators.cleaning import clean_incidents
from blotter.plans import reports
from blotter.plans.publish import publish_frames
from blotter.sources.sinks import ParquetSink
from blotter.streaming.feed import (
    feed_incident_columns,
    kept,
    read_feed,
    run_to_completion,
    with_trigger,
)

_FEED_CLEAN_COLUMNS = ["batch_id"] + schemas.CLEAN_INCIDENT_COLUMNS


def _overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace only the partitions present in ``df`` (a replay rewrites the same ones)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if (e.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


_APPLIED_SCHEMA = "batch_id long, epoch long"


def _unapplied(spark: SparkSession, micro: DataFrame, log_path: str, epoch_id: int) -> DataFrame:
    """Rows of ``micro`` whose file (batch_id) no earlier micro-batch applied.

    The log holds one row per applied file; only entries of earlier
    micro-batches count, so a replayed micro-batch sees the same history.
    """
    log = _read_or_none(spark, log_path, _APPLIED_SCHEMA)
    if log is None:
        return micro
    done = log.where(F.col("epoch") < epoch_id).select("batch_id")
    return micro.join(done, "batch_id", "left_anti")


def _log_applied(rows: DataFrame, log_path: str, epoch_id: int) -> None:
    """Record the files applied by micro-batch ``epoch_id`` (replacing a replay's record)."""
    ids = rows.select("batch_id").distinct().withColumn("epoch", F.lit(epoch_id).cast("long"))
    _overwrite_partitions(ids, log_path, "epoch")


# Per-year counts: every delivered file counts, like a full rerun over all received files.


def year_counts_stream(
    spark: SparkSession,
    base: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    out_path: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that keeps rows-per-YEAR over base plus every received file current.

    The stream keeps one count per year in its state (complete mode).
    Each trigger adds the base extract's counts, computed once and
    stored beside the output, and replaces the published table.
    """
    base_path = f"{out_path}.base"
    if _read_or_none(spark, base_path) is None:
        base.groupBy("YEAR").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(base_path)
    base_counts = spark.read.parquet(base_path)

    def publish(counts: DataFrame, epoch_id: int) -> None:
        combined = (
            counts.unionByName(base_counts)
            .groupBy("YEAR")
            .agg(F.sum("count").cast("long").alias("count"))
        )
        combined.write.mode("overwrite").parquet(out_path)

    counts = read_feed(spark, landing_dir, max_files_per_trigger).groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("count")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    return with_trigger(writer, trigger).start()


# The clean incident table with each arriving file applied once.


def seed_clean_table(raw_incidents: DataFrame, table_path: str) -> None:
    """Write the base extract into the appendable clean table (batch_id NULL)."""
    rows = clean_incidents(raw_incidents).select(
        F.lit(None).cast("long").alias("batch_id"),
        *schemas.CLEAN_INCIDENT_COLUMNS,
        F.lit(-1).cast("long").alias("epoch"),
    )
    _overwrite_partitions(rows, table_path, "epoch")


def clean_feed_schema():
    """Schema of the appendable clean table as stored (with its ``epoch`` partition)."""
    from pyspark.sql import types as T

    fields = {f.name: f for f in schemas.INCIDENT_FIELDS}
    return T.StructType(
        [T.StructField("batch_id", T.LongType())]
        + [fields[c] for c in schemas.CLEAN_INCIDENT_COLUMNS]
        + [T.StructField("epoch", T.LongType())]
    )


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The appendable clean table, columns in their published order."""
    return spark.read.schema(clean_feed_schema()).parquet(table_path).select(*_FEED_CLEAN_COLUMNS)


def append_updates_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table_path: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that appends each arriving file to the clean table once.

    Each micro-batch keeps the files no earlier micro-batch applied
    (checked against a log with one row per file), cleans their distinct
    rows and writes them as the table partition of that micro-batch.  A
    file delivered again is already in the log and adds nothing; a
    replayed micro-batch rewrites the same partition and log entry.
    """
    log_path = f"{table_path}.applied"

    def apply(micro: DataFrame, epoch_id: int) -> None:
        with kept(_unapplied(spark, micro.drop("received_at"), log_path, epoch_id).distinct()) as fresh:
            rows = clean_incidents(fresh).select(*_FEED_CLEAN_COLUMNS).withColumn(
                "epoch", F.lit(epoch_id).cast("long")
            )
            _overwrite_partitions(rows, table_path, "epoch")
            _log_applied(fresh, log_path, epoch_id)

    writer = (
        read_feed(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    return with_trigger(writer, trigger).start()


# Per-district daily counts, each file counted once.


def district_daily_counts_stream(
    spark: SparkSession,
    base: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    out_path: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that keeps (DISTRICT, date) row counts current.

    Totals are kept per micro-batch: the totals after micro-batch ``e``
    are those after ``e - 1`` plus the counts of the distinct rows of
    files no earlier micro-batch applied (a log holds one row per applied
    file, so a re-delivered file adds nothing).  Each trigger therefore
    touches only the totals (one row per district and day) and its own
    new rows.  Totals alternate between two slots (epoch mod 2), so a
    replayed micro-batch reads the same previous totals and storage stays
    at two copies.
    Late rows update their old dates; nothing is dropped for lateness.
    """
    totals_path = f"{out_path}.totals"
    log_path = f"{out_path}.applied"
    base_path = f"{out_path}.base"
    schema = "DISTRICT string, incident_date date, count long"

    def daily(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("DISTRICT").isNotNull())
            .withColumn("incident_date", calendar_date("OCCURRED_ON_DATE"))
            .groupBy("DISTRICT", "incident_date")
            .agg(F.count(F.lit(1)).alias("count"))
        )

    if _read_or_none(spark, base_path) is None:
        daily(base).write.mode("overwrite").parquet(base_path)

    def apply(micro: DataFrame, epoch_id: int) -> None:
        saved = base_path if epoch_id == 0 else f"{totals_path}/slot={(epoch_id - 1) % 2}"
        previous = _read_or_none(spark, saved, schema)
        if previous is None:
            raise RuntimeError(f"the counts saved in {saved} are missing")
        with kept(_unapplied(spark, micro.drop("received_at"), log_path, epoch_id).distinct()) as fresh:
            totals = (
                previous.unionByName(daily(fresh))
                .groupBy("DISTRICT", "incident_date")
                .agg(F.sum("count").cast("long").alias("count"))
            )
            totals.write.mode("overwrite").parquet(f"{totals_path}/slot={epoch_id % 2}")
            _log_applied(fresh, log_path, epoch_id)
        spark.read.schema(schema).parquet(f"{totals_path}/slot={epoch_id % 2}").write.mode(
            "overwrite"
        ).parquet(out_path)

    writer = (
        read_feed(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    return with_trigger(writer, trigger).start()


# One alert per incident with a shooting.


def shooting_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    alerts_path: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that appends one alert per incident with a shooting row.

    Within a micro-batch each incident keeps its earliest file; incidents
    already alerted in earlier micro-batches are dropped by an anti join
    with the alert table.  Alerts of micro-batch ``e`` are written as
    partition ``epoch=e``, replaced whole if the micro-batch is replayed.
    """

    def apply(micro: DataFrame, epoch_id: int) -> None:
        shots = micro.where(
            (F.col("SHOOTING") == "Y") & F.col("INCIDENT_NUMBER").isNotNull()
        ).groupBy("INCIDENT_NUMBER").agg(
            F.min("batch_id").alias("first_batch_id"),
            F.min_by("received_at", "batch_id").alias("first_received_at"),
        )
        alerts = _read_or_none(spark, alerts_path, _ALERT_SCHEMA)
        if alerts is not None:
            earlier = alerts.where(F.col("epoch") < epoch_id).select("INCIDENT_NUMBER")
            shots = shots.join(earlier, "INCIDENT_NUMBER", "left_anti")
        _overwrite_partitions(shots.withColumn("epoch", F.lit(epoch_id)), alerts_path, "epoch")

    writer = (
        read_feed(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    return with_trigger(writer, trigger).start()


_ALERT_SCHEMA = "INCIDENT_NUMBER string, first_batch_id long, first_received_at timestamp, epoch long"


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(_ALERT_SCHEMA).parquet(alerts_path).select(
        "INCIDENT_NUMBER", "first_batch_id", "first_received_at"
    )


# Event-time hourly counts with a lateness threshold.


def hourly_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    out_path: str,
    lateness: str = "3 days",
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream counting rows per district in event-time hour windows.

    Event time is OCCURRED_ON_DATE read as UTC.  A row is dropped when it was
    received more than ``lateness`` after its event time, however the files
    fall into triggers.  The watermark only closes windows: each is written
    once (append mode) when the watermark passes its end, so state holds only
    the open windows, and windows still open when the stream stops are
    written by a later run from the same checkpoint.
    """
    feed = read_feed(spark, landing_dir, max_files_per_trigger)
    counts = (
        feed.withColumn("event_time", ntz_as_utc_instant("OCCURRED_ON_DATE"))
        .where(F.expr(f"event_time >= received_at - INTERVAL {lateness}"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "DISTRICT")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "DISTRICT",
            "count",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_path)
    )
    return with_trigger(writer, trigger).start()


# All published reports, kept current incrementally.


def all_reports_stream(
    spark: SparkSession,
    raw_incidents: DataFrame,
    offense_names: DataFrame,
    districts: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    work_dir: str,
    sink=None,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that republishes all seventeen reports after each trigger.

    Every received row counts, like a full rerun over the base extract and
    all received files.  A trigger adds its own rows to a few small states
    (see :mod:`blotter.streaming.incremental`); the reports are then made
    from the states, published and checked.  States are written
    per micro-batch, so a replay recomputes the same ones.
    """
    from blotter.streaming import incremental

    sink = sink or ParquetSink(f"{work_dir}/published")
    state_dir = f"{work_dir}/state"
    checks_path = f"{work_dir}/checks"
    base_done = f"{state_dir}/_base_done"
    if _read_or_none(spark, base_done) is None:
        incremental.advance_states(
            spark, clean_incidents(raw_incidents), offense_names, state_dir, -1, None
        )
        spark.range(1).write.mode("overwrite").parquet(base_done)

    def apply(micro: DataFrame, epoch_id: int) -> None:
        with kept(clean_incidents(feed_incident_columns(micro))) as rows:
            states = incremental.advance_states(
                spark, rows, offense_names, state_dir, epoch_id, epoch_id - 1
            )
        checks = publish_frames(
            spark,
            [
                (table, (lambda n=name: incremental.final_report(n, states, offense_names, districts)))
                for name, table in reports.PUBLISHED_TABLES
            ],
            sink,
        )
        spark.createDataFrame(checks).withColumn("epoch", F.lit(epoch_id)).write.mode(
            "overwrite"
        ).parquet(checks_path)

    writer = (
        read_feed(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
    )
    return with_trigger(writer, trigger).start()


__all__ = [
    "year_counts_stream",
    "append_updates_stream",
    "district_daily_counts_stream",
    "shooting_alerts_stream",
    "hourly_counts_stream",
    "all_reports_stream",
    "run_to_completion",
    "seed_clean_table",
    "read_clean_table",
    "read_alerts",
]
