"""A refresh service: takes in arriving incident files, keeps the reports current and logs every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents, first_listed_names
from blotter.plans.publish import INPUTS, publish_verified
from blotter.plans.quality import require_non_empty
from blotter.plans.reports import PUBLISHED_TABLES
from blotter.plans.summary import by_place
from blotter.sources import tables
from blotter.sources.releases import Releases
from blotter.streaming import incremental
from blotter.streaming.feed import DEFAULT_TRIGGER, feed_incident_columns, kept, read_feed, with_trigger
from blotter.streaming.refresh import _overwrite_partitions, _read_or_none

_LOG = "batch_id long, received_at timestamp, rows long, new_incidents long, known_incidents long, total_rows long"
#: Every incident number once, with the micro-batch and the file that brought it; the base extract has no file.
_KNOWN = "INCIDENT_NUMBER string, first_batch_id long, epoch int"


class IncompleteProgressError(RuntimeError):
    """The service was stopped and part of what it had saved is gone."""


def _log_rows(micro: DataFrame, new: DataFrame, total_before: int) -> DataFrame:
    """One log row per file of a micro-batch; new has the incident numbers that nothing before it had."""
    number = F.when(F.col("batch_id").isNotNull(), F.col("INCIDENT_NUMBER"))
    files = micro.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"), F.count_distinct(number).alias("numbers")
    )
    new = new.where("INCIDENT_NUMBER IS NOT NULL").groupBy(F.col("first_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("new_incidents")
    )
    # A micro-batch holds few files.
    so_far = F.sum("rows").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    first_seen = F.coalesce("new_incidents", F.lit(0))
    return files.join(new, "batch_id", "left").select(
        "batch_id", "received_at", "rows", first_seen.alias("new_incidents"), (F.col("numbers") - first_seen).alias("known_incidents"),
        (so_far + total_before).alias("total_rows"),
    )


def run_refresh_service(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    destination: str,
    interval: str | None = DEFAULT_TRIGGER,
    sink=None,
    max_files_per_trigger: int | None = None,
):
    """Start the service over the tables of data_dir and the files that land in landing_dir.

    Every interval it takes in the new files, publishes all seventeen reports over
    everything received, and adds a row per file to its log (:func:`read_log`).
    Without an interval it takes in the files present and stops. The reports go
    to ``sink``, such as a database, or become a release in destination/published.

    Everything else that it saves lies in destination too. Started again with the same
    destination, it goes on where it was, without skipping or repeating a file;
    if part of its progress is gone, it fails.
    """
    raw = {name: tables.read_table(spark, data_dir, name) for name in INPUTS}
    state, log, known = (f"{destination}/{name}" for name in ("state", "log", "known"))
    started = f"{destination}/started"
    names, districts = first_listed_names(raw["offense_codes"]), raw["police_districts"]
    if _read_or_none(spark, started) is None:
        if _read_or_none(spark, log) is not None:
            raise IncompleteProgressError(f"{started} is missing, but {log} exists")
        require_non_empty(raw)
        states = incremental.advance_states(spark, clean_incidents(raw["incidents"]), names, state, -1, None)
        numbers = raw["incidents"].select("INCIDENT_NUMBER").distinct().withColumn("epoch", F.lit(-1))
        _overwrite_partitions(numbers, known, "epoch")
        by_place(states["summary"]).agg(F.sum("rows").alias("rows")).write.mode("overwrite").parquet(started)
    base_rows = spark.read.parquet(started).first().rows

    def apply(micro: DataFrame, epoch: int) -> None:
        with kept(micro):
            take_in(micro, epoch)

    def take_in(micro: DataFrame, epoch: int) -> None:
        before = _read_or_none(spark, log, f"{_LOG}, epoch int")
        if epoch > 0 and (before is None or before.where(F.col("epoch") == epoch - 1).isEmpty()):
            raise IncompleteProgressError(f"{log} has no files of micro-batch {epoch - 1}")
        total = base_rows
        if epoch > 0:
            total = before.where(F.col("epoch") < epoch).agg(F.max("total_rows")).first()[0]
        earlier = spark.read.schema(_KNOWN).parquet(known).where(F.col("epoch") < epoch).select("INCIDENT_NUMBER")
        numbers = micro.groupBy("INCIDENT_NUMBER").agg(F.min("batch_id").alias("first_batch_id"))
        numbers = numbers.join(earlier, "INCIDENT_NUMBER", "left_anti")
        _overwrite_partitions(numbers.withColumn("epoch", F.lit(epoch)), known, "epoch")
        new = spark.read.schema(_KNOWN).parquet(known).where(F.col("epoch") == epoch)
        entries = _log_rows(micro, new, total)

        states = incremental.advance_states(spark, clean_incidents(feed_incident_columns(micro)), names, state, epoch, epoch - 1)
        items = [
            (table, (lambda n=name: incremental.final_report(n, states, names, districts)))
            for name, table in PUBLISHED_TABLES
        ]
        if sink is None:
            Releases(spark, f"{destination}/published").publish(lambda release: publish_verified(spark, items, release))
        else:
            publish_verified(spark, items, sink)
        _overwrite_partitions(entries.withColumn("epoch", F.lit(epoch)), log, "epoch")

    writer = (
        read_feed(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{destination}/checkpoint")
        .foreachBatch(apply)
    )
    return with_trigger(writer, interval).start()


def read_log(spark: SparkSession, destination: str) -> DataFrame:
    """One row per file that the service has taken in.

    new_incidents counts incident numbers that no earlier row had, and
    known_incidents the others; total_rows counts all rows up to this file.
    """
    return spark.read.schema(_LOG).parquet(f"{destination}/log").drop("epoch")
