"""Reading arriving incident files as a stream, and running a stream to completion."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter import schemas

# How often a long-running refresh looks for new files.
DEFAULT_TRIGGER = "1 minute"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_feed(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incident files landing in ``landing_dir`` as a stream, with the declared feed schema.

    Files are taken oldest first, so micro-batches follow arrival order.
    The session then lists files in at most four tasks a core: by default, Spark
    starts up to 10,000, which take longer than listing that many files.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > tasks:
        spark.conf.set(_LISTING_TASKS, tasks)
    reader = spark.readStream.schema(schemas.INCIDENT_UPDATES).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def feed_incident_columns(feed: DataFrame) -> DataFrame:
    """Only the incident columns of feed rows (no file id or export time)."""
    return feed.select(*[f.name for f in schemas.INCIDENT_FIELDS])


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, read and computed once for all that is done with them here."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes every available file and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to stop and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
