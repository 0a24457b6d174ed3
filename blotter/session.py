"""Session-level helpers: the shared work folder and size-checked broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups above this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); every executor can read it, so
    tables written there survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """The lasting folder whose tables each run replaces.

    The setting ``spark.blotter.output.dir`` names it. Otherwise it is
    ``blotter`` in the cluster's shared folder, outside the subfolder that
    Spark makes there for each session.
    """
    named = spark.conf.get("spark.blotter.output.dir", None)
    if named:
        return named.rstrip("/")
    of_session = spark.sparkContext.getCheckpointDir()
    shared = of_session.rstrip("/").rpartition("/")[0] if of_session else shared_dir(spark)
    return f"{shared}/blotter"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/blotter-{label}-{uuid.uuid4().hex[:12]}"


# Lookups already found within the bound: (plan hash, input files) -> max_rows checked.
_CHECKED: dict[tuple, int] = {}


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The bound is checked with a limited count, so a lookup that grows past
    it falls back to a shuffle join instead of exhausting executor memory.
    A passed check is remembered for the same plan over the same input
    files, so repeated reports in one session count each lookup once;
    new or replaced files under the same path are counted again.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())))
    if _CHECKED.get(key, -1) >= max_rows:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        _CHECKED[key] = max_rows
        return F.broadcast(df)
    return df


# Settings the jobs are designed for on a large cluster.  Adaptive execution
# re-plans joins and shuffle sizes from runtime statistics, splits skewed
# join partitions, and merges small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the runtime SQL settings above on ``spark`` (``overrides`` win)."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
