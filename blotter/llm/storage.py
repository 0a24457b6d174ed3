"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from blotter.session import new_work_dir

#: Settings for a write: the shuffle files of a query go when it ends, and Arrow batches of long texts stay small.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

#: Where the tables lie that this process has written.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Tables on the way to one that finished() makes.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the table to the shared folder (to a new one in folder, if named), computing it once, and read it back.

    Later steps start from the files, which outlive any executor, so the
    shuffle files behind them go at once.
    """
    spark = table.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_dir(spark, "step")
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        table.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    result = spark.read.schema(table.schema).parquet(path)
    return _noted(result, path)


def _noted(table: DataFrame, path: str) -> DataFrame:
    _folders[table] = path
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return table


def finished(make: Callable[[], DataFrame], folder: str | None = None) -> DataFrame:
    """Store the table that make() returns, and remove all tables that were stored on the way to it."""
    made: list[str] = []
    before = _on_the_way.set(made)
    try:
        result = stored(make(), folder)
    finally:
        _on_the_way.reset(before)
    path = made.pop()
    for other in made:
        _remove(result, other)
    return _noted(result, path)


def _remove(table: DataFrame, folder: str) -> None:
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored_before(spark: SparkSession, folder: str) -> DataFrame | None:
    """A table that an earlier run wrote to the folder whole, if there is one."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done)
    return spark.read.parquet(found[0].getPath().getParent().toString()) if found else None


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that stored() returned and that no later step reads."""
    for table in tables:
        _remove(table, _folders.pop(table))
