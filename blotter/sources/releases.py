"""Sets of tables that readers get whole or not at all.

Every attempt at a release writes its tables to a folder of its own. A marker
file, written last, makes the release visible, and readers take the latest release
that has one. An attempt that stops leaves the earlier release as it is. Earlier
releases stay until someone removes their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.sinks import ParquetSink

_MARKER = "_RELEASED"


class Releases:
    """Numbered releases of tables in one folder of a shared file system."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def _files(self, path: str):
        """A Hadoop path, and the file system that it is on."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, str] | None:
        pattern, files = self._files(f"{self.base_dir}/*/{_MARKER}")
        folders = [found.getPath().getParent() for found in files.globStatus(pattern) or []]
        return max(((int(f.getName().split("-")[0]), f.toString()) for f in folders), default=None)

    @property
    def current(self) -> int:
        """Number of the release that readers get; 0 before the first."""
        latest = self._latest()
        return latest[0] if latest else 0

    def read(self, table: str) -> DataFrame:
        """A table of the current release."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been released in {self.base_dir} yet")
        return ParquetSink(latest[1]).read(self.spark, table)

    def publish(self, write: Callable[[ParquetSink], None]) -> int:
        """Make the next release of what ``write`` puts into its sink, and return its number.

        Nothing becomes visible if ``write`` raises an error, so it should check what it wrote.
        """
        number = self.current + 1
        folder = f"{self.base_dir}/{number}-{uuid.uuid4().hex}"
        write(ParquetSink(folder))
        marker, files = self._files(f"{folder}/{_MARKER}")
        files.create(marker, False).close()
        return number
