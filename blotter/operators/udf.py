"""Applying plain Python functions to a column.

Built-in expressions are always preferred.  When a rule only exists as a
Python function, it runs as an Arrow-batched UDF: rows reach Python in
columnar batches rather than one at a time, and NULLs are passed in as
``None``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_python(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: DataType | str = "string",
    name: str | None = None,
) -> DataFrame:
    """Replace (or add as ``name``) ``column`` with ``fn`` applied to each value, NULLs included."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name or column, udf(F.col(column)))
