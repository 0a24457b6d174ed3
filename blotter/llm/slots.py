"""A table of fixed size that tells tasks which hashes may be among a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table, one bit each; it never outgrows them.
SLOTS = 1 << 25
#: Slots in one of Spark's bitmaps.
PAGE = 1 << 15


def broadcast_slots(hashes: DataFrame, column: str) -> Broadcast:
    """Send all tasks the slots that the hashes (long) of a column take."""
    slot = F.col(column).bitwiseAND(SLOTS - 1)
    pages = hashes.select(slot.alias("slot")).groupBy(F.expr(f"slot div {PAGE}").alias("page"))
    table = np.zeros((SLOTS // PAGE, PAGE // 8), np.uint8)
    for row in pages.agg(F.expr(f"bitmap_construct_agg(slot % {PAGE})").alias("bits")).collect():
        table[row.page] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.ravel())


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; False is certain, True is not."""
    slot = hashes.view(np.int64) & (SLOTS - 1)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
