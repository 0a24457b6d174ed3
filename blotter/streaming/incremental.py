"""The seventeen published reports kept current from a stream.

Most reports come from one summary of counts, to which a trigger adds those of
its own rows. Three more need counts by street, reporting area or offense code.
The others list rows, and each trigger adds the rows that it found. The report
functions are the same as for a full refresh, so a report over everything
received costs the size of its state, not of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import group_count
from blotter.plans.reports import FROM_FEW_ROWS, build_report, few_rows
from blotter.plans.summary import add_up, summarize
from blotter.streaming.feed import kept


def _counts(c: DataFrame, *keys: str) -> DataFrame:
    return group_count(c, *keys, name="rows")


#: States of counts, by name: how rows are counted.
COUNTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": summarize,
    "shootings_by_reporting_area": lambda c: _counts(c.where("SHOOTING = 'Y'"), "SHOOTING", "REPORTING_AREA"),
    "homicides_by_street": lambda c: _counts(c.where("OFFENSE_CODE_GROUP = 'Homicide'"), "OFFENSE_CODE_GROUP", "STREET"),
    "unused_offense_codes": lambda c: _counts(c.where("OFFENSE_CODE IS NOT NULL"), "OFFENSE_CODE"),
}
#: Reports whose state is their rows.
ROWS = ("vandalism_dates_2017", "unverified_district_rows", "offenses_sunday_2130")


def add_counts(name: str, one: DataFrame, other: DataFrame) -> DataFrame:
    """The state of counts after both."""
    if name == "summary":
        return add_up(one, other)
    both = one.unionByName(other)
    return group_count(both, *(c for c in both.columns if c != "rows"), name="rows", n=F.sum("rows"))


def final_report(name: str, states: dict[str, DataFrame], o: DataFrame, d: DataFrame) -> DataFrame:
    """A published report from the states of everything received."""
    if name in ROWS:
        return states[name]
    return build_report(name, states.get(name), o, d, states["summary"])


def advance_states(
    spark: SparkSession,
    rows: DataFrame,
    o: DataFrame,
    state_dir: str,
    epoch: int,
    previous_epoch: int | None,
    parallelism: int = 4,
) -> dict[str, DataFrame]:
    """Write every state after ``epoch`` and return the states.

    ``rows`` are the clean rows new in this epoch (for the first epoch,
    the whole base extract).  States of counts are small and written
    whole, alternating between two slots (epoch mod 2): an epoch reads the
    other slot and replaces its own, so a replayed epoch reads the same
    input and storage stays at two copies.  Row states store only this
    epoch's rows.  The states are independent, so a few are written at a time.
    Those that need few rows take them from one pass over ``rows``.
    """

    def advance(name: str) -> tuple[str, DataFrame]:
        path = f"{state_dir}/{name}"
        source = few if name in FROM_FEW_ROWS else rows
        if name in ROWS:
            build_report(name, source, o, None).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
            return name, spark.read.parquet(path).where(F.col("epoch") <= epoch).drop("epoch")
        counts = COUNTS[name](source)
        if previous_epoch is not None:
            counts = add_counts(name, spark.read.parquet(f"{path}/slot={previous_epoch % 2}"), counts)
        counts.write.mode("overwrite").parquet(f"{path}/slot={epoch % 2}")
        return name, spark.read.parquet(f"{path}/slot={epoch % 2}")

    # Arriving files are many and small; so few rows of them don't need a task for each.
    with kept(few_rows(rows, o).hint("rebalance")) as few, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        few.count()  # Finds them before several states ask for them at once.
        return dict(pool.map(advance, [*COUNTS, *ROWS]))
