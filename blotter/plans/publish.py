"""Publishing: write the clean tables, publish reports to a sink and verify them.

A refresh checks its inputs, cleans them once into tables under a work
folder, computes every report from those tables, replaces each published
table and reads it back to check its schema and row count.  Readers of a
release get all tables of one refresh, even while the next one runs or
after it failed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.operators.cleaning import clean_incidents, first_listed_names
from blotter.plans import reports
from blotter.plans.inputs import CleanTables, load_clean
from blotter.plans.quality import EmptyInputError, has_rows, require_non_empty
from blotter.plans.summary import add_up, by_place, summarize
from blotter.session import output_dir
from blotter.sources import tables
from blotter.sources.ingest import ingest_csv_exports
from blotter.sources.releases import Releases
from blotter.sources.sinks import ParquetSink, encode_arrays

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("report_table", T.StringType()),
        T.StructField("expected_rows", T.LongType()),
        T.StructField("actual_rows", T.LongType()),
        T.StructField("schema_ok", T.BooleanType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


INPUTS = ("incidents", "offense_codes", "police_districts")


class PublishCheckError(RuntimeError):
    """A published table does not match the report it was written from."""


def _replace_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# The clean incident table is stored in YEAR / MONTH folders.
CLEAN_PARTITION_COLUMNS = ("YEAR", "MONTH")


def write_clean_incidents(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Clean ``raw`` and replace the table at ``path``; fails before writing if ``raw`` is empty.

    The table is stored in YEAR / MONTH folders, so reports that filter on
    a year or month read only those folders.  Rows are rebalanced by YEAR
    and MONTH before the write, so each task writes few folders and a busy
    month is spread over many tasks rather than one, without a pass over the
    rows to find ranges; within a file rows are sorted by DISTRICT, so Parquet
    statistics let district filters skip row groups.
    """
    if not has_rows(raw):
        raise EmptyInputError("incidents has no rows")
    clean = clean_incidents(raw)
    (
        clean.hint("rebalance", *[F.col(c) for c in CLEAN_PARTITION_COLUMNS])
        .sortWithinPartitions(*CLEAN_PARTITION_COLUMNS, "DISTRICT")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*CLEAN_PARTITION_COLUMNS)
        .parquet(path)
    )
    return read_clean_incidents(spark, path)


def read_clean_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The clean incident table written by :func:`write_clean_incidents`, in column order."""
    return (
        spark.read.schema(schemas.CLEAN_INCIDENTS)
        .parquet(path)
        .select(*schemas.CLEAN_INCIDENT_COLUMNS)
    )


def write_offense_names(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Reduce the offense code list to first-listed names and replace the table at ``path``."""
    if not has_rows(raw):
        raise EmptyInputError("offense_codes has no rows")
    _replace_parquet(first_listed_names(raw), path)
    return spark.read.parquet(path)


def load_clean_incidents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read, check and clean the incident extract and write the clean incident table."""
    out_path = out_path or f"{output_dir(spark)}/clean_incidents"
    return write_clean_incidents(spark, tables.read_incidents(spark, data_dir), out_path)


def load_clean_offense_codes(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the deduplicated offense code lookup (one first-listed name per code)."""
    out_path = out_path or f"{output_dir(spark)}/offense_names"
    return write_offense_names(spark, tables.read_offense_codes(spark, data_dir), out_path)


def _schema_signature(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def publish_checked(spark: SparkSession, report: DataFrame, table: str, sink) -> dict:
    """Replace ``table`` in ``sink`` with ``report``, read it back and compare.

    The report's row count is observed while the write runs (the count
    sits in the write's final stage, so each written partition counts
    once even if tasks are retried), so the report is computed once.
    """
    observation = Observation(f"publish-{table}")
    observed = report.observe(observation, F.count(F.lit(1)).alias("rows"))
    sink.replace(observed, table)
    expected = int(observation.get["rows"])
    back = sink.read(spark, table)
    written = encode_arrays(report) if sink.encodes_arrays else report
    schema_ok = _schema_signature(back) == _schema_signature(written)
    actual = back.count()
    return {
        "report_table": table,
        "expected_rows": expected,
        "actual_rows": actual,
        "schema_ok": schema_ok,
        "ok": schema_ok and expected == actual,
    }


def _checks_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f] for f in CHECK_SCHEMA.names) for r in rows], CHECK_SCHEMA)


def _fail_on(rows: list[dict]) -> None:
    bad = [r for r in rows if not r["ok"]]
    if bad:
        raise PublishCheckError(f"published tables do not match their reports: {bad}")


def prepare_clean_tables(spark: SparkSession, data_dir: str, work_dir: str) -> CleanTables:
    """Check the three inputs, then clean them once into tables under ``work_dir``."""
    raw = {name: tables.read_table(spark, data_dir, name) for name in INPUTS}
    require_non_empty(raw)
    c = write_clean_incidents(spark, raw["incidents"], f"{work_dir}/clean_incidents")
    o = write_offense_names(spark, raw["offense_codes"], f"{work_dir}/offense_names")
    return CleanTables(c=c, o=o, d=raw["police_districts"])


def publish_report_checked(
    spark: SparkSession,
    data_dir: str,
    report: str = "incidents_by_year",
    table: str = "year_crime_count",
    sink=None,
) -> DataFrame:
    """Publish one report to ``table`` and return its one-row check; fails on a mismatch."""
    sink = sink or ParquetSink(f"{output_dir(spark)}/single_reports")
    require_non_empty({name: tables.read_table(spark, data_dir, name) for name in INPUTS})
    t = load_clean(spark, data_dir)
    row = publish_checked(spark, reports.build_report(report, t.c, t.o, t.d), table, sink)
    _fail_on([row])
    return _checks_frame(spark, [row])


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    sink=None,
    work_dir: str | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """One full refresh: check, clean once, publish and verify all seventeen reports.

    Returns one check row per published table, in publishing order, and
    raises :class:`PublishCheckError` when any table fails its check. Without
    a sink, the tables become the next release in :func:`published`, so readers
    get all of them at once.
    """
    t = prepare_clean_tables(spark, data_dir, work_dir or output_dir(spark))
    if sink is None:
        return release_reports(spark, t, published(spark), parallelism)
    rows = publish_all(spark, t, sink, parallelism)
    _fail_on(rows)
    return _checks_frame(spark, rows)


def published(spark: SparkSession) -> Releases:
    """The releases of all reports in :func:`blotter.session.output_dir`."""
    return Releases(spark, f"{output_dir(spark)}/published")


def release_reports(spark: SparkSession, t: CleanTables, releases: Releases, parallelism: int = 4) -> DataFrame:
    """Publish all seventeen reports as the next release, which is visible once every table is verified.

    Returns one check row per table.
    """
    rows: list[dict] = []

    def write(sink: ParquetSink) -> None:
        rows.extend(publish_all(spark, t, sink, parallelism))
        _fail_on(rows)

    releases.publish(write)
    return _checks_frame(spark, rows)


def maintain_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by year, month, district and category over the base extract and all received files.

    The summary of the base extract is written first; the received files are
    counted alone and added to it. The ten reports that the counts per place answer
    are then published from the summary.
    """
    releases = Releases(spark, f"{output_dir(spark)}/report_summary")
    d = tables.read_police_districts(spark, data_dir)
    releases.publish(lambda sink: sink.replace(summarize(clean_incidents(tables.read_incidents(spark, data_dir))), "summary"))
    return add_to_summary(spark, releases, clean_incidents(tables.read_incident_updates(spark, data_dir)), d)


def add_to_summary(spark: SparkSession, releases: Releases, rows: DataFrame, d: DataFrame) -> DataFrame:
    """Release the summary with further clean incident rows in it, and the reports that it answers."""

    def write(sink: ParquetSink) -> None:
        sink.replace(add_up(releases.read("summary"), summarize(rows)), "summary")
        summary = sink.read(spark, "summary")
        items = [
            (table, (lambda n=name: reports.build_report(n, None, None, d, summary)))
            for name, table in reports.PUBLISHED_TABLES
            if name in reports.COUNTED_BY_PLACE
        ]
        publish_verified(spark, items, sink)

    releases.publish(write)
    return by_place(releases.read("summary"))


def refresh_from_csv_exports(
    spark: SparkSession, incidents_csv: str, offense_codes_csv: str, districts_csv: str, sink=None
) -> DataFrame:
    """Load the three CSV exports, refresh all reports from them, and return the incidents as loaded.

    The loaded tables replace earlier ones in ``loaded`` under
    :func:`blotter.session.output_dir`. Nothing is written when an export has
    no records.
    """
    loaded = f"{output_dir(spark)}/loaded"
    incidents = ingest_csv_exports(spark, incidents_csv, offense_codes_csv, districts_csv, loaded)["incidents"]
    refresh_all_reports(spark, loaded, sink)
    return incidents


def publish_all(spark: SparkSession, t: CleanTables, sink, parallelism: int = 4) -> list[dict]:
    """Publish and check every report over the clean tables ``t``, most of them from one summary or few rows."""
    summary = summarize(t.c).checkpoint()
    few = reports.few_rows(t.c, t.o).checkpoint()
    return publish_frames(
        spark,
        [
            (table, (lambda n=name: reports.build_report(n, t.c, t.o, t.d, summary, few)))
            for name, table in reports.PUBLISHED_TABLES
        ],
        sink,
        parallelism,
    )


def publish_verified(spark: SparkSession, items, sink, parallelism: int = 4) -> list[dict]:
    """As :func:`publish_frames`, but raises :class:`PublishCheckError` when a table fails its check."""
    rows = publish_frames(spark, items, sink, parallelism)
    _fail_on(rows)
    return rows


def publish_frames(spark: SparkSession, items, sink, parallelism: int = 4) -> list[dict]:
    """Publish and check ``(table, build)`` pairs, several at a time.

    ``build()`` returns the report's DataFrame.  The reports are
    independent small jobs, so they are submitted from a few driver
    threads and share the cluster; the check rows come back in the order
    of ``items``.
    """

    def one(item):
        table, build = item
        return publish_checked(spark, build(), table, sink)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, items))
