"""Reports from summaries and other states equal the reports over rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.cleaning import clean_incidents, first_listed_names
from blotter.plans import publish, reports
from blotter.plans.inputs import CleanTables
from blotter.plans.summary import summarize
from blotter.sources import tables
from blotter.sources.sinks import ParquetSink
from blotter.streaming import incremental
from tests.fixture import DISTRICT_ROWS, INCIDENT_ROWS, OFFENSE_CODE_ROWS


@pytest.fixture(scope="module")
def inputs(spark, odd):
    c = clean_incidents(tables.read_incidents(spark, odd)).cache()
    o = first_listed_names(tables.read_offense_codes(spark, odd))
    d = tables.read_police_districts(spark, odd)
    return c, o, d


@pytest.fixture(scope="module")
def states(inputs):
    """States after two deliveries."""
    c, o, d = inputs
    first, second = c.where(F.col("MONTH") <= 6), c.where(F.col("MONTH") > 6)
    counts = {name: incremental.add_counts(name, count(first), count(second)).cache() for name, count in incremental.COUNTS.items()}
    rows = {name: reports.build_report(name, first, o, d).unionByName(reports.build_report(name, second, o, d)) for name in incremental.ROWS}
    return counts | rows


def _same(a, b):
    assert a.columns == b.columns
    assert [f.dataType for f in a.schema] == [f.dataType for f in b.schema]
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.mark.parametrize("name", [n for n, _ in reports.PUBLISHED_TABLES])
def test_states_answer_the_report(inputs, states, name):
    c, o, d = inputs
    _same(incremental.final_report(name, states, o, d), reports.build_report(name, c, o, d))


def test_eleven_reports_need_only_the_summary(inputs):
    c, o, d = inputs
    summary = summarize(c).cache()
    answered = [*reports.COUNTED_BY_PLACE, "peak_hour_by_weekday"]
    assert len(answered) == 11
    for name in answered:
        reports.build_report(name, None, None, d, summary).collect()


@pytest.fixture(scope="module")
def repeated(spark):
    """Clean tables of made-up incidents, with rows that come twice and a row of NULLs."""
    rows = [*INCIDENT_ROWS, *INCIDENT_ROWS, (None,) * len(schemas.INCIDENTS)]
    c = clean_incidents(spark.createDataFrame(rows, schemas.INCIDENTS).coalesce(1))
    o = first_listed_names(spark.createDataFrame(OFFENSE_CODE_ROWS, schemas.OFFENSE_CODES))
    return CleanTables(c=c, o=o, d=spark.createDataFrame(DISTRICT_ROWS, schemas.POLICE_DISTRICTS))


@pytest.mark.parametrize("name", reports.FROM_FEW_ROWS)
def test_few_rows_answer_the_report(inputs, repeated, name):
    for c, o, d in (inputs, (repeated.c, repeated.o, repeated.d)):
        few = reports.few_rows(c, o)
        assert few.count() < c.count()
        _same(reports.build_report(name, None, o, d, few=few), reports.build_report(name, c, o, d))


def _noting_reads(c, folder):
    """The same rows, with a file in the folder for each time that a partition of them is computed."""

    def noted(batches):
        tempfile.mkstemp(dir=folder)
        yield from batches

    return c.mapInArrow(noted, c.schema)


def test_a_refresh_reads_the_incidents_three_times(spark, repeated, tmp_path):
    reads = tmp_path / "reads"
    reads.mkdir()
    t = CleanTables(c=_noting_reads(repeated.c, reads), o=repeated.o, d=repeated.d)
    checks = publish.publish_all(spark, t, ParquetSink(str(tmp_path / "published")))
    assert len(checks) == 17 and all(row["ok"] for row in checks)
    # For the summary, the few rows, and the offense codes in use.
    assert len(list(reads.iterdir())) == 3


def test_states_read_new_rows_three_times(spark, repeated, tmp_path):
    reads = tmp_path / "reads"
    reads.mkdir()
    states = incremental.advance_states(spark, _noting_reads(repeated.c, reads), repeated.o, str(tmp_path / "state"), 0, None)
    assert len(list(reads.iterdir())) == 3
    for name in incremental.ROWS:
        _same(states[name], reports.build_report(name, repeated.c, repeated.o, repeated.d))
