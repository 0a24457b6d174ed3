"""CSV reading by header and the sink round trips."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.plans import jobs, publish, reports
from blotter.plans.inputs import load_clean
from blotter.plans.quality import EmptyInputError, require_non_empty
from blotter.plans.reports import COUNTED_BY_PLACE, PUBLISHED_TABLES, build_report
from blotter.plans.summary import by_place, summarize
from blotter.sources.csv import read_csv_by_header
from blotter.sources.releases import Releases
from blotter.sources.sinks import ParquetSink, encode_arrays


def test_csv_columns_bound_by_name_not_position(spark):
    folder = tempfile.mkdtemp(prefix="blotter-csv-")
    path = os.path.join(folder, "codes.csv")
    # Made-up lookup rows, with the columns in another order than the schema.
    with open(path, "w") as f:
        f.write("SEQ,NAME,CODE\r\n1,VANDALISM,00619\r\n2,GRAFFITI,x\r\n")
    df = read_csv_by_header(spark, path, schemas.OFFENSE_CODES)
    assert df.columns == ["CODE", "NAME", "SEQ"]
    assert [tuple(r) for r in df.orderBy("SEQ").collect()] == [(619, "VANDALISM", 1), (None, "GRAFFITI", 2)]


def test_csv_keeps_single_space_text(spark):
    folder = tempfile.mkdtemp(prefix="blotter-csv-")
    path = os.path.join(folder, "inc.csv")
    with open(path, "w") as f:
        f.write("INCIDENT_NUMBER,REPORTING_AREA,OCCURRED_ON_DATE\nI1, ,2017-01-01 21:30:00\nI2,,2017-01-01 21:30:01\n")
    df = read_csv_by_header(spark, path, schemas.INCIDENTS).orderBy("INCIDENT_NUMBER")
    got = [(r["REPORTING_AREA"], r["OCCURRED_ON_DATE"].second) for r in df.collect()]
    assert got[1] == (None, 1)


def test_parquet_sink_round_trip_and_rerun(spark, odd):
    sink = ParquetSink(tempfile.mkdtemp(prefix="blotter-sink-"))
    work = tempfile.mkdtemp(prefix="blotter-work-")
    first = publish.refresh_all_reports(spark, odd, sink=sink, work_dir=work).collect()
    assert len(first) == 17 and all(r["ok"] for r in first)
    snapshot = {t: sorted(map(repr, sink.read(spark, t).collect())) for _, t in reports.PUBLISHED_TABLES}
    second = publish.refresh_all_reports(spark, odd, sink=sink, work_dir=work).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    for _, t in reports.PUBLISHED_TABLES:
        assert sorted(map(repr, sink.read(spark, t).collect())) == snapshot[t]
    assert [r["report_table"] for r in first] == [t for _, t in reports.PUBLISHED_TABLES]


class _DroppingSink(ParquetSink):
    """A sink that loses one row on the way back."""

    def read(self, spark, table):
        df = super().read(spark, table)
        return df.limit(max(df.count() - 1, 0))


class _RetypingSink(ParquetSink):
    """A sink that returns every column as text."""

    def read(self, spark, table):
        df = super().read(spark, table)
        return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


@pytest.mark.parametrize("sink_cls", [_DroppingSink, _RetypingSink])
def test_publish_fails_on_count_or_schema_mismatch(spark, odd, sink_cls):
    sink = sink_cls(tempfile.mkdtemp(prefix="blotter-sink-"))
    with pytest.raises(publish.PublishCheckError):
        publish.publish_report_checked(spark, odd, sink=sink)


def test_publish_replaces_earlier_table_of_other_shape(spark, odd):
    sink = ParquetSink(tempfile.mkdtemp(prefix="blotter-sink-"))
    spark.range(1000).write.parquet(sink.path("year_crime_count"))
    row = publish.publish_report_checked(spark, odd, sink=sink).first()
    assert row["ok"] and row["actual_rows"] == 4


def test_empty_incidents_fail_before_any_write(spark):
    folder = tempfile.mkdtemp(prefix="blotter-empty-")
    spark.createDataFrame([], schemas.INCIDENTS).write.parquet(f"{folder}/incidents.parquet")
    out = f"{folder}/clean"
    with pytest.raises(EmptyInputError):
        publish.load_clean_incidents(spark, folder, out_path=out)
    assert not os.path.exists(out)


def test_check_inputs_reports_empty_table(spark, odd):
    folder = tempfile.mkdtemp(prefix="blotter-empty-")
    for name in ("incidents", "offense_codes"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], schemas.POLICE_DISTRICTS).write.parquet(f"{folder}/police_districts.parquet")
    got = {r["table_name"]: (r["row_count"], r["ok"]) for r in jobs.check_inputs_non_empty(spark, folder).collect()}
    assert got["police_districts"] == (0, False)
    assert got["incidents"][1] is True


def test_arrays_are_encoded_for_databases(spark):
    df = spark.createDataFrame([("a", ["x", "y"])], "k string, v array<string>")
    assert [tuple(r) for r in encode_arrays(df).collect()] == [("a", '["x","y"]')]


def test_csv_exports_become_tables_the_reports_read(spark):
    import datetime as dt

    from blotter.sources.ingest import ingest_csv_exports

    folder = tempfile.mkdtemp(prefix="blotter-ingest-")
    # Made-up exports: columns in their own order, a code listed twice with
    # the first name not the smallest, a padded code and CRLF line ends.
    with open(f"{folder}/crimes.csv", "w") as f:
        f.write(
            "INCIDENT_NUMBER,OFFENSE_CODE,OFFENSE_CODE_GROUP,OFFENSE_DESCRIPTION,DISTRICT,REPORTING_AREA,"
            "SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET,Lat,Long,Location\n"
            "I1,00010,Vandalism,x,A1,5,,2017-01-01 21:30:00,2017,1,Sunday,21,Part Two,ELM ST,42.35,-71.06,\n"
            "I2,20,Robbery,x,A1, ,Y,2017-01-01 21:30:01,2017,1,Sunday,21,Part One,,,,\n"
        )
    with open(f"{folder}/codes.csv", "w") as f:
        f.write("CODE,NAME\r\n10,VANDALISM\r\n10,GRAFFITI\r\n20,MUGGING\r\n40,ARSON")
    with open(f"{folder}/districts.csv", "w") as f:
        f.write("District_Code,District_Name\r\nA1,North\r\nB2,South")
    out = f"{folder}/tables"
    t = ingest_csv_exports(spark, f"{folder}/crimes.csv", f"{folder}/codes.csv", f"{folder}/districts.csv", out)
    assert [tuple(r) for r in t["offense_codes"].orderBy("SEQ").collect()] == [
        (10, "VANDALISM", 1), (10, "GRAFFITI", 2), (20, "MUGGING", 3), (40, "ARSON", 4)
    ]
    assert [tuple(r) for r in jobs.vandalism_dates_2017(spark, out).collect()] == [
        (dt.datetime(2017, 1, 1, 21, 30), "VANDALISM")
    ]
    assert sorted(tuple(r) for r in jobs.unused_offense_codes(spark, out).collect()) == [(40, "ARSON")]
    assert [r["REPORTING_AREA"] for r in t["incidents"].orderBy("INCIDENT_NUMBER").collect()] == ["5", " "]


def test_empty_exports_stop_before_any_write(spark, tmp_path):
    (tmp_path / "incidents.csv").write_text("INCIDENT_NUMBER,STREET\nI1,\"ELM \"\"A\"\"\nST\"\n")
    (tmp_path / "codes.csv").write_text("CODE,NAME\n1,ARSON\n")
    (tmp_path / "districts.csv").write_text("District_Code,District_Name\n")
    exports = [str(tmp_path / f"{name}.csv") for name in ("incidents", "codes", "districts")]
    spark.conf.set("spark.blotter.output.dir", str(tmp_path / "out"))
    try:
        with pytest.raises(EmptyInputError, match="police_districts"):
            publish.refresh_from_csv_exports(spark, *exports)
    finally:
        spark.conf.unset("spark.blotter.output.dir")
    assert not (tmp_path / "out").exists()


def test_lines_of_several_files_are_numbered_in_order(spark, tmp_path):
    from blotter.sources.ingest import number_lines

    for name, lines in (("a", 3), ("b", 0), ("c", 400)):
        (tmp_path / f"{name}.csv").write_text("k\n" + "".join(f"{name}{i}\n" for i in range(lines)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        df = number_lines(spark.read.option("header", True).csv(str(tmp_path)))
        rows = [(r.SEQ, r.k) for r in df.orderBy("SEQ").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == list(enumerate([f"a{i}" for i in range(3)] + [f"c{i}" for i in range(400)], 1))


def test_default_refresh_releases_all_tables_at_once(spark, odd, tmp_path):
    spark.conf.set("spark.blotter.output.dir", str(tmp_path))
    try:
        releases = publish.published(spark)
        assert releases.current == 0
        for number in (1, 2):
            assert publish.refresh_all_reports(spark, odd).where("ok").count() == 17
            assert releases.current == number
        assert all(releases.read(table).columns for _, table in PUBLISHED_TABLES)
    finally:
        spark.conf.unset("spark.blotter.output.dir")
    assert sorted(p.name for p in tmp_path.iterdir()) == ["clean_incidents", "offense_names", "published"]


def test_a_stopped_release_leaves_the_earlier_one(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.read("t")
    assert releases.publish(lambda sink: sink.replace(spark.range(3), "t")) == 1

    def stops(sink):
        sink.replace(spark.range(5), "t")
        raise RuntimeError("stopped for this test")

    with pytest.raises(RuntimeError):
        releases.publish(stops)
    assert (releases.current, releases.read("t").count()) == (1, 3)
    assert releases.publish(lambda sink: sink.replace(spark.range(5), "t")) == 2
    assert releases.read("t").count() == 5


def test_summary_grows_by_new_rows_alone(spark, odd, tmp_path):
    releases = Releases(spark, str(tmp_path))
    t = load_clean(spark, odd)
    parts = [t.c.where(F.pmod(F.xxhash64("INCIDENT_NUMBER", "OFFENSE_CODE"), F.lit(3)) == k) for k in range(3)]
    rest = t.c.where("INCIDENT_NUMBER IS NULL AND OFFENSE_CODE IS NULL").limit(0)
    releases.publish(lambda sink: sink.replace(summarize(rest), "summary"))
    for part in parts:
        found = publish.add_to_summary(spark, releases, part, t.d)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, by_place(summarize(t.c)).collect()))
    for name, table in PUBLISHED_TABLES:
        if name in COUNTED_BY_PLACE:
            wanted = build_report(name, t.c, t.o, t.d)
            assert sorted(map(repr, releases.read(table).collect())) == sorted(map(repr, wanted.collect()))


@pytest.mark.parametrize("split_bytes", ["64", "1000", "1m"])
@pytest.mark.parametrize("encoding, end", [("UTF-8", "\n"), ("iso-8859-1", "\r\n")])
def test_split_files_give_the_same_records(spark, tmp_path, split_bytes, encoding, end):
    rng = random.Random(8)
    # Made-up fields full of quotes, commas and line breaks.
    fields = ["", '""', "a", '"x, y"', '"one\ntwo"', '"""q""\r\n\n"", é"', '"' + "long\n" * 60 + '"', " ", "é"]
    for name in ("a", "b"):
        lines = ["K,NAME,TEXT"] + [f"{name}{k},{rng.choice(fields)},{rng.choice(fields)}" for k in range(120)]
        (tmp_path / f"{name}.csv").write_bytes(end.join(lines).encode(encoding) + end.encode() * (name == "a"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("TEXT", "K", "NAME")])
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    whole = read_csv_by_header(spark, str(tmp_path), schema, encoding=encoding).collect()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        split = read_csv_by_header(spark, str(tmp_path), schema, encoding=encoding, split_files=True).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # Where lines end in \r\n, reading whole files shortens such breaks inside fields too; splitting keeps them.
    plain = lambda rows: sorted(repr(r).replace("\\r\\n", "\\n") for r in rows)
    assert len(whole) == 240 and plain(split) == plain(whole)
    assert sum("\\r\\n" in repr(r) for r in split) > 10


def test_irregular_records_are_read_alike_from_split_files(spark, tmp_path):
    # Made-up records with missing and surplus fields, quotes inside plain text and a lone \r.
    short = ["k1", 'k2,"x, ""y"""', "k3,b,c,d", ',"",', "k4, pad ,z"]
    quoted = ["k1", 'k5,a "b" c,""', "k6,,z"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("K", "A", "B")])
    for name, lines in (("short", short), ("quoted", quoted)):
        path = str(tmp_path / f"{name}.csv")
        with open(path, "w") as f:
            f.write("\n".join(["K,A,B", *lines]) + "\n\n")
        whole = read_csv_by_header(spark, path, schema).collect()
        split = read_csv_by_header(spark, path, schema, split_files=True).collect()
        assert len(whole) == len(lines) and sorted(map(repr, split)) == sorted(map(repr, whole))
    with open(tmp_path / "cr.csv", "w", newline="") as f:
        f.write('K,A,B\nk1,"one\rtwo",x\nk2,,""\n')
    split = read_csv_by_header(spark, str(tmp_path / "cr.csv"), schema, split_files=True).collect()
    assert sorted(map(tuple, split)) == [("k1", "one\rtwo", "x"), ("k2", None, "")]


def test_split_files_are_parsed_without_storing_their_records(spark, tmp_path):
    # Small enough for one split, so no record is cut.
    (tmp_path / "a.csv").write_text("K,TEXT\n" + "".join(f'{k},"one\ntwo"\n' for k in range(500)))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("K", "TEXT")])
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = sorted(os.listdir(folder))
    rows = read_csv_by_header(spark, str(tmp_path / "a.csv"), schema, split_files=True)
    assert rows.where("TEXT = 'one\\ntwo'").count() == 500
    assert sorted(os.listdir(folder)) == before


def test_a_table_is_checked_for_rows_without_reading_all_of_it(spark, tmp_path):
    def started(batches):
        tempfile.mkstemp(dir=tmp_path)
        yield from batches

    rows = spark.range(0, 800, numPartitions=8).mapInArrow(started, "id long")
    require_non_empty({"rows": rows})
    assert len(list(tmp_path.iterdir())) == 1
    require_non_empty({"rows": rows.where("id = 799")})
    with pytest.raises(EmptyInputError, match="none"):
        require_non_empty({"none": rows.where("id < 0")})
