"""Streaming jobs: equal to the batch result, across restarts and re-delivered files."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.sources import tables
from blotter.sources.releases import Releases
from blotter.streaming import refresh, service
from tests.compare import normalise, run_duck


def _land(spark, feed, landing, batch_ids, tag=""):
    """Drop one file per batch id into ``landing``, oldest batch first."""
    os.makedirs(landing, exist_ok=True)
    for b in batch_ids:
        out = tempfile.mkdtemp(prefix="blotter-file-")
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(out + "/f")
        part = glob.glob(f"{out}/f/part-*.parquet")[0]
        target = f"{landing}/batch-{b:06d}{tag}.parquet"
        os.replace(part, target)
        stamp = 1_700_000_000 + b + (10_000 if tag else 0)
        os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def feed_setup(spark, odd):
    feed = tables.read_incident_updates(spark, odd)
    ids = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    return feed, ids


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_year_counts_survive_restart(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt, out = f"{work}/landing", f"{work}/ckpt", f"{work}/out"
    base = tables.read_incidents(spark, odd)
    half = len(ids) // 2
    _land(spark, feed, landing, ids[:half])
    refresh.run_to_completion(refresh.year_counts_stream(spark, base, landing, ckpt, out), 600)
    _, partial = run_duck(
        odd,
        f"SELECT YEAR, count(*) FROM (SELECT YEAR FROM incidents UNION ALL "
        f"SELECT YEAR FROM incident_updates WHERE batch_id <= {ids[half - 1]}) GROUP BY 1",
    )
    assert _rows(spark.read.parquet(out).select("YEAR", "count")) == normalise(partial)
    _land(spark, feed, landing, ids[half:])
    refresh.run_to_completion(refresh.year_counts_stream(spark, base, landing, ckpt, out), 600)
    _, full = run_duck(
        odd,
        "SELECT YEAR, count(*) FROM (SELECT YEAR FROM incidents UNION ALL SELECT YEAR FROM incident_updates) GROUP BY 1",
    )
    assert _rows(spark.read.parquet(out).select("YEAR", "count")) == normalise(full)


def test_appends_each_file_once(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt, table = f"{work}/landing", f"{work}/ckpt", f"{work}/clean"
    refresh.seed_clean_table(tables.read_incidents(spark, odd), table)
    _land(spark, feed, landing, ids[:3])
    refresh.run_to_completion(refresh.append_updates_stream(spark, landing, ckpt, table), 600)
    # The second file arrives again, whole, after a restart.
    _land(spark, feed, landing, ids[3:] + [ids[1]], tag="")
    _land(spark, feed, landing, [ids[1]], tag="-again")
    refresh.run_to_completion(refresh.append_updates_stream(spark, landing, ckpt, table), 600)
    got = refresh.read_clean_table(spark, table)
    assert got.columns[0] == "batch_id"
    base_rows = tables.read_incidents(spark, odd).count()
    distinct_feed = feed.distinct().count()
    assert got.count() == base_rows + distinct_feed
    assert got.where("batch_id IS NULL").count() == base_rows


def test_alerts_once_per_incident(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt, alerts = f"{work}/landing", f"{work}/ckpt", f"{work}/alerts"
    _land(spark, feed, landing, ids[:4])
    refresh.run_to_completion(refresh.shooting_alerts_stream(spark, landing, ckpt, alerts, max_files_per_trigger=2), 600)
    _land(spark, feed, landing, ids[4:])
    _land(spark, feed, landing, ids[:2], tag="-again")
    refresh.run_to_completion(refresh.shooting_alerts_stream(spark, landing, ckpt, alerts), 600)
    got = refresh.read_alerts(spark, alerts)
    _, exp = run_duck(
        odd,
        "SELECT INCIDENT_NUMBER, min(batch_id), arg_min(received_at, batch_id) FROM incident_updates "
        "WHERE SHOOTING = 'Y' AND INCIDENT_NUMBER IS NOT NULL GROUP BY 1",
    )
    assert _rows(got) == normalise(exp)


def test_daily_counts_count_each_file_once(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt, out = f"{work}/landing", f"{work}/ckpt", f"{work}/out"
    base = tables.read_incidents(spark, odd)
    _land(spark, feed, landing, ids[:5])
    q = refresh.district_daily_counts_stream(spark, base, landing, ckpt, out, max_files_per_trigger=1)
    refresh.run_to_completion(q, 600)
    _land(spark, feed, landing, ids[5:])
    _land(spark, feed, landing, ids[:1], tag="-again")
    refresh.run_to_completion(refresh.district_daily_counts_stream(spark, base, landing, ckpt, out), 600)
    _, exp = run_duck(
        odd,
        "SELECT DISTRICT, CAST(OCCURRED_ON_DATE AS DATE), count(*) FROM (SELECT DISTRICT, OCCURRED_ON_DATE FROM incidents "
        "UNION ALL SELECT DISTRICT, OCCURRED_ON_DATE FROM (SELECT DISTINCT * FROM incident_updates)) "
        "WHERE DISTRICT IS NOT NULL GROUP BY 1, 2",
    )
    assert _rows(spark.read.parquet(out).select("DISTRICT", "incident_date", "count")) == normalise(exp)


def test_hourly_windows_drop_rows_past_the_watermark(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt, out = f"{work}/landing", f"{work}/ckpt", f"{work}/out"
    _land(spark, feed, landing, ids)
    q = refresh.hourly_counts_stream(spark, landing, ckpt, out, lateness="2 days", max_files_per_trigger=1)
    refresh.run_to_completion(q, 600)
    got = spark.read.parquet(out)
    assert got.columns == ["window_start", "window_end", "DISTRICT", "count"]
    emitted = got.agg(F.sum("count")).first()[0] or 0
    assert 0 < emitted < feed.count()
    # Each (window, district) is written once.
    assert got.groupBy("window_start", "DISTRICT").count().where("count > 1").count() == 0


def test_all_reports_stream_equals_batch_after_restart(spark, odd, feed_setup):
    from blotter.operators.cleaning import clean_incidents, first_listed_names
    from blotter.plans import reports
    from blotter.sources.sinks import ParquetSink
    from blotter.streaming.feed import feed_incident_columns

    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, ckpt = f"{work}/landing", f"{work}/ckpt"
    sink = ParquetSink(f"{work}/published")
    base = tables.read_incidents(spark, odd)
    o = first_listed_names(tables.read_offense_codes(spark, odd))
    d = tables.read_police_districts(spark, odd)

    def run():
        q = refresh.all_reports_stream(spark, base, o, d, landing, ckpt, work, sink=sink, max_files_per_trigger=4)
        refresh.run_to_completion(q, 900)

    _land(spark, feed, landing, ids[:3])
    run()
    _land(spark, feed, landing, ids[3:])
    run()
    everything = clean_incidents(base.unionByName(feed_incident_columns(feed)))
    for name, table in reports.PUBLISHED_TABLES:
        expected = reports.build_report(name, everything, o, d)
        got = sink.read(spark, table)
        assert got.columns == expected.columns, name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), name


def test_service_goes_on_after_a_stop_and_misses_lost_progress(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    landing, destination = f"{work}/landing", f"{work}/service"

    def run():
        refresh.run_to_completion(service.run_refresh_service(spark, odd, landing, destination, None, max_files_per_trigger=3), 900)

    _land(spark, feed, landing, ids[:3])
    run()
    _land(spark, feed, landing, ids[3:])
    run()
    log = service.read_log(spark, destination).orderBy("batch_id").collect()
    assert [r.batch_id for r in log] == sorted(ids)
    assert log[-1].total_rows == tables.read_incidents(spark, odd).count() + feed.count()
    years = Releases(spark, f"{destination}/published").read("year_crime_count")
    assert years.agg(F.sum("count")).first()[0] == log[-1].total_rows
    os.rename(f"{destination}/started", f"{destination}/lost")
    with pytest.raises(service.IncompleteProgressError):
        run()


def test_backlogs_are_listed_in_few_tasks(spark, odd, feed_setup):
    from blotter.streaming.feed import read_feed

    feed, ids = feed_setup
    landing = f"{tempfile.mkdtemp(prefix='blotter-stream-')}/landing"
    _land(spark, feed, landing, ids[:1])
    read_feed(spark, landing)
    tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism


def _rows_read(query):
    refresh.run_to_completion(query, 900)
    return sum(p.numInputRows for p in query.recentProgress)


def test_appending_reads_each_file_once(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    _land(spark, feed, f"{work}/landing", ids)
    query = refresh.append_updates_stream(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/clean")
    assert _rows_read(query) == feed.count()


def test_service_reads_each_file_once(spark, odd, feed_setup):
    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    _land(spark, feed, f"{work}/landing", ids)
    assert _rows_read(service.run_refresh_service(spark, odd, f"{work}/landing", f"{work}/service", None)) == feed.count()


def test_all_reports_read_each_file_once(spark, odd, feed_setup):
    from blotter.operators.cleaning import first_listed_names

    feed, ids = feed_setup
    work = tempfile.mkdtemp(prefix="blotter-stream-")
    _land(spark, feed, f"{work}/landing", ids)
    names = first_listed_names(tables.read_offense_codes(spark, odd))
    districts = tables.read_police_districts(spark, odd)
    base = tables.read_incidents(spark, odd)
    query = refresh.all_reports_stream(spark, base, names, districts, f"{work}/landing", f"{work}/checkpoint", work)
    assert _rows_read(query) == feed.count()
