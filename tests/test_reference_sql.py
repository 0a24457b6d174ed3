"""Every job with reference SQL returns exactly what the SQL returns (as a multiset)."""

import pytest

from blotter.plans import jobs
from blotter.plans.sql import available, reference_sql
from tests.compare import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, root, folder, name):
    data_dir = f"{root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, data_dir, reference_sql(name))


@pytest.mark.parametrize(
    "name", ["update_batch_summary", "feed_lateness_profile", "daily_incident_counts", "calendar_field_mismatches"]
)
def test_time_handling_ignores_session_time_zone(spark, root, name):
    data_dir = f"{root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
