"""Jobs on arriving rows, against answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

from blotter.plans import feed, register, repair, screening
from blotter.schemas import CLEAN_INCIDENT_COLUMNS, INCIDENT_UPDATES, INCIDENTS, OFFENSE_CODES, POLICE_DISTRICTS
from blotter.session import new_work_dir

MONDAY = dt.datetime(2018, 1, 1, 9)
SOUND = {
    "batch_id": 1, "received_at": dt.datetime(2018, 1, 2, tzinfo=dt.timezone.utc), "INCIDENT_NUMBER": "I1",
    "OFFENSE_CODE": 1, "DISTRICT": "A1", "OCCURRED_ON_DATE": MONDAY, "YEAR": 2018, "MONTH": 1,
    "DAY_OF_WEEK": "Monday", "HOUR": 9, "Lat": 42.33, "Long": -71.09,
}


def rows_of(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_each_arriving_row_is_screened_once(spark):
    codes = spark.createDataFrame([(1, "A", 1), (1, "B", 2)], OFFENSE_CODES)
    districts = spark.createDataFrame([("A1", "Downtown")], POLICE_DISTRICTS)
    folder = new_work_dir(spark, "screening")

    def screen(*rows):
        found = screening.screen_rows(spark, rows_of(spark, INCIDENT_UPDATES, *rows), codes, districts, folder)
        return sorted((r.INCIDENT_NUMBER or "", r.reasons) for r in found.collect())

    def held():
        return [spark.read.parquet(f"{folder}/{table}").count() for table in ("accepted", "quarantine")]

    assert screen() == [] and held() == [0, 0]
    unplaced = SOUND | {"OFFENSE_CODE": None, "DISTRICT": None, "Lat": None}
    faulty = SOUND | {"INCIDENT_NUMBER": None, "OFFENSE_CODE": 2, "DISTRICT": "a1", "HOUR": 10, "Lat": -1.0, "Long": -1.0}
    first = [("", ["calendar", "code", "district", "number", "place"])]
    assert screen(SOUND, SOUND, unplaced, faulty) == first and held() == [2, 1]
    assert screen(SOUND, faulty, unplaced, faulty) == first and held() == [2, 1]
    # The same file again with one more row, then another file with rows of the first.
    late = SOUND | {"INCIDENT_NUMBER": "I2", "DISTRICT": "B2"}
    assert screen(SOUND, late) == [("I2", ["district"])] and held() == [2, 2]
    assert screen(SOUND | {"batch_id": 2}) == [] and held() == [3, 2]


def test_register_takes_the_most_serious_row(spark):
    row = lambda **values: SOUND | {"UCR_PART": "Part Two", "OFFENSE_CODE_GROUP": "Fraud"} | values
    base = rows_of(
        spark, INCIDENTS,
        row(), row(),
        row(UCR_PART="Part One", OFFENSE_CODE=9, OFFENSE_CODE_GROUP=None, OCCURRED_ON_DATE=MONDAY + dt.timedelta(1)),
        row(UCR_PART="Part One", OFFENSE_CODE=None, OCCURRED_ON_DATE=MONDAY + dt.timedelta(1), DISTRICT="B2"),
        row(INCIDENT_NUMBER=None), row(INCIDENT_NUMBER="I2", DISTRICT=None, UCR_PART=None, SHOOTING="y"),
    )
    more = rows_of(spark, INCIDENT_UPDATES, row(batch_id=7), row(DISTRICT="B2", SHOOTING="Y"), row(DISTRICT="B2", STREET="X"))
    found = register.incident_register(base, more).orderBy("INCIDENT_NUMBER").collect()
    assert [tuple(r) for r in found] == [
        ("I1", 5, MONDAY, True, "B2", 9, None),
        ("I2", 1, MONDAY, False, None, 1, "Fraud"),
    ]


def test_recent_weeks_are_expected_to_grow_like_earlier_ones(spark):
    def arrivals(week, late, n):
        at = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=week + late)
        event = MONDAY + dt.timedelta(weeks=week)
        return [SOUND | {"INCIDENT_NUMBER": f"{week}-{late}-{k}", "OCCURRED_ON_DATE": event, "received_at": at} for k in range(n)]

    rows = [*arrivals(0, 0, 10), *arrivals(0, 1, 5), *arrivals(0, 2, 3), *arrivals(1, 0, 10), *arrivals(1, 1, 15)]
    rows += [*arrivals(2, 0, 6), *arrivals(-1, 1, 4), rows[0]]
    found = feed.estimate_unreported_rows(rows_of(spark, INCIDENT_UPDATES, *rows)).orderBy("week_start").collect()
    # From the first to the second week, counts doubled (20 to 40); then they grew from 15 to 18.
    assert [(r.week_start.day, r.received_rows, round(r.expected_rows, 9)) for r in found] == [
        (1, 18, 18.0), (8, 25, 30.0), (15, 6, 14.4),
    ]
    assert feed.estimate_unreported_rows(rows_of(spark, INCIDENT_UPDATES)).collect() == []


def test_newer_exports_become_clean_rows(spark):
    known = [("Fraud", "Part Two"), ("Fraud", None), ("Arson", "Part One"), ("Arson", "Part One"), (None, "Part Two")]
    incidents = rows_of(spark, INCIDENTS, *[SOUND | {"OFFENSE_CODE_GROUP": g, "UCR_PART": p} for g, p in known])
    rows = [SOUND | {"SHOOTING": "1"}, SOUND | {"SHOOTING": "0", "OFFENSE_CODE": 5}, SOUND | {"OFFENSE_CODE": None}]
    export = rows_of(spark, INCIDENT_UPDATES, *rows).drop("OFFENSE_CODE_GROUP", "UCR_PART")
    clean = repair.clean_newer_exports(export, incidents)
    assert clean.columns == ["batch_id", *CLEAN_INCIDENT_COLUMNS]
    found = {r.OFFENSE_CODE: (r.SHOOTING, r.OFFENSE_CODE_GROUP, r.UCR_PART) for r in clean.collect()}
    assert found == {1: ("Y", "Arson", "Part One"), 5: ("N", None, None), None: ("N", None, None)}


def test_districts_come_from_the_smallest_cell_with_evidence(spark):
    at = lambda district, lat: SOUND | {"DISTRICT": district, "Lat": lat, "Long": -71.0905}
    rows = [at("A1", 42.3301), at("B2", 42.3341), at("B2", 42.3342), at("C3", 42.3301)]
    asked = [at(None, 42.3302), at("?", 42.3362), at(None, 42.5), at(None, None)]
    districts = spark.createDataFrame([(d, d) for d in ("A1", "B2", "C3")], POLICE_DISTRICTS)
    found = repair.assign_missing_districts(rows_of(spark, INCIDENTS, *rows, *asked), districts).collect()
    assert {r.Lat: (r.DISTRICT, r.proposed, r.evidence_rows, r.share) for r in found} == {
        42.3302: (None, "A1", 2, 0.5), 42.3362: ("?", "B2", 4, 0.5), 42.5: (None, None, 0, None), None: (None, None, 0, None),
    }
