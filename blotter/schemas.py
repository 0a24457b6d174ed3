"""Declared schemas of the inputs.

Inputs are read with these schemas rather than inferred ones: inference
costs an extra pass over the data and can change from run to run.
"""

from pyspark.sql import types as T

# Incident columns in source order, shared by the extract and the feed.
INCIDENT_FIELDS = [
    T.StructField("INCIDENT_NUMBER", T.StringType()),
    T.StructField("OFFENSE_CODE", T.IntegerType()),
    T.StructField("OFFENSE_CODE_GROUP", T.StringType()),
    T.StructField("OFFENSE_DESCRIPTION", T.StringType()),
    T.StructField("DISTRICT", T.StringType()),
    T.StructField("REPORTING_AREA", T.StringType()),
    T.StructField("SHOOTING", T.StringType()),
    T.StructField("OCCURRED_ON_DATE", T.TimestampNTZType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY_OF_WEEK", T.StringType()),
    T.StructField("HOUR", T.IntegerType()),
    T.StructField("UCR_PART", T.StringType()),
    T.StructField("STREET", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Long", T.DoubleType()),
    T.StructField("Location", T.StringType()),
]

INCIDENTS = T.StructType(INCIDENT_FIELDS)

# A delivered incident file: file id and export time, then the incident columns.
INCIDENT_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + INCIDENT_FIELDS
)

OFFENSE_CODES = T.StructType(
    [
        T.StructField("CODE", T.IntegerType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("SEQ", T.LongType()),
    ]
)

POLICE_DISTRICTS = T.StructType(
    [
        T.StructField("District_Code", T.StringType()),
        T.StructField("District_Name", T.StringType()),
    ]
)

DISTRICT_STATIONS = T.StructType(
    [
        T.StructField("District_Code", T.StringType()),
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Long", T.DoubleType()),
    ]
)

# Columns of the clean incident table: the extract minus OFFENSE_DESCRIPTION.
CLEAN_INCIDENT_COLUMNS = [
    f.name for f in INCIDENT_FIELDS if f.name != "OFFENSE_DESCRIPTION"
]

CLEAN_INCIDENTS = T.StructType(
    [f for f in INCIDENT_FIELDS if f.name != "OFFENSE_DESCRIPTION"]
)

TABLE_SCHEMAS = {
    "incidents": INCIDENTS,
    "incident_updates": INCIDENT_UPDATES,
    "offense_codes": OFFENSE_CODES,
    "police_districts": POLICE_DISTRICTS,
    "district_stations": DISTRICT_STATIONS,
}
