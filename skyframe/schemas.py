"""Schemas of the aircraft state-vector data model.

A state vector is the 16-field record an aircraft surveillance network emits for one aircraft and one
second. Hourly files carry these fields; tables built from them add ``hour``, the start (epoch seconds) of
the hourly file a row arrived in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 state-vector fields in file order, with their Spark types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("alert", T.BooleanType()),
    ("baroaltitude", T.DoubleType()),
    ("callsign", T.StringType()),
    ("geoaltitude", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("icao24", T.StringType()),
    ("lastcontact", T.DoubleType()),
    ("lastposupdate", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("onground", T.BooleanType()),
    ("spi", T.BooleanType()),
    ("squawk", T.StringType()),
    ("time", T.IntegerType()),
    ("velocity", T.DoubleType()),
    ("vertrate", T.DoubleType()),
]

STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]

# Vector fields plus the arrival hour of the file: the layout of every state-vector table.
TABLE_COLUMNS: list[str] = STATE_COLUMNS + ["hour"]

STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])
TABLE_SCHEMA = T.StructType(list(STATE_SCHEMA.fields) + [T.StructField("hour", T.LongType(), True)])

DOUBLE_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, T.DoubleType)]
BOOLEAN_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, T.BooleanType)]
TEXT_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, T.StringType)]

# Fields a vector must carry to be searchable and usable for flights.
REQUIRED_FIELDS = ["icao24", "lon", "lat", "time", "geoaltitude", "velocity", "callsign"]
# Fields whose not-a-number marker rejects a vector (the required fields without the address).
NAN_CHECKED_FIELDS = ["lon", "lat", "geoaltitude", "velocity", "callsign"]

TRACK_POINT = T.StructType(
    [
        T.StructField("time", T.IntegerType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("altitude", T.DoubleType(), True),
    ]
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType(), True),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("firstseen", T.IntegerType(), True),
        T.StructField("lastseen", T.IntegerType(), True),
        T.StructField("estdepartureairport", T.StringType(), True),
        T.StructField("estarrivalairport", T.StringType(), True),
        T.StructField("day", T.LongType(), True),
        T.StructField("track", T.ArrayType(TRACK_POINT, True), True),
    ]
)

FUND_META = T.StructType(
    [
        T.StructField("fund_house", T.StringType(), True),
        T.StructField("scheme_type", T.StringType(), True),
        T.StructField("scheme_category", T.StringType(), True),
        T.StructField("scheme_code", T.LongType(), True),
        T.StructField("scheme_name", T.StringType(), True),
    ]
)

FUND_ENTRY = T.StructType(
    [T.StructField("date", T.StringType(), True), T.StructField("nav", T.StringType(), True)]
)
