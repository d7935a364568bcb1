"""Record shapes of the fleet-position data and the constants the speed job depends on.

Column order follows the feed: ``Lon`` comes before ``Lat``. Every table is read with an
explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle kinds of the feed: the request parameter that selects buses or trams.
BUS = 1
TRAM = 2
VEHICLE_TYPES = (BUS, TRAM)

# Speed given to the first ping of a series, which has no predecessor to measure from.
FIRST_PING_SPEED = 1.234
# Speed a message binds to when it carries no numeric Speed field of its own.
DEFAULT_MESSAGE_SPEED = 1.11
# Mean earth radius in metres used by the great-circle distance.
EARTH_RADIUS_M = 6371000.0

# The six fields of one ping, in the order the feed and the messages use.
PING_FIELDS = ("Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade")

PING = T.StructType([
    T.StructField("Lines", T.StringType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("VehicleNumber", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Brigade", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("Lines", T.StringType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("VehicleNumber", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Brigade", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

VEHICLE_STATE = T.StructType([
    T.StructField("VehicleNumber", T.StringType()),
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("Lines", T.StringType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Brigade", T.StringType()),
    T.StructField("Speed", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

VEHICLE_KINDS = T.StructType([
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("topic", T.StringType()),
])

TABLES = {
    "messages": MESSAGES,
    "snapshots": SNAPSHOTS,
    "pings": PINGS,
    "vehicle_state": VEHICLE_STATE,
    "vehicle_kinds": VEHICLE_KINDS,
}

# Column order of a stored ping with its speed (a "ride").
RIDE_COLUMNS = ("seq", "vehicle_type", "Lines", "Lon", "VehicleNumber", "Time", "Lat",
                "Brigade", "arrival_ts", "Speed")

# The speed table's eight columns, as its insert statement names them.
SPEED_TABLE_COLUMNS = ("Uuid", "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade", "Speed")

# The raw position archive's seven columns.
POSITION_TABLE_COLUMNS = ("Uuid", "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade")
