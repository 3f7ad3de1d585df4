"""Declared schemas of the trip table, the trip event and the message topic."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 columns of a trip record, in table order.
TRIP_COLUMNS = [
    "trip_id", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
    "total_amount", "payment_type",
]

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), True),
    T.StructField("pickup_datetime", T.TimestampType(), True),
    T.StructField("dropoff_datetime", T.TimestampType(), True),
    T.StructField("pickup_zone", T.StringType(), True),
    T.StructField("dropoff_zone", T.StringType(), True),
    T.StructField("passenger_count", T.IntegerType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
    T.StructField("tolls_amount", T.DoubleType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("payment_type", T.StringType(), True),
])

DOUBLE_TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# Columns the cleaning step adds to a trip record.
DERIVED_COLUMNS = ["trip_duration_minutes", "fare_per_mile", "tip_percentage"]
CLEAN_COLUMNS = TRIP_COLUMNS + DERIVED_COLUMNS

# The ten fields of a trip event message, in message order.  Ids and counts are
# widened to 64-bit and money to double: a 32-bit float sums 23.1 as 23.100000381
# and an id past 2^31 would not parse.
EVENT_FIELDS = [
    "trip_id", "pickup_zone", "dropoff_zone", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "total_amount", "payment_type", "timestamp",
]

EVENT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), True),
    T.StructField("pickup_zone", T.StringType(), True),
    T.StructField("dropoff_zone", T.StringType(), True),
    T.StructField("passenger_count", T.IntegerType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

# JSON kind each event field must have: "integer", "number" or "string".
EVENT_FIELD_KINDS = {
    "trip_id": "integer", "pickup_zone": "string", "dropoff_zone": "string",
    "passenger_count": "integer", "trip_distance": "number", "fare_amount": "number",
    "tip_amount": "number", "total_amount": "number", "payment_type": "string",
    "timestamp": "integer",
}

# Columns of a record read from the message topic (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Columns of a text line of an exported CSV file.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

DECODED_COLUMNS = ["partition", "offset"] + EVENT_FIELDS + ["pickup_datetime"]

# Default topic of the trip event stream.
TRIP_TOPIC = "taxi_trips"
