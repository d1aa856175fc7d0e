"""Explicit schemas of the raw deliveries.

Types are declared rather than inferred so that every load reads the same
columns with the same types. All fields are nullable: the source assertions
are checks run over the data, not guarantees of the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("customer_group_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("loaded_at", _TS),
])

CUSTOMER_GROUPS = T.StructType([
    T.StructField("customer_group_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("registry_number", T.StringType()),
    T.StructField("loaded_at", _TS),
])

AIRPLANES = T.StructType([
    T.StructField("airplane_id", T.LongType()),
    T.StructField("airplane_model", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("loaded_at", _TS),
])

AIRPLANE_MODELS = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("airplane_model", T.StringType()),
    T.StructField("max_seats", T.IntegerType()),
    T.StructField("max_weight", T.IntegerType()),
    T.StructField("max_distance", T.IntegerType()),
    T.StructField("engine_type", T.StringType()),
    T.StructField("loaded_at", _TS),
])

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("airplane_id", T.LongType()),
    T.StructField("start_timestamp", _TS),
    T.StructField("end_timestamp", _TS),
    T.StructField("loaded_at", _TS),
])

BOOKINGS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("seat_number_assigned", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", _TS),
])

# Spreadsheet exports of orders: every field is still text.
BOOKING_SHEET_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("seat_number_assigned", T.StringType()),
    T.StructField("status", T.StringType()),
])

# The columns of one exported spreadsheet file, in file order, all text.
BOOKING_SHEET_CSV = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("seat_number_assigned", T.StringType()),
    T.StructField("status", T.StringType()),
])

# One line of a nested airplane specification file.
AIRPLANE_MODEL_JSON = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("doc", T.StringType()),
    T.StructField("loaded_at", _TS),
])

SOURCES = {
    "customers": CUSTOMERS,
    "customer_groups": CUSTOMER_GROUPS,
    "airplanes": AIRPLANES,
    "airplane_models": AIRPLANE_MODELS,
    "trips": TRIPS,
    "bookings": BOOKINGS,
    "booking_sheet_rows": BOOKING_SHEET_ROWS,
    "airplane_model_json": AIRPLANE_MODEL_JSON,
}

# Business key of each keyed source (its first column).
KEYS = {
    "customers": "customer_id",
    "customer_groups": "customer_group_id",
    "airplanes": "airplane_id",
    "trips": "trip_id",
    "bookings": "order_id",
}
