"""Enriched trips and the trip mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

TRIPS_ENRICHED_COLUMNS = [
    "trip_id", "origin_city", "destination_city", "airplane_id",
    "start_timestamp", "end_timestamp", "flight_duration_hours", "flight_date",
    "hour_of_day", "day_of_week", "is_weekend", "time_of_day_category", "route",
    "updated_at",
]

MART_TRIP_RENAMES = {
    "hour_of_day": "flight_hour_of_day",
    "day_of_week": "flight_day_of_week",
    "is_weekend": "is_weekend_flight",
}


def enrich_trips(current_trips: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Duration, calendar attributes, time-of-day bucket and route."""
    start = F.col("start_timestamp")
    return current_trips.select(
        "trip_id", "origin_city", "destination_city", "airplane_id",
        "start_timestamp", "end_timestamp",
        tf.flight_duration_hours(start, "end_timestamp").alias("flight_duration_hours"),
        tf.utc_date(start).alias("flight_date"),
        F.hour(start).alias("hour_of_day"),
        tf.day_name(start).alias("day_of_week"),
        tf.is_weekend(start).alias("is_weekend"),
        tf.time_of_day_category(start).alias("time_of_day_category"),
        tf.route("origin_city", "destination_city").alias("route"),
        tf.instant(run_ts).alias("updated_at"),
    )


def mart_trips(enriched: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Trip mart: three reporting renames and a fresh stamp."""
    return (enriched.withColumnsRenamed(MART_TRIP_RENAMES)
            .withColumn("updated_at", tf.instant(run_ts)))


def is_open(as_of: dt.date) -> Column:
    """Whether a trip's end date (a missing end counting as far future) is on or
    after ``as_of``."""
    return tf.end_date_or_open("end_timestamp") >= F.lit(as_of)


def open_trips(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Trips that are open at ``as_of``."""
    return enriched.filter(is_open(as_of))
