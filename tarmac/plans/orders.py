"""Refined orders and the order mart.

A refined order is the current delivery of an order with the departure date
of its current trip, three status flags and the seat split into row and
position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

ORDERS_REFINED_COLUMNS = [
    "order_id", "customer_id", "trip_id", "flight_date", "price",
    "seat_number_assigned", "status", "is_active", "is_completed",
    "is_cancelled", "seat_row", "seat_position", "updated_at",
]

MART_ORDERS_COLUMNS = [
    "order_id", "customer_id", "trip_id", "flight_date_key", "price",
    "seat_number_assigned", "status", "seat_row", "seat_position",
    "is_completed", "is_cancelled", "updated_at",
]


def trip_departure_dates(current_trips: DataFrame) -> DataFrame:
    """``(trip_id, flight_date)`` of each current trip."""
    return current_trips.select("trip_id", tf.utc_date("start_timestamp").alias("flight_date"))


def orders_with_flight_date(current_orders: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Adds the current trip's departure date; NULL for unknown or NULL trips.

    Left outer equi-join on ``trip_id``: both sides grow with the business,
    so Spark shuffles them on the key (or broadcasts the trip side when its
    measured size is small); adaptive execution splits a skewed key.
    """
    return current_orders.join(trip_departure_dates(current_trips), "trip_id", "left")


def refine_orders(orders_with_dates: DataFrame, run_ts: dt.datetime, *others: Column) -> DataFrame:
    """Status flags, seat split and the processing stamp, then any other columns."""
    return orders_with_dates.select(
        "order_id", "customer_id", "trip_id", "flight_date", "price",
        "seat_number_assigned", "status",
        tf.status_flag("status", tf.STATUS_BOOKED).alias("is_active"),
        tf.status_flag("status", tf.STATUS_FINISHED).alias("is_completed"),
        tf.status_flag("status", tf.STATUS_CANCELLED).alias("is_cancelled"),
        tf.seat_row("seat_number_assigned").alias("seat_row"),
        tf.seat_position("seat_number_assigned").alias("seat_position"),
        tf.instant(run_ts).alias("updated_at"), *others,
    )


def orders_refined(current_orders: DataFrame, current_trips: DataFrame,
                   run_ts: dt.datetime) -> DataFrame:
    """Refined orders from current orders and current trips."""
    return refine_orders(orders_with_flight_date(current_orders, current_trips), run_ts)


def mart_orders(refined: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Order mart: flight date renamed as a key, no active flag."""
    return refined.select(
        "order_id", "customer_id", "trip_id",
        F.col("flight_date").alias("flight_date_key"),
        "price", "seat_number_assigned", "status", "seat_row", "seat_position",
        "is_completed", "is_cancelled",
        tf.instant(run_ts).alias("updated_at"),
    )


def recent_orders(refined: DataFrame, as_of: dt.date, days: int = 2) -> DataFrame:
    """Orders flying on or after ``as_of - days``, future flights included."""
    return refined.filter(F.col("flight_date") >= F.date_sub(F.lit(as_of), days))
