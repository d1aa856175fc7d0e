"""Boundary cases of the column builders and generic checks, on rows built
here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.operators import quality as q
from tarmac.plans import calendar, orders, trips
from tarmac.plans.customers import customer_order_metrics


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_status_flags_are_exact_and_never_null(spark):
    rows = [("Booked",), ("Finished",), ("Cancelled",), ("booked",), (None,), (" Finished",)]
    booked = _values(spark, rows, "status string", tf.status_flag("status", "Booked"))
    finished = _values(spark, rows, "status string", tf.status_flag("status", "Finished"))
    assert booked == [True, False, False, False, False, False]
    assert finished == [False, True, False, False, False, False]


def test_seat_split(spark):
    rows = [("12A",), ("A",), ("",), (None,), ("1ő",)]
    got = spark.createDataFrame(rows, "s string").select(
        tf.seat_row("s"), tf.seat_position("s")).collect()
    assert [tuple(r) for r in got] == [("12", "A"), ("", "A"), ("", ""), (None, None),
                                      ("1", "ő")]


def test_duration_calendar_and_buckets(spark):
    ts = dt.datetime
    rows = [(ts(2024, 8, 2, 23, 0), ts(2024, 8, 3, 1, 30)),
            (ts(2024, 8, 3, 0, 30), ts(2024, 8, 2, 23, 30)),
            (ts(2024, 8, 4, 5, 0), None)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp").select(
        tf.flight_duration_hours("s", "e").alias("d"), tf.day_name("s").alias("n"),
        tf.is_weekend("s").alias("w"), tf.time_of_day_category("s").alias("c"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(2.5, "Friday", False, "Night"), (-1.0, "Saturday", True, None),
                   (None, "Sunday", True, "Dawn")]
    assert _values(spark, [(None,)], "s timestamp", tf.is_weekend("s")) == [False]


def test_time_of_day_bounds(spark):
    hours = [0, 1, 5, 6, 11, 12, 18, 19, 23]
    rows = [(dt.datetime(2024, 8, 1, h, 30),) for h in hours]
    got = _values(spark, rows, "s timestamp", tf.time_of_day_category("s"))
    assert got == [None, "Dawn", "Dawn", "Morning", "Morning", "Afternoon", "Afternoon",
                   "Night", "Night"]


def test_route_is_null_with_a_missing_city(spark):
    got = _values(spark, [("A", "B"), ("A", None)], "o string, d string", tf.route("o", "d"))
    assert got == ["A - B", None]


def test_size_and_range_classes(spark):
    seats = [50, 51, 100, 101, 200, 201, 400, 401, None, 0]
    got = _values(spark, [(s,) for s in seats], "s int", tf.airplane_size_category("s"))
    assert got == ["Small", "Medium", "Medium", "Large", "Large", "Very Large", "Very Large",
                   None, None, "Small"]
    km = [2500, 2501, 5000, 5001, 10000, 10001, None]
    got = _values(spark, [(k,) for k in km], "k int", tf.airplane_range_category("k"))
    assert got == ["Short-haul", "Medium-haul", "Medium-haul", "Long-haul", "Long-haul",
                   "Ultra-long-haul", None]


def test_whole_months_and_tiers(spark):
    as_of = dt.date(2025, 2, 28)
    got = _values(spark, [(dt.date(2025, 1, 31),), (dt.date(2025, 1, 30),)], "d date",
                  tf.whole_months_between(F.lit(as_of), F.col("d")))
    assert got == [1, 0]
    rows = [(1, 10), (2, 10), (5, 10), (10, 10), (11, 10), (3, 0), (3, None), (1, -2), (0, 5)]
    got = _values(spark, rows, "n long, m int", tf.customer_tier("n", "m"))
    assert got == ["Ocasional", "Regular", "Frequent", "VIP", "Gold", None, None,
                   "Ocasional", None]
    flags = _values(spark, [("Frequent",), ("VIP",), ("Gold",), ("Regular",), (None,)],
                    "t string", tf.is_frequent_flyer("t"))
    assert flags == [True, True, True, False, False]


def test_average_ignores_null_prices(spark):
    rows = [(1, Decimal("10.00"), dt.date(2024, 8, 1), False, False),
            (1, None, dt.date(2024, 8, 2), False, False)]
    df = spark.createDataFrame(rows, "customer_id long, price decimal(12,2), "
                                     "flight_date date, is_cancelled boolean, "
                                     "is_completed boolean")
    r = customer_order_metrics(df).first()
    assert (r.total_bookings, r.total_spent, r.avg_booking_value) == (2, Decimal("10.00"),
                                                                      Decimal("10.000000"))


def test_date_spine_bounds(spark):
    start = dt.date(2024, 8, 1)
    assert calendar.date_spine(spark, start, start).count() == 0
    assert calendar.date_spine(spark, start, dt.date(2024, 7, 1)).count() == 0
    one = calendar.date_spine(spark, start, dt.date(2024, 8, 2)).collect()
    assert [r.date for r in one] == [start]


def test_date_dimension_attributes(spark):
    row = calendar.date_dimension(spark, dt.date(2024, 12, 30), dt.date(2024, 12, 31)).first()
    assert (row.year, row.quarter, row.month, row.week, row.day, row.day_of_week) == \
        (2024, 4, 12, 1, 30, 2)
    assert (row.month_name, row.day_name, row.is_weekend, row.quarter_name) == \
        ("December", "Monday", False, "Q4")


def test_recent_orders_and_open_trips(spark):
    as_of = dt.date(2024, 8, 10)
    dates = [(dt.date(2024, 8, 8),), (dt.date(2024, 8, 20),), (dt.date(2024, 8, 7),), (None,)]
    kept = orders.recent_orders(spark.createDataFrame(dates, "flight_date date"), as_of, 2)
    assert sorted(r.flight_date for r in kept.collect()) == [dt.date(2024, 8, 8),
                                                             dt.date(2024, 8, 20)]
    ends = [(1, dt.datetime(2024, 8, 10, 0, 0)), (2, None), (3, dt.datetime(2024, 8, 9, 23, 59))]
    kept = trips.open_trips(spark.createDataFrame(ends, "trip_id int, end_timestamp timestamp"),
                            as_of)
    assert sorted(r.trip_id for r in kept.collect()) == [1, 2]


def test_generic_checks(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v long")
    assert [tuple(r) for r in q.check_unique(ids, "v").collect()] == [(1, 2)]
    assert q.check_not_null(spark.createDataFrame([(1,), (None,)], "v long"), "v").count() == 1
    statuses = spark.createDataFrame([("Booked",), ("Pending",), (None,)], "s string")
    assert [tuple(r) for r in q.check_accepted_values(statuses, "s", ["Booked"]).collect()] == \
        [("Pending", 1)]
    seats = spark.createDataFrame([(0,), (1,), (None,)], "v int")
    assert [r.v for r in q.check_accepted_range(seats, "v", 1).collect()] == [0]
    prices = spark.createDataFrame([(-5,), (-5,), (-1,), (0,), (None,)], "v int")
    got = sorted(tuple(r) for r in q.check_no_negative_values(prices, "v").collect())
    assert got == [(-5, 2), (-1, 1)]
