"""Reports over orders and trips on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tarmac import jobs
from tarmac.plans import reports

JULY, AUGUST = dt.date(2024, 7, 1), dt.date(2024, 8, 1)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 7, 1, "10.00", "Booked"), (2, 7, 1, "5.00", "Cancelled"), (3, 8, 2, "7.00", None),
            (4, 8, 3, "100.00", "Booked"), (5, 8, None, "100.00", "Booked"), (6, 8, 404, "100.00", "Booked")]
    return spark.createDataFrame([(o, c, t, Decimal(p), s) for o, c, t, p, s in rows],
                                 "order_id long, customer_id long, trip_id long, price decimal(12,2), status string")


def test_revenue_rollup_takes_the_largest_specification(spark, orders):
    trips = spark.createDataFrame(
        [(1, 10, dt.datetime(2024, 7, 31, 23)), (2, 99, dt.datetime(2024, 8, 1)), (3, 10, None)],
        "trip_id long, airplane_id long, start_timestamp timestamp")
    details = spark.createDataFrame(
        [(10, "Maker", "M1", 50, 900, 3000, "Small"), (10, "Maker", "M1", 120, 900, 3000, "Medium")],
        "airplane_id long, manufacturer string, airplane_model string, max_seats int, max_weight int, "
        "max_distance int, airplane_size_category string")
    found = sorted((tuple(r) for r in reports.manufacturer_revenue_rollup(trips, orders, details).collect()),
                   key=str)
    known, other = (2, Decimal("15.00")), (1, Decimal("7.00"))
    assert found == sorted([
        (3, "Maker", "Medium", JULY, *known), (3, None, None, AUGUST, *other),
        (2, "Maker", "Medium", None, *known), (2, None, None, None, *other),
        (1, "Maker", None, None, *known), (1, None, None, None, *other),
        (0, None, None, None, 3, Decimal("22.00"))], key=str)


def test_daily_revenue_of_a_route(spark, orders):
    trips = spark.createDataFrame([(1, "A-B", JULY), (2, None, JULY), (3, "A-B", None)],
                                  "trip_id long, route string, flight_date date")
    found = {tuple(r) for r in reports.route_daily_revenue(trips, orders).collect()}
    assert found == {("A-B", JULY, 2, Decimal("15.00"), Decimal("5.00"), 1),
                     ("A-B", None, 1, Decimal("100.00"), Decimal("0.00"), 1)}


@pytest.mark.parametrize("name", [
    "route_performance", "route_daily_revenue", "time_of_day_revenue", "airplane_utilization",
    "manufacturer_revenue_rollup", "approx_route_price_quantiles", "approx_top_routes"])
def test_trips_are_scanned_once(spark, sf0001, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("/trips.parquet") == 1
