"""The daily and customer tables of the hand-built world equal the values
worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tarmac.config import RunParams
from tarmac.plans.models import ModelSet
from tests.scenario import AS_OF, START, base_rows, sources_from

RUN = RunParams(as_of=AS_OF, run_ts=dt.datetime(2024, 8, 10, 6, 0), spine_start=START)


def d(day):
    return dt.date(2024, 8, day)


def test_daily_metrics(spark):
    daily = ModelSet(sources_from(spark, base_rows()), RUN).daily_aggregations
    rows = {r.aggregation_date: r for r in daily.collect()}
    assert sorted(rows) == [d(i) for i in range(1, 10)]
    expected = {
        1: (0, 0, None, None, 0.0, None), 2: (1, 150, 150.0, 150, 0.5, 2.0),
        3: (2, 200, 200.0, 350, 0.0, 0.5), 4: (0, 0, None, 350, 0.0, None),
        5: (0, 0, None, 350, 0.0, None), 6: (0, 0, None, 350, 0.0, None),
        7: (0, 0, None, 200, 0.0, None), 8: (0, 0, None, None, 0.0, None),
        9: (0, 0, None, None, 0.0, None)}
    for day, (flights, revenue, per_trip, last5, completion, per_flight) in expected.items():
        r = rows[d(day)]
        assert r.total_flights == flights
        assert r.total_revenue == Decimal(revenue)
        assert r.avg_revenue_per_trip == per_trip
        assert r.last_5days_revenue == (None if last5 is None else Decimal(last5))
        assert r.completion_rate == completion
        assert r.avg_customers_per_flight == per_flight
    r = rows[d(3)]
    assert (r.weekend_flights, r.night_flights, r.dawn_flights) == (2, 1, 0)
    assert (r.large_airplane_flights, r.very_large_airplane_flights) == (1, 0)
    assert (r.avg_flight_duration_hours, r.avg_airplane_capacity_used) == (2.0, 350.0)
    assert (r.boeing_airplane_count, r.airbus_airplane_count) == (1, 1)


def test_customer_metrics(spark):
    customers = ModelSet(sources_from(spark, base_rows()), RUN).customer_aggregations
    rows = {r.customer_id: r for r in customers.collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one.total_bookings, one.total_spent, one.first_flight_date, one.last_flight_date,
            one.days_since_last_booking, one.cancellation_rate, one.customer_tier) == \
        (3, Decimal("380.00"), d(2), d(10), 0, 0.0, None)
    assert (two.total_bookings, two.total_spent, two.first_flight_date, two.last_flight_date,
            two.days_since_last_booking, two.cancellation_rate, two.customer_tier) == \
        (2, Decimal("60.00"), d(2), d(2), 8, 0.5, None)
    assert (three.total_bookings, three.total_spent, three.avg_booking_value,
            three.first_flight_date, three.days_since_last_booking, three.cancellation_rate,
            three.customer_tier, three.is_frequent_flyer) == \
        (0, Decimal("0.00"), Decimal("0E-6"), None, None, 0.0, None, False)


def test_tiers_a_year_later(spark):
    later = RunParams(as_of=dt.date(2025, 6, 2), run_ts=dt.datetime(2025, 6, 2),
                      spine_start=START)
    customers = ModelSet(sources_from(spark, base_rows()), later).customer_aggregations
    tiers = {r.customer_id: (r.customer_tier, r.is_frequent_flyer) for r in customers.collect()}
    assert tiers == {1: ("Frequent", True), 2: ("Regular", False), 3: (None, False)}


def test_airplane_details_join_on_both_keys(spark):
    details = ModelSet(sources_from(spark, base_rows()), RUN).airplane_details
    seats = {r.airplane_id: (r.max_seats, r.airplane_size_category) for r in details.collect()}
    assert seats == {1: (200, "Large"), 2: (500, None), 3: (None, None)}


def test_orders_on_unknown_trips_have_no_date(spark):
    refined = ModelSet(sources_from(spark, base_rows()), RUN).orders_refined
    dates = {r.order_id: r.flight_date for r in refined.collect()}
    assert dates == {1: d(2), 2: d(2), 3: d(3), 4: d(10), 5: None}
