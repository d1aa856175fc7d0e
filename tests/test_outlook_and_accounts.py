"""Order book, demand forecast, revenue reconciliation and persons on hand-worked tables.

The deliveries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac import jobs, schemas
from tarmac.config import RunParams
from tarmac.plans import daily, demand, order_book, persons, reconciliation
from tarmac.plans.models import ModelSet
from tarmac.sources import current_trips
from tests.scenario import AS_OF, START, base_rows, sources_from, ts


def day(month, d, hour=0):
    return dt.datetime(2025, month, d, hour)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.SOURCES[name])


def trip(trip_id, starts, loaded):
    return (trip_id, "A", "B", 1, starts, None, loaded)


def order(order_id, trip_id, price, status, loaded, seat=None):
    return (order_id, 7, trip_id, None if price is None else Decimal(price), seat, status, loaded)


def test_order_book_knows_only_earlier_deliveries(spark):
    trips = frame(spark, "trips", [
        trip(1, day(4, 10), day(1, 5)),
        trip(1, day(5, 10), day(3, 1)),   # moved to May at a month's first instant
        trip(2, day(3, 1), day(1, 5)),    # starts as a snapshot is taken: still open
        trip(3, day(4, 1), day(3, 20))])  # known late
    orders = frame(spark, "bookings", [
        order(1, 1, "10", "Booked", day(1, 10)),
        order(1, 1, "10", "Cancelled", day(3, 15)),
        order(2, 1, "5", "Booked", day(2, 10)), order(2, 1, "5", "Booked", day(2, 10)),
        order(3, 2, None, "Finished", day(1, 31, 23)),
        order(4, 3, "7", "Booked", day(1, 10)),
        order(5, None, "9", "Booked", day(1, 10)), order(6, 1, "9", "booked", day(1, 10))])
    book = order_book.forward_order_book(orders, trips, dt.date(2025, 2, 1), dt.date(2025, 6, 1))
    assert {(r.snapshot_date.month, r.flight_month.month): (r.open_orders, r.open_revenue)
            for r in book.collect()} == {
        (2, 4): (1, 10), (2, 3): (1, 0), (3, 3): (1, 0),
        (3, 4): (2, 15),  # the move of March 1, 00:00 is not before that snapshot
        (4, 5): (1, 5), (4, 4): (1, 7), (5, 5): (1, 5)}


def test_every_delivered_row_has_one_outcome(spark):
    rows = base_rows()
    again = (3, 1, 3, Decimal("200"), "3C", "Finished", ts(4, 1))
    rows["bookings"] += [again, again, again, (6, 1, None, None, None, "Booked", ts(1, 1)),
                         (7, 1, 5, Decimal("3"), None, "Booked", ts(1, 1))]
    rows["trips"] += [(5, "A", "B", 1, dt.datetime(2024, 7, 31, 23), None, ts(1, 1))]
    sources = sources_from(spark, rows)
    report = {r.outcome: (r.n_rows, r.revenue) for r in reconciliation.reconcile_daily_revenue(
        sources.bookings, current_trips(sources.trips), START, AS_OF).collect()}
    assert report == {"superseded": (3, 600), "null_trip": (1, 0), "unknown_trip": (1, 10),
                      "before_calendar": (1, 3), "after_calendar": (1, 80), "in_daily": (3, 350)}
    assert sum(n for n, _ in report.values()) == len(rows["bookings"])
    assert sum(r for _, r in report.values()) == sum(r[3] or 0 for r in rows["bookings"])
    table = ModelSet(sources, RunParams(as_of=AS_OF, spine_start=START)).daily_aggregations
    assert table.agg(F.sum("total_revenue")).first()[0] == report["in_daily"][1]


def test_tied_deliveries_keep_every_date(spark):
    rows = base_rows()
    # Order 1 has two deliveries of the same moment, for trips on different dates.
    rows["bookings"] += [(1, 9, 3, Decimal("1"), "1A", "Booked", rows["bookings"][0][-1])]
    for _ in range(2):
        rows["bookings"].reverse()
        models = ModelSet(sources_from(spark, rows), RunParams())
        found = {r.aggregation_date.day: (r.total_revenue, r.customers_who_booked)
                 for r in daily.daily_revenue(models.orders_refined).collect()}
        assert found == {2: (50, 1), 3: (201, 2), 10: (80, 1)}


def test_accounts_join_through_chains_of_addresses(spark, scratch):
    def account(customer_id, email, loaded=1):
        return (customer_id, "x", None, email, None, day(1, loaded))

    chain = [account(k, f"link{k}@x") for k in range(100, 140)] + [
        account(k + 1, f" LINK{k}@X ", 2) for k in range(100, 139)]
    shared = [account(k, "desk@x") for k in range(200, 260)]
    alone = [account(1, None), account(2, ""), account(3, " \t"), account(4, None), account(4, None)]
    found = persons.person_of_customer(frame(spark, "customers", chain + shared + alone)).collect()
    assert dict(found) == {k: 100 for k in range(100, 140)} | {k: 200 for k in range(200, 260)} | {
        k: k for k in (1, 2, 3, 4)}
    assert len(found) == 104


def test_forecast_beats_the_seats_sold_so_far(spark, sf001):
    forecast = jobs.trip_demand_forecast(spark, sf001)
    final = (jobs.current_bookings(spark, sf001).filter("status IN ('Booked', 'Finished')")
             .groupBy("trip_id").agg(F.count("*").alias("final")))
    errors = forecast.join(final, "trip_id", "left").fillna(0, ["final"]).agg(
        F.count("*"), F.avg(F.abs(F.col("expected_seats") - F.col("final"))),
        F.avg(F.abs(F.col("seats_sold_so_far") - F.col("final")))).first()
    assert errors[0] >= 400 and errors[1] < 0.7 * errors[2]


def test_forecast_uses_nothing_from_later_and_needs_no_history(spark):
    now = day(6, 1)
    trips = [trip(1, day(6, 20), day(1, 1)), trip(2, day(6, 20), day(6, 2)), trip(3, day(6, 1), day(1, 1))]
    orders = [order(1, 1, "5", "Booked", day(2, 1)), order(2, 1, "5", "Booked", day(2, 1)),
              order(2, 1, "5", "Cancelled", day(3, 1)), order(3, 3, "5", "Booked", day(2, 1)),
              order(3, 1, "5", "Booked", day(3, 1)), order(4, 1, "5", "Booked", day(6, 1))]
    rows = demand.trip_demand_forecast(frame(spark, "trips", trips), frame(spark, "bookings", orders), now)
    assert {r.trip_id: (r.seats_sold_so_far, r.expected_seats) for r in rows.collect()} == {
        1: (2, 2.0), 3: (0, 0.0)}
