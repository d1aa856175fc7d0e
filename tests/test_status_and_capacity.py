"""Status timeline and weekly capacity on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

from tarmac.operators.history import status_timeline
from tarmac.plans.reports import weekly_route_capacity

NOON = dt.datetime(2024, 8, 1, 12)


def test_time_in_each_status(spark):
    rows = [(1, 0, "Booked"), (1, 0, "Booked"), (1, 60, None), (1, 90, "Booked"), (1, 100, "Finished"),
            (2, 5, "Booked")]
    table = spark.createDataFrame([(o, NOON + dt.timedelta(seconds=s), x) for o, s, x in rows],
                                  "order_id long, loaded_at timestamp, status string")
    found = {(r.order_id, r.status): (r.n_entries, r.seconds_in_status, r.is_current)
             for r in status_timeline(table).collect()}
    assert found == {(1, "Booked"): (2, 70, False), (1, None): (1, 30, False),
                     (1, "Finished"): (1, 0, True), (2, "Booked"): (1, 0, True)}


def test_seats_per_route_and_week(spark):
    trips = spark.createDataFrame(
        [(1, "A-B", dt.date(2024, 8, 5)), (2, "A-B", dt.date(2024, 8, 11)), (3, "A-B", dt.date(2024, 8, 12)),
         (4, None, dt.date(2024, 8, 5))], "trip_id long, route string, flight_date date")
    load = spark.createDataFrame([(1, 100, 50), (2, None, 7), (3, 0, 3), (4, 10, 1)],
                                 "trip_id long, max_seats int, seats_sold long")
    found = {r.week_start: tuple(r)[2:] for r in weekly_route_capacity(trips, load).collect()}
    assert found == {dt.date(2024, 8, 5): (2, 1, 100, 57, 0.5), dt.date(2024, 8, 12): (1, 1, 0, 3, None)}
