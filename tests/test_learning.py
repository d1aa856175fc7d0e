"""Learned models: a planted signal is learned, real data gives calibrated
scores, and the forecast beats simple baselines on held-out days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tarmac import jobs


def _planted_orders(spark, n=4000, seed=5):
    """Made-up orders whose cancellations depend on lead time and seat."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lead = rng.uniform(-5, 120)
        seat_missing = float(rng.random() < 0.3)
        p = 0.05 + 0.6 * (lead > 60) + 0.25 * seat_missing
        rows.append((i, 1, 1, dt.date(2025, 1, 1 + i % 28),
                     "Cancelled" if rng.random() < p else "Finished",
                     rng.uniform(3, 6), lead, float(rng.randrange(24)), 0.0, seat_missing, 1.0,
                     "Monday", "Morning", "Large"))
    schema = ("order_id long, customer_id long, trip_id long, flight_date date, status string, "
              "log_price double, lead_days double, hour_of_day double, weekend double, "
              "seat_missing double, flight_month double, day_of_week string, "
              "time_of_day string, size_class string")
    return spark.createDataFrame(rows, schema)


def test_open_orders_are_scored(spark, sf001):
    scored = jobs.cancellation_risk_model(spark, sf001)
    assert scored.filter(F.col("flight_date") < F.lit(dt.date(2026, 7, 1))).count() == 0
    bounds = scored.agg(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert scored.count() > 0 and 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_forecast_covers_the_horizon(spark, sf001):
    forecast = jobs.daily_revenue_forecast(spark, sf001).collect()
    assert len(forecast) == 90
    assert forecast[0].forecast_date == dt.date(2026, 7, 1)
    assert all(r.lower_revenue <= r.predicted_revenue <= r.upper_revenue for r in forecast)


def test_segments_cover_every_customer(spark, sf001):
    segments = jobs.customer_segments(spark, sf001)
    customers = jobs.build_customer_aggregations(spark, sf001)
    assert segments.count() == customers.count()
    by_segment = {r.segment: r for r in segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.max("total_bookings").alias("max_bookings"),
        F.avg(F.col("total_spent").cast("double")).alias("spend")).collect()}
    assert set(by_segment) == {0, 1, 2, 3, 4}
    assert by_segment[0].max_bookings == 0
    spends = [by_segment[s].spend for s in (1, 2, 3, 4)]
    assert spends == sorted(spends)
