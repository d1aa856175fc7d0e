"""Approximate reports stay within their stated error bounds at sf0.01."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tests.frames import duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


def test_distinct_customers_within_five_percent(spark, sf001, con):
    from tarmac.plans import sql

    got = {r.flight_date: (r.approx_customers, r.n_orders)
           for r in jobs.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = con.sql(
        f"SELECT flight_date, count(DISTINCT customer_id), count(*) FROM "
        f"({sql.statement('build_orders_refined')}) r WHERE flight_date IS NOT NULL "
        f"AND customer_id IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, distinct, n in exact:
        approx, n_orders = got[day]
        assert n_orders == n
        assert abs(approx - distinct) <= 0.05 * distinct


def _rank_ok(values, value, q, n):
    below = sum(1 for v in values if v < value)
    at_or_below = sum(1 for v in values if v <= value)
    target = q * n
    tolerance = max(0.01 * n, 1)
    return below - tolerance <= target <= at_or_below + tolerance


def test_lag_percentiles_within_rank_error(spark, sf001, con):
    lags = {}
    for month, lag in con.sql(
            "WITH t AS (SELECT * FROM trips WHERE trip_id IS NOT NULL QUALIFY row_number() OVER "
            "(PARTITION BY trip_id ORDER BY loaded_at DESC) = 1) "
            "SELECT CAST(date_trunc('month', timezone('UTC', t.start_timestamp)) AS DATE), "
            "(epoch_us(b.loaded_at) - epoch_us(t.start_timestamp)) / 3600000000.0 "
            "FROM bookings b JOIN t ON b.trip_id = t.trip_id").fetchall():
        lags.setdefault(month, []).append(lag)
    got = jobs.load_lag_percentiles(spark, sf001).collect()
    assert len(got) == len(lags)
    for r in got:
        values = lags[r.month_start]
        assert r.n_rows == len(values)
        for q, v in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours), (0.99, r.p99_lag_hours)):
            assert _rank_ok(values, v, q, len(values))


def test_distinct_estimate_on_large_made_up_dates(spark):
    from pyspark.sql import functions as F

    from tarmac.plans.reports import approx_daily_distinct_customers

    # Made-up orders: 20 dates with 20,000 to 400,000 distinct customers.
    orders = spark.range(0, 4_200_000).select(
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 20).cast("int"))
        .alias("flight_date"),
        (F.col("id") % (20 * 20_000) + (F.col("id") % 20) * 7).alias("customer_id"))
    got = approx_daily_distinct_customers(orders).alias("a").join(
        orders.groupBy("flight_date").agg(F.countDistinct("customer_id").alias("exact")),
        "flight_date")
    worst = got.agg(F.max(F.abs(F.col("approx_customers") - F.col("exact"))
                          / F.col("exact"))).first()[0]
    assert worst < 0.05
