"""Physical plans: no Python in the data path of the models, no cartesian
products or nested-loop joins, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from tarmac import jobs

MODELS = ["build_orders_refined", "build_trips_enriched", "build_airplane_details",
          "build_customer_aggregations", "build_daily_aggregations", "daily_status_breakdown",
          "weekly_metrics", "route_performance", "connecting_itineraries",
          "airplane_schedule_overlaps", "seat_conflicts", "source_quality_report",
          "referential_integrity_report", "top_customers_per_group"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


def test_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.daily_status_breakdown(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema" in line]
    bookings = [s for s in schemas if "order_id" in s]
    assert bookings and all("seat_number_assigned" not in s and "customer_id" not in s
                            for s in bookings)


def test_load_filter_is_pushed_to_the_scan(spark, sf0001):
    import datetime as dt

    from pyspark.sql import functions as F

    from tarmac.sources import Sources

    df = Sources(spark, sf0001).bookings.filter(F.col("loaded_at") > F.lit(dt.datetime(2026, 3, 1)))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at," in _plan(df)


def test_top_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_customers_per_group(spark, sf0001))
    assert "WindowGroupLimit" in plan
