"""Incremental refreshes on the hand-built world: each starts from a full
build at time T and refreshes later on the run date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.config import RunParams
from tarmac.operators.upsert import duplicate_keys, upsert
from tarmac.plans import incremental
from tarmac.plans.models import ModelSet
from tarmac.plans.orders import mart_orders
from tests.scenario import AS_OF, LOADED, START, base_rows, sources_from, ts

T = dt.datetime(2024, 8, 9, 12, 0)
AT_T = RunParams(as_of=dt.date(2024, 8, 9), run_ts=T, spine_start=START)
LATER = dt.datetime(2024, 8, 10, 6, 0)
RUN = RunParams(as_of=AS_OF, run_ts=LATER, spine_start=START)
AFTER_T = dt.datetime(2024, 8, 10, 2, 0)


@pytest.fixture()
def built(spark):
    models = ModelSet(sources_from(spark, base_rows()), AT_T)
    return {name: spark.createDataFrame(models.model(name).collect(), models.model(name).schema)
            for name in ("orders_refined", "trips_enriched", "customer_aggregations",
                         "mart_orders", "mart_trips")}


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def _business(row, drop=("updated_at",)):
    return tuple(v for k, v in row.asDict().items() if k not in drop)


def test_replay_changes_nothing_but_open_trips(spark, built):
    src = sources_from(spark, base_rows())
    orders = incremental.refresh_orders_refined(built["orders_refined"], src, RUN)
    assert {k: _business(v) for k, v in _by_key(orders, "order_id").items()} == \
        {k: _business(v) for k, v in _by_key(built["orders_refined"], "order_id").items()}
    assert all(r.updated_at == T for r in orders.collect())
    trips = _by_key(incremental.refresh_trips_enriched(built["trips_enriched"], src, RUN),
                    "trip_id")
    assert trips[4].updated_at == LATER
    assert {trips[i].updated_at for i in (1, 2, 3)} == {T}


def test_status_change_updates_orders_and_customer(spark, built):
    rows = base_rows()
    rows["bookings"].append((4, 1, 4, Decimal("80"), "4D", "Cancelled", AFTER_T))
    src = sources_from(spark, rows)
    orders = incremental.refresh_orders_refined(built["orders_refined"], src, RUN)
    by_id = _by_key(orders, "order_id")
    assert len(by_id) == 5 and by_id[4].is_cancelled and by_id[4].updated_at == LATER
    mart = _by_key(incremental.refresh_mart_orders(built["mart_orders"], orders, RUN),
                   "order_id")
    assert mart[4].is_cancelled
    customers = _by_key(incremental.refresh_customer_aggregations(
        built["customer_aggregations"], orders, src, RUN), "customer_id")
    assert customers[1].cancellation_rate == pytest.approx(1 / 3)
    assert customers[2].updated_at == T


def test_new_customer_without_orders(spark, built):
    rows = base_rows()
    rows["customers"].append((4, "Di", None, "di@example.com", "555-4", AFTER_T))
    src = sources_from(spark, rows)
    orders = incremental.refresh_orders_refined(built["orders_refined"], src, RUN)
    customers = _by_key(incremental.refresh_customer_aggregations(
        built["customer_aggregations"], orders, src, RUN), "customer_id")
    assert (customers[4].total_bookings, customers[4].total_spent, customers[4].customer_tier) \
        == (0, Decimal("0.00"), None)


def test_row_stamped_at_the_mark_is_not_selected(spark, built):
    rows = base_rows()
    rows["bookings"].append((6, 3, 1, Decimal("20"), "2A", "Booked", T))
    orders = incremental.refresh_orders_refined(built["orders_refined"],
                                                sources_from(spark, rows), RUN)
    assert 6 not in _by_key(orders, "order_id")


def test_empty_target_loads_everything(spark, built):
    empty = built["orders_refined"].limit(0)
    orders = incremental.refresh_orders_refined(empty, sources_from(spark, base_rows()), RUN)
    assert orders.count() == 5


def test_rescheduled_trip_keeps_order_dates(spark, built):
    rows = base_rows()
    rows["trips"].append((1, "A", "B", 1, ts(5, 6), ts(5, 8, 30), AFTER_T))
    src = sources_from(spark, rows)
    trips = _by_key(incremental.refresh_trips_enriched(built["trips_enriched"], src, RUN),
                    "trip_id")
    assert trips[1].flight_date == dt.date(2024, 8, 5)
    orders = _by_key(incremental.refresh_orders_refined(built["orders_refined"], src, RUN),
                     "order_id")
    assert orders[1].flight_date == orders[2].flight_date == dt.date(2024, 8, 2)


def test_reloaded_profile_keeps_totals(spark, built):
    rows = base_rows()
    first = dt.datetime(2024, 8, 9, 18, 0)
    rows["bookings"].append((4, 1, 4, Decimal("80"), "4D", "Cancelled", first))
    src = sources_from(spark, rows)
    mid = RunParams(as_of=AS_OF, run_ts=dt.datetime(2024, 8, 9, 20, 0), spine_start=START)
    orders = incremental.refresh_orders_refined(built["orders_refined"], src, mid)
    customers = incremental.refresh_customer_aggregations(
        built["customer_aggregations"], orders, src, mid)
    rows["customers"].append((2, "Bo", 1, "bo@new.example.com", "555-2",
                              dt.datetime(2024, 8, 9, 22, 0)))
    src = sources_from(spark, rows)
    orders = incremental.refresh_orders_refined(orders, src, RUN)
    again = _by_key(incremental.refresh_customer_aggregations(customers, orders, src, RUN),
                    "customer_id")
    assert again[2].email == "bo@new.example.com"
    assert (again[2].total_bookings, again[2].total_spent) == (2, Decimal("60.00"))


def test_order_mart_lookback(spark, built):
    rows = base_rows()
    rows["bookings"].append((3, 1, 3, Decimal("200"), "3C", "Finished", AFTER_T))
    orders = incremental.refresh_orders_refined(built["orders_refined"],
                                                sources_from(spark, rows), RUN)
    assert _by_key(orders, "order_id")[3].status == "Finished"
    mart = _by_key(incremental.refresh_mart_orders(built["mart_orders"], orders, RUN),
                   "order_id")
    assert mart[3].status == "Booked"


def test_trip_mart_misses_trips_ended_before_the_run(spark, built):
    rows = base_rows()
    rows["trips"].append((7, "C", "A", 1, ts(5, 6), ts(5, 9), AFTER_T))
    src = sources_from(spark, rows)
    trips = incremental.refresh_trips_enriched(built["trips_enriched"], src, RUN)
    assert 7 in _by_key(trips, "trip_id")
    mart = incremental.refresh_mart_trips(built["mart_trips"], trips, RUN)
    assert 7 not in _by_key(mart, "trip_id")


def test_deleted_source_order_stays(spark, built):
    rows = base_rows()
    rows["bookings"] = [r for r in rows["bookings"] if r[0] != 1]
    orders = incremental.refresh_orders_refined(built["orders_refined"],
                                                sources_from(spark, rows), RUN)
    assert 1 in _by_key(orders, "order_id")


def test_upsert_and_duplicate_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    delta = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    assert sorted(tuple(r) for r in upsert(target, delta, "k").collect()) == \
        [(1, "a"), (2, "B"), (3, "c")]
    assert duplicate_keys(delta.unionByName(delta), "k").count() == 2


def test_two_batches_equal_one_full_build(spark):
    rows = base_rows()
    late = dt.datetime(2024, 8, 9, 18, 0)
    rows["bookings"] = [r[:6] + ((LOADED if r[0] <= 3 else late),) for r in rows["bookings"]]
    full = ModelSet(sources_from(spark, rows), RUN).orders_refined
    first_batch = {**rows, "bookings": [r for r in rows["bookings"] if r[6] <= LOADED]}
    first = ModelSet(sources_from(spark, first_batch),
                     RunParams(as_of=AS_OF, run_ts=LOADED, spine_start=START)).orders_refined
    first = spark.createDataFrame(first.collect(), first.schema)
    second = incremental.refresh_orders_refined(first, sources_from(spark, rows), RUN)
    drop = ("updated_at",)
    assert sorted(_business(r, drop) for r in second.collect()) == \
        sorted(_business(r, drop) for r in full.collect())


def test_untouched_customers_keep_their_recency(spark, built):
    next_day = RunParams(as_of=dt.date(2024, 8, 11), run_ts=dt.datetime(2024, 8, 11, 6, 0),
                         spine_start=START)
    src = sources_from(spark, base_rows())
    orders = incremental.refresh_orders_refined(built["orders_refined"], src, next_day)
    customers = _by_key(incremental.refresh_customer_aggregations(
        built["customer_aggregations"], orders, src, next_day), "customer_id")
    assert customers[2].days_since_last_booking == 7
    assert customers[2].updated_at == T


def test_daily_refresh_fills_days_that_entered_the_calendar(spark):
    src = sources_from(spark, base_rows())
    before = ModelSet(src, AT_T).daily_aggregations
    stored = spark.createDataFrame(before.collect(), before.schema)
    later = RunParams(as_of=dt.date(2024, 9, 9), run_ts=dt.datetime(2024, 9, 9, 6), spine_start=START)
    refreshed = incremental.refresh_daily_aggregations(stored, src, later).drop("updated_at")
    full = ModelSet(src, later).daily_aggregations.drop("updated_at")
    assert [tuple(r) for r in refreshed.collect()] == [tuple(r) for r in full.collect()]


def test_order_refresh_pushes_the_load_filter_to_the_scan(spark, built, sf0001):
    from tarmac.sources import Sources

    refreshed = incremental.refresh_orders_refined(built["orders_refined"], Sources(spark, sf0001), RUN)
    plan = refreshed._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "bookings.parquet" in line]
    assert scans and all("GreaterThan(loaded_at" in line for line in scans)


def test_time_stamps_do_not_depend_on_the_machines_zone(tmp_path):
    import os
    import subprocess
    import sys

    code = """
import datetime as dt
from pyspark.sql import SparkSession, functions as F
from tarmac import functions as tf
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
print(spark.range(1).select(tf.instant(dt.datetime(2026, 7, 1)).cast("string")).first()[0])
"""
    ran = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                         env=os.environ | {"TZ": "America/New_York"}, check=True)
    assert ran.stdout.strip().endswith("2026-07-01 00:00:00")


def test_refresh_shuffles_no_stored_rows_where_few_are_replaced(spark, scratch):
    # Made-up marts of one row per order; ten orders have moved to a coming flight.
    moved = F.col("order_id") % 2000 == 7
    refined = spark.range(20_000).select(
        F.col("id").alias("order_id"), F.xxhash64("id").alias("customer_id"), F.lit(1).alias("trip_id"),
        F.lit(dt.date(2024, 8, 1)).alias("flight_date"), F.lit(Decimal("9.50")).alias("price"),
        F.lit("1A").alias("seat_number_assigned"), F.lit("Booked").alias("status"),
        F.lit(1).alias("seat_row"), F.lit("A").alias("seat_position"),
        F.lit(False).alias("is_completed"), F.lit(False).alias("is_cancelled"))
    mart_orders(refined, T).coalesce(1).write.parquet(f"{scratch}/mart")
    (refined.withColumn("flight_date", F.when(moved, F.lit(AS_OF)).otherwise(F.col("flight_date")))
     .coalesce(1).write.parquet(f"{scratch}/refined"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        mart = incremental.refresh_mart_orders(
            spark.read.parquet(f"{scratch}/mart"), spark.read.parquet(f"{scratch}/refined"), RUN)
        plan = mart._jdf.queryExecution().executedPlan().toString()
        counts = {r[0]: r[1] for r in mart.groupBy("updated_at").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert counts == {T: 19_990, LATER: 10}
    assert mart.select("order_id").distinct().count() == 20_000
