"""Streaming batch functions applied to made-up micro-batches: late and
repeated deliveries never replace newer ones, replays change nothing, and
compaction keeps the current rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.sinks.table_store import TableStore
from tarmac.streaming import bookings as sb
from tarmac.streaming import feeds
from tarmac.streaming.sheets import SHEET_TABLE, SheetBatchIngest

T1, T2, T3 = (dt.datetime(2024, 8, d) for d in (1, 2, 3))


def _batch(spark, rows):
    return spark.createDataFrame(rows, schemas.BOOKINGS)


def _trips(spark):
    return spark.createDataFrame(
        [(10, "A", "B", 1, dt.datetime(2024, 9, 1, 8), dt.datetime(2024, 9, 1, 9), T1)],
        schemas.TRIPS)


class Landing:
    """A folder of deliveries; every ``deliver`` restarts the stream over it."""

    def __init__(self, spark, root, run, name="feed"):
        self.spark, self.run, self.folder = spark, run, f"{root}/{name}"
        self.store = TableStore(spark, f"{root}/tables")
        self.files = 0

    def deliver(self, *rows):
        _batch(self.spark, rows).coalesce(1).write.parquet(f"{self.folder}/landing/{self.files}")
        self.files += 1
        self.run(self.spark, feeds.booking_feed(self.spark, f"{self.folder}/landing"), self.store,
                 _trips(self.spark), f"{self.folder}/checkpoint")
        self.store.refresh()


def test_upsert_keeps_the_latest_delivery(spark, scratch):
    feed = Landing(spark, scratch, sb.run_refined_orders_upsert)
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Booked", T2))
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Cancelled", T1),
                 (2, None, 10, Decimal("20"), None, "Booked", T1), (2, None, 10, Decimal("20"), None, "Booked", T1))
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Cancelled", T1))
    store = feed.store
    current = {r.order_id: (r.customer_id, r.status, r.price, r.seat_row, r.flight_date)
               for r in sb.current_refined_orders(store).collect()}
    flight = dt.date(2024, 9, 1)
    assert current == {1: (5, "Booked", Decimal("10.00"), "1", flight),
                       2: (None, "Booked", Decimal("20.00"), None, flight)}
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Finished", T3))
    sb.compact_refined_orders(store, "compact-1")
    assert store.row_count(sb.REFINED_LOG) == 2
    assert {r.order_id: r.status for r in sb.current_refined_orders(store).collect()} == {
        1: "Finished", 2: "Booked"}


def test_a_repeated_delivery_leaves_its_order_as_it_was_written(spark, scratch):
    feed = Landing(spark, scratch, sb.run_refined_orders_upsert)
    delivery = (1, 5, 10, Decimal("10"), "1A", "Booked", T1)
    feed.deliver(delivery)
    written = sb.current_refined_orders(feed.store).collect()
    feed.deliver(delivery)
    assert sb.current_refined_orders(feed.store).collect() == written


def test_daily_revenue_keeps_no_keyed_state(spark, scratch):
    feed = Landing(spark, scratch, sb.run_daily_revenue)
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Booked", T1))
    assert not os.path.exists(f"{feed.folder}/checkpoint/state")


def test_daily_revenue_corrects_in_place(spark, scratch):
    feed = Landing(spark, scratch, sb.run_daily_revenue)
    feed.deliver((1, 5, 10, Decimal("10"), "1A", "Booked", T1), (2, 5, 10, Decimal("20"), "2A", "Booked", T1))
    feed.deliver((1, 5, 10, Decimal("15"), "1A", "Cancelled", T2),
                 (2, 5, 10, Decimal("99"), "2A", "Finished", T1))
    feed.deliver((1, 5, 10, Decimal("15"), "1A", "Cancelled", T2))
    row = feed.store.read(sb.DAILY_REVENUE).filter(F.col("flight_date") == dt.date(2024, 9, 1)).first()
    assert (row.orders, row.revenue, row.cancelled_orders, row.booked_orders) == \
        (2, Decimal("35.00"), 1, 1)


def test_a_batch_stored_before_a_crash_is_not_applied_twice(spark, scratch):
    store = TableStore(spark, scratch)
    row = (1, 5, 10, Decimal("10"), "1A", "Booked", T1, dt.date(2024, 9, 1), 1)
    changes = spark.createDataFrame([row], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.BOOKINGS) + ", flight_date date, sign int")
    for _ in range(2):
        sb.DailyRevenueCorrection(store)(changes, 0)
        sb.RefinedOrdersUpsert(store)(changes, 0)
    assert store.read(sb.DAILY_REVENUE).first().orders == store.row_count(sb.REFINED_LOG) == 1


def test_two_streams_into_one_store_keep_every_order(spark, scratch):
    for order, name in ((1, "a"), (2, "b")):
        feed = Landing(spark, scratch, sb.run_refined_orders_upsert, name)
        feed.deliver((order, 5, 10, Decimal("10"), "1A", "Booked", T1))
    assert {r.order_id for r in sb.current_refined_orders(feed.store).collect()} == {1, 2}


def test_hourly_counts_take_late_rows_in(spark, scratch):
    store = TableStore(spark, scratch)
    apply = sb.HourlyLoadCounts(store, _trips(spark))
    apply(_batch(spark, [(1, 5, 10, None, "1A", None, T3), (1, 5, 10, None, "1A", "Booked", T3)]), 0)
    apply(_batch(spark, [(2, 5, 10, None, "1A", "Booked", T1), (3, 5, None, None, "1A", "Booked", T3)]), 1)
    apply(_batch(spark, [(3, 5, None, None, "1A", "Booked", T3)]), 1)
    counts = store.read(sb.HOURLY_COUNTS).orderBy("window_start").select(
        "n_rows", "n_orders", "n_status_null", "n_late").collect()
    assert [tuple(r) for r in counts] == [(1, 1, 0, 0), (3, 2, 1, 0)]


def test_an_order_counts_once_an_hour_and_a_batch_logs_only_its_own_rows(spark, scratch):
    store = TableStore(spark, scratch)
    apply = sb.HourlyLoadCounts(store, _trips(spark))
    for batch_id, orders in enumerate(((1, 2), (2, 3), (1, 3, 4))):
        apply(_batch(spark, [(o, 5, 10, None, "1A", "Booked", T3) for o in orders]), batch_id)
    assert tuple(store.read(sb.HOURLY_COUNTS).first())[2:] == (7, 4, 0, 0)
    assert [tuple(r) for r in store.read(sb.HOURLY_LOG).filter("is_new").groupBy("batch").count()
            .orderBy("batch").select("count").collect()] == [(2,), (1,), (1,)]


def test_batches_read_stored_departures_in_few_files(spark, scratch):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        feed = Landing(spark, scratch, sb.run_daily_revenue)
        feed.deliver((1, 5, 10, Decimal("10"), "1A", "Booked", T1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(feed.store.read(sb.DEPARTURES).inputFiles()) <= 2


def test_sheet_rows_are_compared_with_rows_of_their_own_files(spark, scratch):
    store = TableStore(spark, scratch)
    text = "order_id,customer_id,trip_id,price,seat_number_assigned,status\n1,2,3,4.00,1A,Booked\n"
    for batch, path in enumerate(("/day-1/a.csv", "/day-1/b.csv", "/day-2/a.csv")):
        SheetBatchIngest(store)(spark.createDataFrame([(path, text)], "path string, content string"), batch)
    assert [c["row_count"] for c in store.commits(SHEET_TABLE)] == [1, 1, 0]
