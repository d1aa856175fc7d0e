"""Streaming jobs over the booking delivery feed.

Micro-batches are applied with ``foreachBatch`` to tables in a
``TableStore``. Every batch commits under an id of its own stream and number; a
batch that is replayed after a failure finds its commit and is skipped, so with
the query checkpoint each delivery is applied exactly once.

Late or repeated deliveries never replace newer ones. Refined orders are settled when
they are read, so their batches read back no earlier orders; daily revenue compares a
batch with the applied orders (``order_state``). The trips do not change while a stream
runs: their departures are stored once, not reduced again in every batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.plans import orders
from tarmac.sinks.table_store import TableStore
from tarmac.sources.current import BOOKING_TIES, latest_by_key
from tarmac.streaming.feeds import batch_run_id
from tarmac.streaming.order_state import newest_deliveries, order_changes

REFINED_LOG = "orders_refined_log"
DAILY_REVENUE = "stream_daily_revenue"
HOURLY_LOG = "hourly_load_log"
HOURLY_COUNTS = "hourly_load_counts"
DEPARTURES = "stream_trip_departures"


class RefinedOrdersUpsert:
    """``foreachBatch`` function adding orders' newest deliveries to the refined
    orders log; nothing is read back."""

    def __init__(self, store: TableStore, checkpoint: str = ""):
        self.store = store
        self.checkpoint = checkpoint

    def __call__(self, newest: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(self.checkpoint, batch_id)
        if self.store.committed_in(REFINED_LOG, run_id):
            return
        written_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.store.append(REFINED_LOG, orders.refine_orders(
            newest, written_at, F.col("loaded_at").alias("source_loaded_at")), run_id)


def _settled_orders(store: TableStore) -> DataFrame:
    """The latest delivery of each order; a copy that came later changes nothing."""
    log = store.read(REFINED_LOG).withColumn("_age", -F.unix_micros("updated_at"))
    return latest_by_key(log, "order_id", "source_loaded_at", (*BOOKING_TIES, "_age")).drop("_age")


def current_refined_orders(store: TableStore) -> DataFrame:
    """The refined orders table: the latest applied delivery of each order."""
    return _settled_orders(store).select(*orders.ORDERS_REFINED_COLUMNS)


def compact_refined_orders(store: TableStore, run_id: str) -> None:
    """Replace the log by its current rows, so that reads stay in proportion to
    the number of orders."""
    store.write(REFINED_LOG, _settled_orders(store), run_id)


def _run(feed: DataFrame, current_trips: DataFrame, store: TableStore, checkpoint: str,
         apply: Callable[[DataFrame, DataFrame, int], None]):
    """Give every batch that has landed to ``apply``, with the departures of the current
    trips; then stop (``availableNow``).

    The departures are stored, not cached: a cached table keeps one partition for each
    shuffle partition, however small, and every batch would start a task for each."""
    store.write(DEPARTURES, current_trips.select("trip_id", "start_timestamp"), uuid.uuid4().hex)
    trips = store.read(DEPARTURES)
    query = (feed.writeStream
             .foreachBatch(lambda batch, batch_id: apply(batch, trips, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_refined_orders_upsert(spark: SparkSession, feed: DataFrame, store: TableStore,
                              current_trips: DataFrame, checkpoint: str):
    """Process everything that has landed, then stop (``availableNow``)."""
    upsert = RefinedOrdersUpsert(store, checkpoint)
    return _run(feed, current_trips, store, checkpoint, lambda batch, trips, batch_id:
                upsert(newest_deliveries(batch, trips), batch_id))


# Daily revenue corrected in place -------------------------------------------------

DAILY_REVENUE_COLUMNS = ["flight_date", "orders", "revenue", "cancelled_orders", "booked_orders"]


def _contributions(changes: DataFrame) -> DataFrame:
    """What each change adds to (or takes from) its flight date's totals."""
    sign = F.col("sign").cast("long")
    return changes.filter(F.col("flight_date").isNotNull()).select(
        "flight_date", sign.alias("orders"),
        (F.coalesce(F.col("price"), F.lit(0)).cast("decimal(22,2)") * F.col("sign"))
        .cast("decimal(22,2)").alias("revenue"),
        F.when(F.col("status") == tf.STATUS_CANCELLED, sign).otherwise(0).alias("cancelled_orders"),
        F.when(F.col("status") == tf.STATUS_BOOKED, sign).otherwise(0).alias("booked_orders"))


class DailyRevenueCorrection:
    """``foreachBatch`` function keeping revenue per flight date over current
    orders: a newer delivery takes back what the replaced one had added. Only
    the totals, one row per date, are read."""

    def __init__(self, store: TableStore, checkpoint: str = ""):
        self.store = store
        self.checkpoint = checkpoint

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(self.checkpoint, batch_id)
        if self.store.committed_in(DAILY_REVENUE, run_id):
            return
        delta = _contributions(changes)
        if self.store.exists(DAILY_REVENUE):
            delta = delta.unionByName(self.store.read(DAILY_REVENUE))
        totals = delta.groupBy("flight_date").agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("cancelled_orders").cast("long").alias("cancelled_orders"),
            F.sum("booked_orders").cast("long").alias("booked_orders")
        ).filter(F.col("orders") > 0).select(*DAILY_REVENUE_COLUMNS)
        self.store.write(DAILY_REVENUE, totals, run_id)


def run_daily_revenue(spark: SparkSession, feed: DataFrame, store: TableStore,
                      current_trips: DataFrame, checkpoint: str):
    """Apply everything that has landed, then stop (``availableNow``)."""
    correct = DailyRevenueCorrection(store, checkpoint)
    return _run(feed, current_trips, store, checkpoint, lambda batch, trips, batch_id:
                correct(order_changes(batch, trips, store, batch_run_id(checkpoint, batch_id)), batch_id))


# Hourly delivery counts ----------------------------------------------------------------

class HourlyLoadCounts:
    """``foreachBatch`` function counting deliveries per hour of load time.

    Each batch logs its counts per hour and order and whether an earlier batch had
    that order in that hour; the published hours grow by these counts. No delivery is
    too late: it corrects its hour.
    """

    def __init__(self, store: TableStore, current_trips: DataFrame, checkpoint: str = ""):
        self.store = store
        self.checkpoint = checkpoint
        self.starts = current_trips.select("trip_id", "start_timestamp")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(self.checkpoint, batch_id)
        if self.store.committed_in(HOURLY_COUNTS, run_id):
            return
        if not self.store.committed_in(HOURLY_LOG, run_id):
            self.store.append(HOURLY_LOG, self._per_order(batch).withColumn("batch", F.lit(run_id)), run_id)
        hours = self.store.read(HOURLY_LOG).filter(F.col("batch") == run_id).select(
            "window_start", F.col("n").alias("n_rows"), F.col("is_new").cast("long").alias("n_orders"),
            F.col("n_null").alias("n_status_null"), "n_late")
        if self.store.exists(HOURLY_COUNTS):
            hours = hours.unionByName(self.store.read(HOURLY_COUNTS).drop("window_end"))
        totals = hours.groupBy("window_start").agg(
            *(F.sum(c).alias(c) for c in ("n_rows", "n_orders", "n_status_null", "n_late")))
        self.store.write(HOURLY_COUNTS, totals.select(
            "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "n_rows", "n_orders", "n_status_null", "n_late"), run_id)

    def _per_order(self, batch: DataFrame) -> DataFrame:
        """The batch's counts per hour and order; ``is_new`` marks orders that no earlier
        batch had in that hour."""
        late = F.coalesce(F.col("loaded_at") > F.col("start_timestamp"), F.lit(False))
        counted = (batch.select("order_id", "trip_id", "status", "loaded_at").join(self.starts, "trip_id", "left")
                   .groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "order_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("status").isNull()).alias("n_null"),
                        F.count_if(late).alias("n_late")))
        is_new = F.col("order_id").isNotNull()
        if self.store.exists(HOURLY_LOG):
            seen = self.store.read(HOURLY_LOG).filter("is_new").select(
                "window_start", "order_id", F.lit(True).alias("seen"))
            # Ids compress so well that a small file can hold millions: too many to broadcast.
            counted = counted.join(seen.hint("merge"), ["window_start", "order_id"], "left")
            is_new = is_new & F.col("seen").isNull()
        return counted.withColumn("is_new", is_new).drop("seen")


def run_hourly_load_counts(spark: SparkSession, feed: DataFrame, store: TableStore,
                           current_trips: DataFrame, checkpoint: str):
    """Count everything that has landed, then stop (``availableNow``)."""
    return _run(feed, current_trips, store, checkpoint, lambda batch, trips, batch_id:
                HourlyLoadCounts(store, trips, checkpoint)(batch, batch_id))
