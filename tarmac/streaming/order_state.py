"""What a micro-batch of booking deliveries changes in the orders applied so far.

Deliveries arrive late, repeated and in any order. Each order's applied deliveries
are logged in the table store, in the few columns that totals need. A batch is
compared with that log in one join on the order, by Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.orders import orders_with_flight_date
from tarmac.sinks.table_store import TableStore
from tarmac.sources.current import BOOKING_TIES, latest_by_key, tie_columns

APPLIED_LOG = "applied_orders_log"

# What totals need of an applied delivery.
_COUNTED = ("flight_date", "price", "status")
_REPLACED = "struct<flight_date: date, price: decimal(12,2), status: string>"


def newest_deliveries(batch: DataFrame, current_trips: DataFrame) -> DataFrame:
    """The newest delivery of every order in a micro-batch, with its flight date."""
    newest = latest_by_key(batch, "order_id", tie_breakers=tie_columns(batch, "order_id"))
    return orders_with_flight_date(newest, current_trips)


def order_changes(batch: DataFrame, current_trips: DataFrame, store: TableStore,
                  run_id: str) -> DataFrame:
    """Deliveries that replace their order's applied one, each with the one it replaces.

    The columns are ``order_id``, ``flight_date`` (of the order's trip when it was
    applied), ``price``, ``status`` and ``sign``: 1 for the new delivery, -1 for the
    replaced one. The latest ``loaded_at`` wins; an equal or older one changes nothing.
    The changes are logged under ``run_id``, so a repeated batch gives the same again.
    """
    if not store.committed_in(APPLIED_LOG, run_id):
        narrow = batch.filter("loaded_at IS NOT NULL").select(
            "order_id", "trip_id", "price", "status", "loaded_at")
        newest = latest_by_key(narrow, "order_id", tie_breakers=BOOKING_TIES)
        if store.exists(APPLIED_LOG):
            applied = latest_by_key(store.read(APPLIED_LOG).select("order_id", "loaded_at", *_COUNTED),
                                    "order_id")
            newest = newest.join(
                applied.select("order_id", F.col("loaded_at").alias("applied_at"),
                               F.struct(*_COUNTED).alias("replaced")), "order_id", "left") \
                .filter("applied_at IS NULL OR loaded_at > applied_at")
        else:
            newest = newest.withColumn("replaced", F.lit(None).cast(_REPLACED))
        store.append(APPLIED_LOG, orders_with_flight_date(newest, current_trips).select(
            "order_id", "loaded_at", *_COUNTED, "replaced", F.lit(run_id).alias("batch")), run_id)
    logged = store.read(APPLIED_LOG).filter(F.col("batch") == run_id)
    return logged.select("order_id", *_COUNTED, F.lit(1).alias("sign")).unionByName(
        logged.filter("replaced IS NOT NULL").select("order_id", "replaced.*", F.lit(-1).alias("sign")))

