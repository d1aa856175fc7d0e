"""What was known about coming flights at earlier moments.

Orders and trips are delivered again and again, so a past state is an as-of join
of two histories. Each delivery is in force for a span of month starts; joining
an order's spans to its trip's intersects them. Only the starts and ends of the
joined spans are counted, so one pass serves all snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.sources.current import latest_by_key, tie_columns


def month_number(moment: Column) -> Column:
    """Months since January of year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_date(number: Column) -> Column:
    """The first day of a numbered month."""
    return F.add_months(F.lit(dt.date(1970, 1, 1)), number - 1970 * 12)


def monthly_versions(deliveries: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """Each key's deliveries in force at a month start from ``first`` to ``last``.

    ``known`` is the first month (as a number) that starts after the delivery,
    and ``replaced`` the first one that a later delivery rules; a delivery that
    rules no month start is left out. Deliveries are reduced to one per month
    inside each task, so a key with very many of them is no burden.
    """
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    known = F.greatest(month_number(F.col("loaded_at")) + 1, F.lit(start))
    slots = (deliveries.filter(F.col(key).isNotNull()).withColumn("known", known).filter(F.col("known") <= end)
             .withColumn("_slot", F.struct(key, "known")))
    later = F.lead("known", 1, end + 1).over(Window.partitionBy(key).orderBy("known"))
    return (latest_by_key(slots, "_slot", tie_breakers=tie_columns(deliveries, key)).drop("_slot")
            .withColumn("replaced", later))


def forward_order_book(bookings: DataFrame, trips: DataFrame, first: dt.date,
                       last: dt.date) -> DataFrame:
    """Open orders and their revenue per month start and coming flight month.

    A snapshot knows what was delivered before it. An order is open if it holds a
    seat (Booked or Finished) on a trip that starts at or after the snapshot;
    orders without a known trip are left out. Later deliveries never change an
    earlier snapshot.
    """
    orders = (monthly_versions(bookings, "order_id", first, last)
              .filter(F.col("trip_id").isNotNull() & F.col("status").isin(tf.STATUS_BOOKED, tf.STATUS_FINISHED))
              .groupBy("trip_id", "known", "replaced")
              .agg(F.count("*").alias("orders"),
                   F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")))
    flights = monthly_versions(trips, "trip_id", first, last).select(
        "trip_id", month_number(F.col("start_timestamp")).alias("flight"),
        F.col("known").alias("trip_known"), F.col("replaced").alias("trip_replaced"))
    spans = orders.join(flights, "trip_id").select(
        "flight", "orders", "revenue", F.greatest("known", "trip_known").alias("begins"),
        F.least("replaced", "trip_replaced", F.col("flight") + 1).alias("ends")).filter("begins < ends")
    changes = spans.select("flight", F.explode(F.array(
        F.struct(F.col("begins").alias("month"), "orders", "revenue"),
        F.struct(F.col("ends").alias("month"), (-F.col("orders")).alias("orders"),
                 (-F.col("revenue")).alias("revenue")))).alias("change"))
    # One row per flight month and month with a change: a few thousand in all.
    monthly = changes.groupBy("flight", "change.month").agg(
        F.sum("change.orders").alias("orders"), F.sum("change.revenue").alias("revenue"))
    by_month = Window.partitionBy("flight").orderBy("month")
    totals = monthly.select(
        "flight", "month", F.lead("month").over(by_month).alias("next"),
        F.sum("orders").over(by_month).alias("open_orders"),
        F.sum("revenue").over(by_month).cast("decimal(22,2)").alias("open_revenue"))
    return (totals.filter("open_orders > 0")
            .withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
            .select(month_date(F.col("month")).alias("snapshot_date"),
                    month_date(F.col("flight")).alias("flight_month"), "open_orders", "open_revenue"))
