"""Account for every delivered booking, from the raw feed to the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.orders import trip_departure_dates
from tarmac.sources.current import tie_columns

OUTCOMES = ("superseded", "null_trip", "unknown_trip", "before_calendar", "after_calendar", "in_daily")


def reconcile_daily_revenue(bookings: DataFrame, current_trips: DataFrame, spine_start: dt.date,
                            as_of: dt.date) -> DataFrame:
    """Rows and revenue of the booking feed by what became of them.

    Each delivered row has one outcome. It is superseded if it is an older
    delivery of its order or a surplus copy. An order's current row has no trip,
    an unknown one (or one without a start), or a flight before, after or
    within the calendar of the daily table. All outcomes are listed.

    Copies are counted before rows are ranked by order, as the current-row
    reduction ranks them, so a row delivered very often is one row here.
    """
    copies = bookings.groupBy(*bookings.columns).agg(F.count("*").alias("copies"))
    latest = F.row_number().over(Window.partitionBy("order_id").orderBy(
        F.col("loaded_at").desc(), *[F.col(c).desc() for c in tie_columns(bookings, "order_id")])) == 1
    # Rows without an order are never current, and need no ranking.
    ranked = (copies.filter("order_id IS NOT NULL").withColumn("current", latest.cast("int"))
              .unionByName(copies.filter("order_id IS NULL").withColumn("current", F.lit(0))))
    replaced = ranked.select(F.lit("superseded").alias("outcome"), "price",
                             (F.col("copies") - F.col("current")).alias("rows"))
    day = F.col("flight_date")
    current = (ranked.filter("current = 1").select("trip_id", "price")
               .join(trip_departure_dates(current_trips), "trip_id", "left")
               .select(F.when(F.col("trip_id").isNull(), "null_trip").when(day.isNull(), "unknown_trip")
                       .when(day < F.lit(spine_start), "before_calendar")
                       .when(day >= F.lit(as_of), "after_calendar").otherwise("in_daily").alias("outcome"),
                       "price", F.lit(1).cast("long").alias("rows")))
    listed = bookings.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"),
        F.lit(None).cast("decimal(12,2)").alias("price"), F.lit(0).cast("long").alias("rows"))
    return replaced.unionByName(current).unionByName(listed).groupBy("outcome").agg(
        F.sum("rows").alias("n_rows"),
        F.coalesce(F.sum(F.col("price") * F.col("rows").cast("decimal(19,0)")), F.lit(0))
        .cast("decimal(22,2)").alias("revenue"))
