"""Forecast of the seats that coming trips will have sold in the end.

Departed trips show how bookings build up: for every week before departure, the
seats sold by then and those sold in the end. A coming trip is compared with
departed ones that had sold about as many seats at the same distance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.sources.current import current_trips, tie_columns

# Weeks before departure that are told apart; earlier ones count as the first.
WEEKS = 26

# Departed trips a comparison needs; with fewer, wider groups are compared.
LEAST_TRIPS = 20


def seat_changes(bookings: DataFrame) -> DataFrame:
    """``trip_id``, ``loaded_at`` and ``seats``: +1 where a delivery takes a seat, -1 where it frees one.

    Summed up to any moment they give each trip's sold seats as known then.
    """
    history = Window.partitionBy("order_id").orderBy("loaded_at", *tie_columns(bookings, "order_id"))
    sold = F.col("status").isin(tf.STATUS_BOOKED, tf.STATUS_FINISHED)
    held = F.when(sold, F.col("trip_id"))
    moves = (bookings.filter("order_id IS NOT NULL").select(
        "loaded_at", held.alias("taken"), F.lag(held).over(history).alias("freed"))
        .filter(tf.null_safe_differs(F.col("taken"), F.col("freed"))))
    return moves.select("loaded_at", F.explode(F.array(
        F.struct(F.col("taken").alias("trip_id"), F.lit(1).alias("seats")),
        F.struct(F.col("freed").alias("trip_id"), F.lit(-1).alias("seats")))).alias("move")).select(
        "move.trip_id", "loaded_at", "move.seats").filter("trip_id IS NOT NULL")


def _level(seats):
    """Seat numbers in steps of about a fifth; small ones are told apart."""
    return F.floor(4 * F.log2(seats + 1.0))


def _with_wider_groups(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.floor(F.col("week") / 4).alias("month"), (F.col("level") > 0).alias("any_sold"))


def booking_curves(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Per trip and week before departure: seats ``sold`` by then and ``final`` seats."""
    week = F.floor((F.unix_micros("start_timestamp") - F.unix_micros("loaded_at")) / (7 * 86_400_000_000))
    weekly = (changes.join(trips, "trip_id")
              .groupBy("trip_id", F.greatest(F.lit(-1), F.least(week, F.lit(WEEKS))).alias("week"))
              .agg(F.sum("seats").alias("seats"))
              .groupBy("trip_id").agg(F.collect_list(F.struct("week", "seats")).alias("weekly")))

    def total(parts):
        return F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n + part["seats"])

    return (trips.join(weekly, "trip_id", "left")
            .withColumn("weekly", F.coalesce("weekly", F.array().cast(weekly.schema["weekly"].dataType)))
            .select("trip_id", "weekly", total(F.col("weekly")).alias("final"),
                    F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("week"))
            .select("trip_id", "week", "final",
                    total(F.filter("weekly", lambda part: part["week"] >= F.col("week"))).alias("sold")))


def trip_demand_forecast(trips: DataFrame, bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every known trip from ``as_of`` on: seats sold so far and expected in the end.

    Only rows delivered before ``as_of`` are used. The forecast adds the median
    of the seats that departed trips still sold from the same week and level on.
    Where too few of them compare, the medians of four weeks are pooled, then
    those of all levels with or without a sold seat. Without enough departed
    trips the forecast is the number of seats sold so far.
    """
    now = tf.instant(as_of)
    known = current_trips(trips.filter(F.col("loaded_at") < now)).select("trip_id", "start_timestamp")
    changes = seat_changes(bookings.filter(F.col("loaded_at") < now))
    curves = booking_curves(changes, known.filter(F.col("start_timestamp") < now))
    # At most a few thousand rows, whatever the number of trips.
    alike = _with_wider_groups(curves.groupBy("week", _level(F.col("sold")).alias("level")).agg(
        F.expr("percentile_approx(final - sold, 0.5)").alias("median"),
        F.count("*").alias("trips"))).checkpoint()
    so_far = changes.groupBy("trip_id").agg(F.sum("seats").alias("seats_sold_so_far"))
    ahead = (F.unix_micros("start_timestamp") - F.unix_micros(now)) / (7 * 86_400_000_000)
    sold = F.col("seats_sold_so_far")
    coming = _with_wider_groups(
        known.filter(F.col("start_timestamp") >= now).join(so_far, "trip_id", "left")
        .fillna(0, ["seats_sold_so_far"])
        .withColumn("week", F.least(F.round(ahead), F.lit(WEEKS)).cast("int"))
        .withColumn("level", _level(sold)))
    ways = (["week", "level"], ["month", "level"], ["month", "any_sold"])
    for k, group in enumerate(ways):
        pooled = (alike.groupBy(*group).agg((F.sum(F.col("median") * F.col("trips")) / F.sum("trips"))
                                            .alias(f"more_{k}"), F.sum("trips").alias("n"))
                  .filter(F.col("n") >= LEAST_TRIPS).drop("n"))
        coming = coming.join(pooled, group, "left")
    expected = (sold + F.coalesce(*[f"more_{k}" for k in range(len(ways))], F.lit(0))).cast("double")
    return coming.select("trip_id", tf.utc_date("start_timestamp").alias("flight_date"), "seats_sold_so_far",
                         F.greatest(expected, F.lit(0.0)).alias("expected_seats"))
