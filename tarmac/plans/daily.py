"""The gap-free daily series of operations, fleet mix, bookings and
rolling revenue.

Plan shape: trips and orders are each aggregated to one row per flight date
first (partial aggregation on the map side, one shuffle on the date), then
the two small per-date results are joined to the calendar spine. The rolling
windows run over that one-row-per-day table, whose size is bounded by the
number of days, not by the data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.plans.calendar import date_spine

# Trailing frame lengths, in days, of the rolling revenue columns.
ROLLING_REVENUE_DAYS = (5, 7, 15, 30, 60, 90, 180, 365)

DAILY_COLUMNS = [
    "aggregation_date", "total_flights", "unique_airplanes_used", "unique_routes",
    "avg_flight_duration_hours", "weekend_flights", "morning_flights",
    "afternoon_flights", "night_flights", "dawn_flights",
    "avg_airplane_capacity_used", "boeing_airplane_count", "airbus_airplane_count",
    "embraer_airplane_count", "bombardier_airplane_count",
    "gulfstream_airplane_count", "very_large_airplane_flights",
    "large_airplane_flights", "medium_airplane_flights", "small_airplane_flights",
    "customers_who_booked", "total_revenue", "avg_revenue_per_trip",
    "completed_revenue", "cancelled_revenue", "avg_booking_price",
    "min_booking_price", "max_booking_price",
    *[f"last_{n}days_revenue" for n in ROLLING_REVENUE_DAYS],
    "orders_active", "orders_completed", "orders_cancelled", "completion_rate",
    "cancellation_rate", "avg_customers_per_flight", "updated_at",
]

FLIGHT_COUNT_COLUMNS = [
    "total_flights", "unique_airplanes_used", "unique_routes", "weekend_flights",
    "morning_flights", "afternoon_flights", "night_flights", "dawn_flights",
    *[f"{m.lower()}_airplane_count" for m in tf.MANUFACTURERS],
    "very_large_airplane_flights", "large_airplane_flights",
    "medium_airplane_flights", "small_airplane_flights",
]
BOOKING_COUNT_COLUMNS = ["customers_who_booked", "orders_active",
                         "orders_completed", "orders_cancelled"]
BOOKING_SUM_COLUMNS = ["total_revenue", "completed_revenue", "cancelled_revenue"]

_SIZE_FLIGHT_COLUMNS = (("Very Large", "very_large_airplane_flights"),
                        ("Large", "large_airplane_flights"),
                        ("Medium", "medium_airplane_flights"),
                        ("Small", "small_airplane_flights"))


def trips_with_airplanes(enriched_trips: DataFrame, details: DataFrame) -> DataFrame:
    """Trips with the manufacturer, seats and size class of their airplane;
    a duplicated model key multiplies the trip."""
    return enriched_trips.join(
        details.select("airplane_id", "manufacturer", "max_seats", "airplane_size_category"),
        "airplane_id", "left")


def daily_flight_activity(trips_airplanes: DataFrame) -> DataFrame:
    """Per flight date: flights, distinct airplanes and routes, average
    duration, weekend and time-of-day counts, seats and fleet mix.

    One pass in two levels: flights are reduced per (date, airplane) and per
    (date, route) at once, as grouping sets; counting the sets' rows then gives
    the distinct airplanes and routes of a date."""
    tod = F.col("time_of_day_category")
    counted = {
        "total_flights": F.lit(True),
        "weekend_flights": F.col("is_weekend"),
        "morning_flights": tod == "Morning",
        "afternoon_flights": tod == "Afternoon",
        "night_flights": tod == "Night",
        "dawn_flights": tod == "Dawn",
        **{f"{m.lower()}_airplane_count": F.col("manufacturer") == m for m in tf.MANUFACTURERS},
        **{name: F.col("airplane_size_category") == label
           for label, name in _SIZE_FLIGHT_COLUMNS},
    }
    dated = trips_airplanes.filter(F.col("flight_date").isNotNull())
    duration, seats = F.col("flight_duration_hours"), F.col("max_seats")
    sets = dated.groupingSets(
        [["flight_date", "airplane_id"], ["flight_date", "route"]], "flight_date", "airplane_id", "route"
    ).agg(
        F.grouping("route").alias("_airplanes"),
        F.sum(duration).alias("_dur_sum"), F.count(duration).alias("_dur_n"),
        F.sum(seats).alias("_seat_sum"), F.count(seats).alias("_seat_n"),
        *[F.count_if(cond).alias(name) for name, cond in counted.items()])

    def total(column):
        return F.sum(F.when(F.col("_airplanes") == 1, F.col(column)))

    return sets.groupBy(F.col("flight_date").alias("aggregation_date")).agg(
        F.count("airplane_id").alias("unique_airplanes_used"),
        F.count("route").alias("unique_routes"),
        (total("_dur_sum") / total("_dur_n")).alias("avg_flight_duration_hours"),
        (total("_seat_sum").cast("double") / total("_seat_n")).alias("avg_airplane_capacity_used"),
        *[total(name).cast("long").alias(name) for name in counted])


def daily_revenue(refined_orders: DataFrame) -> DataFrame:
    """Per flight date: distinct customers, revenue, revenue per distinct
    trip, price statistics and revenue and counts by status flag.

    One pass in two levels: each order counts once for its trip and once for its
    customer, reduced per (date, trip) and per (date, customer) on the map side;
    counting these rows then gives the distinct trips and customers of a date.
    Money is summed with the trips only, in whole cents, which keeps the many
    customer rows small in memory and in the shuffle.
    """
    counted_for = F.explode(F.array(
        F.struct(F.lit(True).alias("trip"), F.col("trip_id").alias("id")),
        F.struct(F.lit(False).alias("trip"), F.col("customer_id").alias("id"))))
    dated = refined_orders.filter(F.col("flight_date").isNotNull()).select(
        "flight_date", "price", "is_active", "is_completed", "is_cancelled", counted_for.alias("_for"))
    of_trip = F.col("_for.trip")
    price = F.when(of_trip, F.col("price"))
    cents = (price * 100).cast("long")

    def flagged(flag):
        return F.sum(F.when(F.col(flag), cents).when(of_trip, F.lit(0)))

    reduced = dated.groupBy("flight_date", of_trip.alias("_trip"), F.col("_for.id").alias("_id")).agg(
        F.sum(cents).alias("_sum"), F.count(price).alias("_priced"),
        F.min(price).alias("_min"), F.max(price).alias("_max"),
        flagged("is_active").alias("_active_rev"), flagged("is_completed").alias("_completed_rev"),
        flagged("is_cancelled").alias("_cancelled_rev"),
        F.count_if(of_trip & F.col("is_active")).alias("_active"),
        F.count_if(of_trip & F.col("is_completed")).alias("_completed"),
        F.count_if(of_trip & F.col("is_cancelled")).alias("_cancelled"))

    def money(column):
        return (F.sum(F.col(column).cast("decimal(20,0)")) * F.lit(Decimal("0.01"))).cast("decimal(32,2)")

    trips = F.count(F.when(F.col("_trip"), F.col("_id")))
    return reduced.groupBy(F.col("flight_date").alias("aggregation_date")).agg(
        F.count(F.when(~F.col("_trip"), F.col("_id"))).alias("customers_who_booked"),
        money("_sum").cast("decimal(22,2)").alias("total_revenue"),
        F.when(trips > 0, money("_sum").cast("double") / trips).alias("avg_revenue_per_trip"),
        money("_active_rev").cast("decimal(22,2)").alias("active_revenue"),
        money("_completed_rev").cast("decimal(22,2)").alias("completed_revenue"),
        money("_cancelled_rev").cast("decimal(22,2)").alias("cancelled_revenue"),
        (money("_sum") / F.when(F.sum("_priced") > 0, F.sum("_priced"))).cast("decimal(16,6)").alias("avg_booking_price"),
        F.min("_min").alias("min_booking_price"),
        F.max("_max").alias("max_booking_price"),
        F.sum("_active").alias("orders_active"),
        F.sum("_completed").alias("orders_completed"),
        F.sum("_cancelled").alias("orders_cancelled"))


def rolling_revenue(daily: DataFrame, days=ROLLING_REVENUE_DAYS,
                    source: str = "total_revenue") -> DataFrame:
    """Trailing sums of ``source`` over the last ``n`` rows (days, as the
    input is gap-free), including the current day; NULL if every value in
    the frame is NULL. The input holds one row per day, so the unpartitioned
    window processes a table bounded by the calendar."""
    ordered = Window.orderBy("aggregation_date")
    out = daily
    for n in days:
        out = out.withColumn(
            f"last_{n}days_revenue",
            F.sum(source).over(ordered.rowsBetween(-(n - 1), 0)).cast("decimal(22,2)"))
    return out


def fill_daily(daily: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Zero-fill counts and sums of days without data, derive the order
    rates and customers per flight, stamp and order the columns."""
    zero_money = F.lit(0).cast("decimal(22,2)")
    filled = daily.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(0)).cast("long")
           for c in FLIGHT_COUNT_COLUMNS + BOOKING_COUNT_COLUMNS},
        **{c: F.coalesce(F.col(c), zero_money).cast("decimal(22,2)")
           for c in BOOKING_SUM_COLUMNS},
    })
    orders = F.col("orders_active") + F.col("orders_completed") + F.col("orders_cancelled")
    flights = F.col("total_flights")
    filled = filled.withColumns({
        "completion_rate": F.when(orders > 0, F.col("orders_completed") / orders)
        .otherwise(F.lit(0.0)),
        "cancellation_rate": F.when(orders > 0, F.col("orders_cancelled") / orders)
        .otherwise(F.lit(0.0)),
        "avg_customers_per_flight": F.when(
            flights > 0, F.col("customers_who_booked").cast("double") / flights),
        "updated_at": tf.instant(run_ts),
    })
    return filled.select(*DAILY_COLUMNS)


def densify(spine: DataFrame, flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every spine date, with its flight and booking metrics when present.
    Dates outside the spine are left out."""
    return (spine.join(flights, "aggregation_date", "left")
            .join(bookings, "aggregation_date", "left"))


def daily_aggregations(spark, enriched_trips: DataFrame, details: DataFrame,
                       refined_orders: DataFrame, spine_start: dt.date,
                       as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The daily table: one row per spine date, ascending."""
    spine = date_spine(spark, spine_start, as_of, "aggregation_date")
    flights = daily_flight_activity(trips_with_airplanes(enriched_trips, details))
    bookings = daily_revenue(refined_orders)
    dense = densify(spine, flights, bookings)
    return fill_daily(rolling_revenue(dense), run_ts).orderBy("aggregation_date")


def daily_status_breakdown(refined_orders: DataFrame) -> DataFrame:
    """Per flight date present in the data: revenue and orders by status
    flag, including active revenue and orders with no flag set."""
    price = F.col("price")
    zero = F.lit(0).cast("decimal(22,2)")

    def revenue(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), price)), zero).cast("decimal(22,2)")

    no_flag = ~(F.col("is_active") | F.col("is_completed") | F.col("is_cancelled"))
    return (refined_orders.filter(F.col("flight_date").isNotNull())
            .groupBy("flight_date").agg(
                revenue("is_active").alias("active_revenue"),
                revenue("is_completed").alias("completed_revenue"),
                revenue("is_cancelled").alias("cancelled_revenue"),
                F.count_if(F.col("is_active")).alias("orders_active"),
                F.count_if(F.col("is_completed")).alias("orders_completed"),
                F.count_if(F.col("is_cancelled")).alias("orders_cancelled"),
                F.count_if(no_flag).alias("orders_other"),
            ))


def rolling_operations(daily: DataFrame, days=(7, 30, 90)) -> DataFrame:
    """Trailing sums of flights, orders and cancellations over the daily
    table; days without data count as zero."""
    ordered = Window.orderBy("aggregation_date")
    orders = F.col("orders_active") + F.col("orders_completed") + F.col("orders_cancelled")
    cols = [F.col("aggregation_date")]
    for label, value in (("flights", F.col("total_flights")), ("orders", orders),
                         ("cancelled", F.col("orders_cancelled"))):
        for n in days:
            cols.append(F.coalesce(F.sum(value).over(ordered.rowsBetween(-(n - 1), 0)),
                                   F.lit(0)).cast("long").alias(f"{label}_last_{n}d"))
    ordered_cols = ["aggregation_date"] + [f"{label}_last_{n}d"
                                           for label in ("flights", "orders", "cancelled")
                                           for n in days]
    return daily.select(*cols).select(*ordered_cols).orderBy("aggregation_date")
