"""Incremental refresh of the keyed models.

Each refresh reads the stored table's high-water mark (its greatest
``updated_at``), selects the changed source rows, rebuilds only those rows
and upserts them by key. An empty target, or one without a mark, is loaded
in full. The refreshed table is written as a new version of the stored table
(see ``tarmac.sinks.TableStore``), never over the version being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.config import RunParams
from tarmac.operators.upsert import high_water_mark, upsert, upsert_large
from tarmac.plans import calendar, customers, daily, orders, trips
from tarmac.sources import Sources, current_bookings, current_customers, current_trips
from tarmac.sources.current import latest_by_key


def refresh_orders_refined(target: DataFrame | None, sources: Sources,
                           params: RunParams) -> DataFrame:
    """Upsert current orders delivered after the target's mark, refined
    against current trips. Rows of other orders stay exactly as stored."""
    cur_trips = current_trips(sources.trips)
    mark = None if target is None else high_water_mark(target)
    if mark is None:
        return orders.orders_refined(current_bookings(sources.bookings), cur_trips, params.run_ts)
    # An order's latest delivery is new exactly when it has a new delivery, so
    # the scan itself can skip the older ones.
    new = sources.bookings.filter(F.col("loaded_at") > tf.instant(mark))
    delta = orders.orders_refined(current_bookings(new), cur_trips, params.run_ts)
    return upsert_large(target, delta, "order_id", new)


def refresh_trips_enriched(target: DataFrame | None, sources: Sources,
                           params: RunParams) -> DataFrame:
    """Upsert current trips delivered after the mark and every trip that has
    not ended by ``as_of``."""
    mark = None if target is None else high_water_mark(target)
    if mark is None:
        return trips.enrich_trips(current_trips(sources.trips), params.run_ts)
    new = sources.trips.filter(F.col("loaded_at") > tf.instant(mark))
    # Open trips without a new delivery are as stored but for their stamp.
    restamped = target.withColumn("updated_at", F.when(
        trips.is_open(params.as_of), tf.instant(params.run_ts)).otherwise(F.col("updated_at")))
    return upsert_large(restamped, trips.enrich_trips(current_trips(new), params.run_ts),
                        "trip_id", new)


def customers_to_refresh(refined_orders: DataFrame, cur_customers: DataFrame, mark) -> DataFrame:
    """Customer ids with a refreshed order stamped after the mark, or whose
    current profile was delivered at or after it."""
    by_orders = (refined_orders.filter(F.col("updated_at") > tf.instant(mark))
                 .select("customer_id").filter(F.col("customer_id").isNotNull()))
    by_profile = cur_customers.filter(F.col("loaded_at") >= tf.instant(mark)).select("customer_id")
    return by_orders.unionByName(by_profile).distinct()


def refresh_customer_aggregations(target: DataFrame | None, refined_orders: DataFrame,
                                  sources: Sources, params: RunParams) -> DataFrame:
    """Recompute touched customers over all their refined orders and upsert
    them; untouched customers keep their stored rows."""
    cur_customers = current_customers(sources.customers)
    mark = None if target is None else high_water_mark(target)
    if mark is None:
        return customers.customer_aggregations(cur_customers, refined_orders, params.as_of,
                                               params.run_ts)
    touched = customers_to_refresh(refined_orders, cur_customers, mark)
    delta = customers.customer_aggregations(
        cur_customers.join(touched, "customer_id", "left_semi"),
        refined_orders.join(touched, "customer_id", "left_semi"),
        params.as_of, params.run_ts)
    return upsert(target, delta, "customer_id")


def refresh_mart_orders(target: DataFrame | None, refined_orders: DataFrame,
                        params: RunParams) -> DataFrame:
    """Upsert refined orders flying on or after ``as_of`` minus the lookback
    into the order mart."""
    if target is None:
        return orders.mart_orders(refined_orders, params.run_ts)
    recent = orders.recent_orders(refined_orders, params.as_of, params.order_lookback_days)
    return upsert_large(target, orders.mart_orders(recent, params.run_ts), "order_id")


def refresh_mart_trips(target: DataFrame | None, enriched_trips: DataFrame,
                       params: RunParams) -> DataFrame:
    """Upsert enriched trips not ended by ``as_of`` into the trip mart."""
    if target is None:
        return trips.mart_trips(enriched_trips, params.run_ts)
    return upsert_large(target, trips.mart_trips(trips.open_trips(enriched_trips, params.as_of),
                                                 params.run_ts), "trip_id")


# Daily table ----------------------------------------------------------------

def touched_flight_dates(sources: Sources, mark: dt.datetime) -> DataFrame:
    """Flight dates whose daily metrics may have changed since ``mark``:
    the old and new departure dates of trips re-delivered after it, the old
    and new flight dates of orders re-delivered after it, and the dates of
    trips flown by airplanes whose airplane or model rows arrived after it."""
    after = F.col("loaded_at") > tf.instant(mark)
    all_trips = sources.trips
    cur_trips = current_trips(all_trips)
    old_trips = latest_by_key(all_trips.filter(~after), "trip_id")
    both_trips = cur_trips.unionByName(old_trips)
    changed_trip_ids = all_trips.filter(after).select("trip_id").distinct()

    all_orders = sources.bookings
    changed_order_ids = all_orders.filter(after).select("order_id").distinct()
    old_orders = latest_by_key(all_orders.filter(~after), "order_id")
    order_trip_ids = (current_bookings(all_orders).unionByName(old_orders)
                      .join(changed_order_ids, "order_id", "left_semi")
                      .select("trip_id").distinct())

    new_models = sources.airplane_models.filter(after).select(
        "manufacturer", "airplane_model").distinct()
    changed_airplanes = (sources.airplanes.filter(after).select("airplane_id")
                         .unionByName(sources.airplanes.join(
                             new_models, ["manufacturer", "airplane_model"], "left_semi")
                             .select("airplane_id")).distinct())
    airplane_trip_ids = cur_trips.join(changed_airplanes, "airplane_id", "left_semi") \
        .select("trip_id")

    trip_ids = changed_trip_ids.unionByName(order_trip_ids).unionByName(airplane_trip_ids) \
        .distinct()
    return (both_trips.join(trip_ids, "trip_id", "left_semi")
            .select(tf.utc_date("start_timestamp").alias("aggregation_date"))
            .filter(F.col("aggregation_date").isNotNull()).distinct())


def pre_fill_revenue() -> F.Column:
    """A day's revenue before zero-filling: NULL when the day had no priced
    order, which the daily table records as a NULL average price."""
    return F.when(F.col("avg_booking_price").isNotNull(), F.col("total_revenue"))


def refresh_daily_aggregations(target: DataFrame, sources: Sources, params: RunParams,
                               details: DataFrame | None = None) -> DataFrame:
    """Recompute the daily metrics of touched dates only, upsert them, then
    recompute rolling revenue over the (one row per day) table. Touched dates
    and dates whose rolling revenue changes get ``run_ts``; the others keep
    their stamp. The touched dates are bounded by the calendar, so the
    filters against them are broadcast semi-joins of at most a few thousand
    dates."""
    from tarmac.plans import fleet

    mark = high_water_mark(target)
    spark = sources.spark
    if details is None:
        details = fleet.airplane_details(sources.airplanes, sources.airplane_models,
                                         params.run_ts)
    spine = calendar.date_spine(spark, params.spine_start, params.as_of, "aggregation_date")
    if mark is None:
        touched = spine
    else:
        # Dates that entered the calendar since the last run are new as well.
        missing = spine.join(target.select("aggregation_date"), "aggregation_date", "left_anti")
        touched = touched_flight_dates(sources, mark).join(
            F.broadcast(spine), "aggregation_date", "left_semi").unionByName(missing).distinct()
    cur_trips = current_trips(sources.trips)
    dates = F.broadcast(touched.withColumnRenamed("aggregation_date", "flight_date"))
    enriched = trips.enrich_trips(cur_trips, params.run_ts).join(dates, "flight_date",
                                                                 "left_semi")
    refined = orders.orders_refined(current_bookings(sources.bookings), cur_trips,
                                    params.run_ts).join(dates, "flight_date", "left_semi")
    flights = daily.daily_flight_activity(daily.trips_with_airplanes(enriched, details))
    bookings = daily.daily_revenue(refined)
    fresh = daily.fill_daily(daily.rolling_revenue(daily.densify(touched, flights, bookings)),
                             params.run_ts)
    merged = upsert(target, fresh, "aggregation_date")
    rolled = daily.rolling_revenue(merged.withColumn("_pre_fill", pre_fill_revenue()),
                                   source="_pre_fill")
    old = target.select("aggregation_date", *[F.col(f"last_{n}days_revenue").alias(f"_old_{n}")
                                              for n in daily.ROLLING_REVENUE_DAYS])
    rolling_changed = F.lit(False)
    for n in daily.ROLLING_REVENUE_DAYS:
        rolling_changed = rolling_changed | tf.null_safe_differs(
            F.col(f"last_{n}days_revenue"), F.col(f"_old_{n}"))
    stamped = rolled.join(old, "aggregation_date", "left").withColumn(
        "updated_at", F.when(rolling_changed, tf.instant(params.run_ts))
        .otherwise(F.col("updated_at")))
    return stamped.select(*daily.DAILY_COLUMNS).orderBy("aggregation_date")
