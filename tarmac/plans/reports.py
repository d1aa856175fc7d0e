"""Analytic reports over the published models.

Each report aggregates current or refined orders and enriched trips with grouped
aggregates and windows. Facts are reduced per trip or per key before they
are joined, so joins carry one row per key rather than one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.plans.fleet import largest_spec_per_airplane

def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def _money_sum(c) -> F.Column:
    """Sum of a price column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), _zero_money()).cast("decimal(22,2)")


def _outer_by(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.join(right, key, "full_outer")


# Period metrics -----------------------------------------------------------

def weekly_metrics(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ISO week (Monday start) of flight date: flights, orders, distinct
    customers over the week, revenue, cancellations and average price."""
    flights = (trips.filter(F.col("flight_date").isNotNull())
               .groupBy(tf.week_start("flight_date").alias("week_start"))
               .agg(F.count(F.lit(1)).alias("total_flights")))
    bookings = (orders.filter(F.col("flight_date").isNotNull())
                .groupBy(tf.week_start("flight_date").alias("week_start"))
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     F.countDistinct("customer_id").alias("unique_customers"),
                     F.sum("price").alias("total_revenue"),
                     F.count_if(F.col("is_cancelled")).alias("cancelled_orders"),
                     F.avg("price").alias("avg_booking_price")))
    return _outer_by(flights, bookings, "week_start").select(
        "week_start",
        F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
        F.coalesce("total_revenue", _zero_money()).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce("cancelled_orders", F.lit(0)).cast("long").alias("cancelled_orders"),
        F.col("avg_booking_price").cast("decimal(16,6)").alias("avg_booking_price"),
    )


def monthly_metrics(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar month of flight date: flights and distinct routes,
    orders and distinct customers over the month, revenue, completed
    revenue and the cancelled share of flagged orders."""
    flights = (trips.filter(F.col("flight_date").isNotNull())
               .groupBy(tf.month_start("flight_date").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("total_flights"),
                    F.countDistinct("route").alias("unique_routes")))
    flagged = F.col("is_active") | F.col("is_completed") | F.col("is_cancelled")
    bookings = (orders.filter(F.col("flight_date").isNotNull())
                .groupBy(tf.month_start("flight_date").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     F.countDistinct("customer_id").alias("unique_customers"),
                     F.sum("price").alias("total_revenue"),
                     F.sum(F.when(F.col("is_completed"), F.col("price"))).alias("completed_revenue"),
                     F.count_if(F.col("is_cancelled")).alias("cancelled"),
                     F.count_if(flagged).alias("flagged")))
    return _outer_by(flights, bookings, "month_start").select(
        "month_start",
        F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce("unique_routes", F.lit(0)).cast("long").alias("unique_routes"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
        F.coalesce("total_revenue", _zero_money()).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce("completed_revenue", _zero_money()).cast("decimal(22,2)").alias("completed_revenue"),
        F.when(F.col("flagged") > 0, F.col("cancelled") / F.col("flagged"))
        .otherwise(F.lit(0.0)).alias("cancellation_rate"),
    )


# Routes --------------------------------------------------------------------

def orders_per_trip(orders: DataFrame) -> DataFrame:
    """Orders, revenue and cancellations reduced to one row per trip."""
    return (orders.filter(F.col("trip_id").isNotNull())
            .groupBy("trip_id").agg(
                F.count(F.lit(1)).alias("n_orders"),
                F.sum("price").alias("revenue"),
                F.count_if(tf.status_flag("status", tf.STATUS_CANCELLED)).alias("n_cancelled")))


def seats_per_airplane(details: DataFrame) -> DataFrame:
    """Seat capacity summed over each airplane's detail rows (a duplicated
    model key counts twice) and the largest single capacity."""
    return details.groupBy("airplane_id").agg(
        F.sum("max_seats").alias("seats_all_rows"),
        F.max("max_seats").alias("max_seats"))


def route_performance(trips: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per directional route: flights, seats offered, orders, revenue,
    cancellations and mean duration."""
    per_trip = (trips.filter(F.col("route").isNotNull())
                .select("trip_id", "route", "airplane_id", "flight_duration_hours")
                .join(seats_per_airplane(details).select("airplane_id", "seats_all_rows"),
                      "airplane_id", "left")
                .join(orders_per_trip(orders), "trip_id", "left"))
    return per_trip.groupBy("route").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.coalesce(F.sum("seats_all_rows"), F.lit(0)).cast("long").alias("seats_offered"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("total_orders"),
        _money_sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("n_cancelled"), F.lit(0)).cast("long").alias("cancelled_orders"),
        F.avg("flight_duration_hours").alias("avg_flight_duration_hours"),
    )


def route_daily_revenue(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Per route and flight date with orders: orders, revenue, cancelled
    revenue and distinct customers."""
    routed = orders.join(trips.filter(F.col("route").isNotNull())
                         .select("trip_id", "route", "flight_date"), "trip_id", "inner")
    return routed.groupBy("route", "flight_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _money_sum("price").alias("total_revenue"),
        _money_sum(F.when(tf.status_flag("status", tf.STATUS_CANCELLED), F.col("price")))
        .alias("cancelled_revenue"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )


def time_of_day_revenue(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean price per weekday name and departure
    time-of-day bucket (the midnight hour has its own NULL bucket)."""
    joined = orders.select("trip_id", "price").join(
        trips.select("trip_id", "day_of_week", "time_of_day_category"), "trip_id", "inner")
    return joined.groupBy("day_of_week", "time_of_day_category").agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("price").alias("revenue"),
        F.avg("price").cast("decimal(16,6)").alias("avg_price"),
    )


# Trips and airplanes -------------------------------------------------------

def trip_load_factor(current_trips: DataFrame, current_orders: DataFrame,
                     details: DataFrame) -> DataFrame:
    """Per current trip: capacity, live seats sold, their revenue and the
    load factor (may exceed 1; NULL without a capacity of at least 1)."""
    live = current_orders.filter(F.col("status").isin(*tf.LIVE_STATUSES)
                                 & F.col("trip_id").isNotNull())
    sold = live.groupBy("trip_id").agg(F.count(F.lit(1)).alias("seats_sold"),
                                       F.sum("price").alias("revenue"))
    capacity = seats_per_airplane(details).select("airplane_id", "max_seats")
    out = (current_trips.select("trip_id", "airplane_id")
           .join(capacity, "airplane_id", "left")
           .join(sold, "trip_id", "left"))
    seats = F.col("max_seats")
    return out.select(
        "trip_id", seats.cast("int").alias("max_seats"),
        F.coalesce("seats_sold", F.lit(0)).cast("long").alias("seats_sold"),
        F.coalesce("revenue", _zero_money()).cast("decimal(22,2)").alias("revenue"),
        F.when(seats >= 1, F.coalesce("seats_sold", F.lit(0)) / seats).alias("load_factor"),
    )


def weekly_route_capacity(trips: DataFrame, load_factor: DataFrame) -> DataFrame:
    """Per route and ISO week (its Monday): seats offered against seats sold.

    Trips whose airplane has no capacity of at least 1 are counted apart and
    left out of the load factor.
    """
    known = F.coalesce(F.col("max_seats") >= 1, F.lit(False))
    sold = F.sum(F.when(known, F.col("seats_sold")))
    offered = F.coalesce(F.sum(F.when(known, F.col("max_seats"))), F.lit(0)).cast("long")
    return (trips.filter(F.col("route").isNotNull())
            .select("trip_id", "route", tf.week_start("flight_date").alias("week_start"))
            .join(load_factor.select("trip_id", "max_seats", "seats_sold"), "trip_id")
            .groupBy("route", "week_start")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(~known).alias("flights_unknown_capacity"),
                 offered.alias("seats_offered"),
                 F.sum("seats_sold").alias("seats_sold"),
                 F.when(offered > 0, sold / offered).alias("load_factor")))


def overbooked_trips(load_factor: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Trips that sold more live seats than their airplane holds."""
    over = load_factor.filter(F.col("max_seats").isNotNull()
                              & (F.col("seats_sold") > F.col("max_seats")))
    return over.join(current_trips.select("trip_id", tf.utc_date("start_timestamp")
                                          .alias("flight_date")), "trip_id", "left").select(
        "trip_id", "flight_date", "max_seats", "seats_sold",
        (F.col("seats_sold") - F.col("max_seats")).cast("long").alias("excess"))


def airplane_utilization(trips: DataFrame, orders: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Per airplane and flight month: flights, block hours of trips with a
    valid duration, revenue carried and whether the airplane is known."""
    revenue = (orders.filter(F.col("trip_id").isNotNull())
               .groupBy("trip_id").agg(F.sum("price").alias("trip_revenue")))
    known = airplanes.select("airplane_id").distinct().withColumn("known", F.lit(True))
    dur = F.col("flight_duration_hours")
    per_trip = (trips.filter(F.col("airplane_id").isNotNull())
                .select("trip_id", "airplane_id", "flight_date", dur)
                .join(revenue, "trip_id", "left"))
    agg = per_trip.groupBy("airplane_id", tf.month_start("flight_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(dur.isNotNull() & (dur >= 0), dur)).alias("block_hours"),
        _money_sum("trip_revenue").alias("revenue"))
    return agg.join(known, "airplane_id", "left").select(
        "airplane_id", "month_start", "flights", "block_hours", "revenue",
        F.coalesce("known", F.lit(False)).alias("known_airplane"))


def manufacturer_revenue_rollup(trips: DataFrame, orders: DataFrame,
                                details: DataFrame) -> DataFrame:
    """Revenue by manufacturer, size class and month with subtotals and a
    grand total. Each order is attributed to its trip's airplane's detail row
    with the largest seat count."""
    departure = tf.utc_date("start_timestamp")
    attribution = (trips.filter(departure.isNotNull())
                   .select("trip_id", "airplane_id", tf.month_start(departure).alias("month_start"))
                   .join(largest_spec_per_airplane(details)
                         .select("airplane_id", "manufacturer",
                                 F.col("airplane_size_category").alias("size_class")),
                         "airplane_id", "left"))
    facts = orders.select("trip_id", "price").join(attribution, "trip_id", "inner")
    rolled = facts.rollup("manufacturer", "size_class", "month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("price").alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "manufacturer", "size_class",
                         "month_start", "orders", "revenue")


# Customers -----------------------------------------------------------------

def latest_groups(customer_groups: DataFrame) -> DataFrame:
    """One row per group id: its latest delivery."""
    return (customer_groups.filter(F.col("customer_group_id").isNotNull())
            .groupBy("customer_group_id")
            .agg(F.max(F.struct("loaded_at", "type", "name")).alias("_g"))
            .select("customer_group_id", F.col("_g.type").alias("group_type"),
                    F.col("_g.name").alias("group_name")))


def customer_group_revenue(customer_aggs: DataFrame, customer_groups: DataFrame) -> DataFrame:
    """Spend, bookings and loyalty mix per customer group (NULL is a group)."""
    per_group = customer_aggs.groupBy("customer_group_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_bookings") > 0).alias("active_customers"),
        F.sum("total_bookings").cast("long").alias("total_bookings"),
        F.sum("total_spent").cast("decimal(32,2)").alias("total_spent"),
        F.count_if(F.col("is_frequent_flyer")).alias("frequent_flyers"),
        F.count_if(F.col("customer_tier") == "Gold").alias("gold_customers"))
    return per_group.join(latest_groups(customer_groups), "customer_group_id", "left").select(
        "customer_group_id", "group_type", "group_name", "customers", "active_customers",
        "total_bookings", "total_spent", "frequent_flyers", "gold_customers")


def top_customers_by_spend(customer_aggs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest spend, ties by id. The limit is
    planned as a per-partition top-n merged on one task, never a full sort."""
    top = (customer_aggs.select("customer_id", "total_spent", "total_bookings", "customer_tier")
           .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n))
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "total_spent",
                      "total_bookings", "customer_tier")


def top_customers_per_group(customer_aggs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most bookings in each group. Spark limits
    each group within every map task before the shuffle, so a group holding
    many customers sends at most ``n`` rows per task."""
    w = Window.partitionBy("customer_group_id").orderBy(
        F.col("total_bookings").desc(), F.col("total_spent").desc(), F.col("customer_id").asc())
    ranked = (customer_aggs.filter(F.col("total_bookings") > 0)
              .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n))
    return ranked.select("customer_group_id", "rank", "customer_id", "total_bookings",
                         "total_spent")


def customer_tier_distribution(customer_aggs: DataFrame) -> DataFrame:
    """Customers and spend per loyalty tier (NULL is a tier)."""
    return customer_aggs.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_bookings") > 0).alias("customers_with_orders"),
        F.sum("total_spent").cast("decimal(32,2)").alias("total_spent"),
        F.avg("cancellation_rate").alias("avg_cancellation_rate"))


def live_customer_flights(orders: DataFrame) -> DataFrame:
    """Distinct (customer, flight date) of live orders."""
    return (orders.filter(F.col("customer_id").isNotNull() & F.col("flight_date").isNotNull()
                          & F.col("status").isin(*tf.LIVE_STATUSES))
            .select("customer_id", "flight_date").distinct())


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Cohorts by month of first live flight and how many fly again in each
    later month. Activity is reduced to distinct (customer, month) first."""
    active = (live_customer_flights(orders)
              .select("customer_id", tf.month_start("flight_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    activity = (active.join(cohorts, "customer_id")
                .groupBy("cohort_month", months_after.alias("months_after"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_flight_gaps(orders: DataFrame) -> DataFrame:
    """For each customer's flight date (orders not cancelled), days since
    the previous and until the next flight date and the flight number."""
    flights = (orders.filter(F.col("customer_id").isNotNull() & F.col("flight_date").isNotNull()
                             & ~F.col("is_cancelled"))
               .select("customer_id", "flight_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("flight_date")
    return flights.select(
        "customer_id", "flight_date",
        F.row_number().over(w).alias("flight_number"),
        F.datediff("flight_date", F.lag("flight_date").over(w)).alias("days_since_previous"),
        F.datediff(F.lead("flight_date").over(w), "flight_date").alias("days_until_next"))


# Deliveries and timing ---------------------------------------------------------

def late_arriving_bookings(bookings: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Distinct booking deliveries that arrived after their trip departed,
    with whole hours late and whether the delivery changed the status."""
    deliveries = bookings.select("order_id", "loaded_at", "status", "trip_id").distinct()
    w = Window.partitionBy("order_id").orderBy("loaded_at", "status", "trip_id")
    with_prev = deliveries.withColumn(
        "is_status_change",
        F.coalesce(tf.null_safe_differs(F.col("status"), F.lag("status").over(w))
                   & F.lag(F.lit(True)).over(w), F.lit(False)))
    starts = current_trips.select("trip_id", "start_timestamp")
    late = with_prev.join(starts, "trip_id", "inner").filter(
        F.col("loaded_at") > F.col("start_timestamp"))
    return late.select(
        "order_id", "loaded_at", "status", "trip_id",
        tf.whole_hours_between("loaded_at", "start_timestamp").alias("hours_late"),
        "is_status_change")


def load_lag_percentiles(bookings: DataFrame, current_trips: DataFrame,
                         accuracy: int = 10000) -> DataFrame:
    """Per departure month: deliveries and approximate 50th, 90th and 99th
    percentiles of hours from departure to delivery (mergeable quantile
    sketches; rank error about 1/accuracy)."""
    lag = ((F.unix_micros("loaded_at") - F.unix_micros("start_timestamp")) / F.lit(3.6e9))
    rows = bookings.select("trip_id", "loaded_at").join(
        current_trips.select("trip_id", "start_timestamp"), "trip_id", "inner")
    agg = rows.groupBy(tf.month_start(tf.utc_date("start_timestamp")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("month_start", "n_rows",
                      F.col("_p")[0].alias("p50_lag_hours"),
                      F.col("_p")[1].alias("p90_lag_hours"),
                      F.col("_p")[2].alias("p99_lag_hours"))


def booking_lead_time(bookings: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Days from an order's first delivery to its current trip's departure,
    per departure month."""
    per_order = (bookings.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("loaded_at").alias("first_seen"),
        F.max(F.struct("loaded_at", "trip_id")).alias("_cur")))
    orders = per_order.select("order_id", "first_seen", F.col("_cur.trip_id").alias("trip_id"))
    joined = orders.join(current_trips.select("trip_id", "start_timestamp"), "trip_id", "inner")
    lead = ((F.unix_micros("start_timestamp") - F.unix_micros("first_seen"))
            / F.lit(86_400_000_000)).cast("long")
    return (joined.withColumn("lead_days", lead)
            .groupBy(tf.month_start(tf.utc_date("start_timestamp")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("lead_days").alias("avg_lead_days"),
                 F.max("lead_days").alias("max_lead_days"),
                 F.count_if(F.col("lead_days") < 0).alias("negative_lead_orders")))


# Approximate aggregates --------------------------------------------------------

# Size of the distinct-count sketches: 2^15 registers, about 0.6 % relative
# standard error, so a 5 % miss is a nine-sigma event.
SKETCH_LG_K = 15


def approx_daily_distinct_customers(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per flight date: exact orders and distinct customers estimated with a
    mergeable HyperLogLog sketch (DataSketches, ``2^lg_k`` registers).

    Sketches are built per task and merged after the shuffle, so the shuffle
    carries one small sketch per date and task instead of every (date,
    customer) pair. Small dates stay in the sketch's exact list mode, so
    their counts are exact; large dates are estimated.
    """
    return (orders.filter(F.col("flight_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("flight_date").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                .alias("approx_customers"),
                F.count(F.lit(1)).alias("n_orders")))


def approx_route_price_quantiles(trips: DataFrame, orders: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Per route: priced orders and approximate median and 95th-percentile
    price from mergeable quantile sketches."""
    priced = orders.filter(F.col("price").isNotNull()).select("trip_id", "price").join(
        trips.filter(F.col("route").isNotNull()).select("trip_id", "route"), "trip_id", "inner")
    agg = priced.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95], accuracy).alias("_p"))
    return agg.select("route", "n_prices", F.col("_p")[0].alias("median_price"),
                      F.col("_p")[1].alias("p95_price"))


def approx_top_routes(trips: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """The heaviest routes by order count. Orders are first reduced to counts
    per trip, then per route, each with map-side partial aggregation, so the
    shuffle carries one small row per route and task; the counts are exact,
    which meets any error bound."""
    per_trip = orders.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_route = (per_trip.join(trips.filter(F.col("route").isNotNull())
                               .select("trip_id", "route"), "trip_id", "inner")
                 .groupBy("route").agg(F.sum("n").cast("long").alias("est_orders")))
    top = per_route.orderBy(F.col("est_orders").desc(), F.col("route").asc()).limit(n)
    w = Window.orderBy(F.col("est_orders").desc(), F.col("route").asc())
    return top.select(F.row_number().over(w).alias("rank"), "route", "est_orders")


# Dirty-data finders ---------------------------------------------------------------

def customers_sharing_email(current_customers: DataFrame) -> DataFrame:
    """Normalized emails (outer blanks removed, lower case) held by two or
    more distinct customers, with their ids ascending."""
    pairs = (current_customers.filter(F.col("email").isNotNull())
             .select(F.lower(tf.strip_blanks(F.col("email"))).alias("email_normalized"),
                     "customer_id").distinct())
    return (pairs.groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("n_customers") >= 2))


def city_name_variants(current_trips: DataFrame) -> DataFrame:
    """City names that differ only in case or outer blanks, with their
    spellings and the trips using any of them."""
    cities = (current_trips.select(
        "trip_id", F.explode(F.array("origin_city", "destination_city")).alias("city"))
        .filter(F.col("city").isNotNull())
        .withColumn("city_normalized", F.lower(tf.strip_blanks(F.col("city")))))
    spellings = (cities.select("city_normalized", "city").distinct()
                 .groupBy("city_normalized").agg(
                     F.count(F.lit(1)).alias("n_spellings"),
                     F.array_sort(F.collect_list("city")).alias("spellings"))
                 .filter(F.col("n_spellings") >= 2))
    trips_per_city = (cities.select("city_normalized", "trip_id").distinct()
                      .groupBy("city_normalized").agg(F.count(F.lit(1)).alias("trips")))
    return spellings.join(trips_per_city, "city_normalized", "inner").select(
        "city_normalized", "n_spellings", "spellings", "trips")


def model_spec_conflicts(airplane_models: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Model keys delivered with two or more distinct specifications."""
    spec = F.struct("max_seats", "max_weight", "max_distance", "engine_type")
    conflicts = (airplane_models.groupBy("manufacturer", "airplane_model").agg(
        F.countDistinct(spec).alias("n_specs"),
        F.min("max_seats").alias("min_seats"),
        F.max("max_seats").alias("max_seats_seen"))
        .filter(F.col("n_specs") >= 2))
    affected = airplanes.groupBy("manufacturer", "airplane_model").agg(
        F.count(F.lit(1)).alias("airplanes_affected"))
    return conflicts.join(affected, ["manufacturer", "airplane_model"], "left").select(
        "manufacturer", "airplane_model", "n_specs", "min_seats", "max_seats_seen",
        F.coalesce("airplanes_affected", F.lit(0)).cast("long").alias("airplanes_affected"))
