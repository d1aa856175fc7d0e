"""Runnable jobs: one function per published query.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
deliveries and returns the result as a DataFrame; the caller decides whether
to write, collect or stream it. Jobs use the scheduled run's parameters
(``RunParams()``) unless given others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.config import RunParams
from tarmac.operators import history
from tarmac.plans import active_customers, daily, demand, fleet, learning, network, order_book
from tarmac.plans import persons, quality, reconciliation, reports, runs
from tarmac.plans.models import ModelSet
from tarmac.session import storage_root
from tarmac.sinks import export
from tarmac.sinks.table_store import TableStore, run_id_of
from tarmac.sources import csv_exports, model_json, sheets, staging
from tarmac.sources import Sources, current_bookings as _current_bookings
from tarmac.sources import current_customers as _current_customers
from tarmac.sources import current_trips as _current_trips


def models(spark: SparkSession, source_dir: str, params: RunParams | None = None) -> ModelSet:
    """The lazily built models over one delivery folder."""
    return ModelSet(Sources(spark, source_dir), params)


# Current rows ------------------------------------------------------------

def current_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest delivery."""
    return _current_bookings(Sources(spark, source_dir).bookings)


def current_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's latest delivery."""
    return _current_trips(Sources(spark, source_dir).trips)


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest delivery."""
    return _current_customers(Sources(spark, source_dir).customers)


# Full builds of the models ------------------------------------------------

def build_orders_refined(spark, source_dir, params=None) -> DataFrame:
    """Current orders with flight date, status flags and split seat."""
    return models(spark, source_dir, params).orders_refined


def build_trips_enriched(spark, source_dir, params=None) -> DataFrame:
    """Current trips with duration, calendar, time-of-day and route."""
    return models(spark, source_dir, params).trips_enriched


def build_airplane_details(spark, source_dir, params=None) -> DataFrame:
    """Airplanes with specifications and size and range classes."""
    return models(spark, source_dir, params).airplane_details


def build_date_dimension(spark, source_dir, params=None) -> DataFrame:
    """Calendar attributes of every date of the spine."""
    return models(spark, source_dir, params).date_dimension


def build_customer_aggregations(spark, source_dir, params=None) -> DataFrame:
    """Per customer totals, recency, tier and cancellation rate."""
    return models(spark, source_dir, params).customer_aggregations


def build_daily_aggregations(spark, source_dir, params=None) -> DataFrame:
    """The gap-free daily series with rolling revenue."""
    return models(spark, source_dir, params).daily_aggregations


def build_mart_orders(spark, source_dir, params=None) -> DataFrame:
    """The order mart."""
    return models(spark, source_dir, params).mart_orders


def build_mart_trips(spark, source_dir, params=None) -> DataFrame:
    """The trip mart."""
    return models(spark, source_dir, params).mart_trips


def build_mart_airplanes(spark, source_dir, params=None) -> DataFrame:
    """The airplane mart."""
    return models(spark, source_dir, params).mart_airplanes


def build_mart_customer_aggregations(spark, source_dir, params=None) -> DataFrame:
    """The customer mart."""
    return models(spark, source_dir, params).mart_customer_aggregations


def build_mart_customer_groups(spark, source_dir, params=None) -> DataFrame:
    """The customer group mart."""
    return models(spark, source_dir, params).mart_customer_groups


def daily_status_breakdown(spark, source_dir, params=None) -> DataFrame:
    """Revenue and orders per flight date by status flag."""
    return daily.daily_status_breakdown(models(spark, source_dir, params).orders_refined)


def rolling_operations_metrics(spark, source_dir, params=None) -> DataFrame:
    """Trailing 7, 30 and 90 day sums of flights, orders and cancellations."""
    return daily.rolling_operations(models(spark, source_dir, params).daily_aggregations)


# Reports ---------------------------------------------------------------------

def _m(spark, source_dir, params=None) -> ModelSet:
    return models(spark, source_dir, params)


def weekly_metrics(spark, source_dir, params=None) -> DataFrame:
    """Flights, orders, customers and revenue per ISO week of flight date."""
    m = _m(spark, source_dir, params)
    return reports.weekly_metrics(m.trips_enriched, m.orders_refined)


def monthly_metrics(spark, source_dir, params=None) -> DataFrame:
    """Operations and revenue per calendar month of flight date."""
    m = _m(spark, source_dir, params)
    return reports.monthly_metrics(m.trips_enriched, m.orders_refined)


def route_performance(spark, source_dir, params=None) -> DataFrame:
    """Flights, seats, orders, revenue and duration per route."""
    m = _m(spark, source_dir, params)
    return reports.route_performance(m.trips_enriched, m.current_bookings, m.airplane_details)


def route_daily_revenue(spark, source_dir, params=None) -> DataFrame:
    """Orders and revenue per route and flight date."""
    m = _m(spark, source_dir, params)
    return reports.route_daily_revenue(m.trips_enriched, m.current_bookings)


def trip_load_factor(spark, source_dir, params=None) -> DataFrame:
    """Live seats sold against capacity per trip."""
    m = _m(spark, source_dir, params)
    return reports.trip_load_factor(m.current_trips, m.current_bookings, m.airplane_details)


def weekly_route_capacity(spark, source_dir, params=None) -> DataFrame:
    """Seats offered against seats sold per route and ISO week."""
    m = _m(spark, source_dir, params)
    return reports.weekly_route_capacity(m.trips_enriched, trip_load_factor(spark, source_dir, params))


def overbooked_trips(spark, source_dir, params=None) -> DataFrame:
    """Trips that sold more live seats than their airplane holds."""
    m = _m(spark, source_dir, params)
    lf = reports.trip_load_factor(m.current_trips, m.current_bookings, m.airplane_details)
    return reports.overbooked_trips(lf, m.current_trips)


def airplane_utilization(spark, source_dir, params=None) -> DataFrame:
    """Flights, block hours and revenue per airplane and month."""
    m = _m(spark, source_dir, params)
    return reports.airplane_utilization(m.trips_enriched, m.current_bookings, m.sources.airplanes)


def manufacturer_revenue_rollup(spark, source_dir, params=None) -> DataFrame:
    """Revenue by manufacturer, size class and month with subtotals."""
    m = _m(spark, source_dir, params)
    return reports.manufacturer_revenue_rollup(m.current_trips, m.current_bookings,
                                               m.airplane_details)


def customer_group_revenue(spark, source_dir, params=None) -> DataFrame:
    """Spend, bookings and loyalty mix per customer group."""
    m = _m(spark, source_dir, params)
    return reports.customer_group_revenue(m.customer_aggregations, m.sources.customer_groups)


def top_customers_by_spend(spark, source_dir, params=None) -> DataFrame:
    """The 100 customers with the highest spend."""
    return reports.top_customers_by_spend(_m(spark, source_dir, params).customer_aggregations)


def top_customers_per_group(spark, source_dir, params=None) -> DataFrame:
    """The five customers with the most bookings in each group."""
    return reports.top_customers_per_group(_m(spark, source_dir, params).customer_aggregations)


def customer_tier_distribution(spark, source_dir, params=None) -> DataFrame:
    """Customers and spend per loyalty tier."""
    return reports.customer_tier_distribution(
        _m(spark, source_dir, params).customer_aggregations)


def customer_cohort_retention(spark, source_dir, params=None) -> DataFrame:
    """Monthly cohorts by first flight and their later activity."""
    return reports.customer_cohort_retention(_m(spark, source_dir, params).orders_refined)


def customer_flight_gaps(spark, source_dir, params=None) -> DataFrame:
    """Days between each customer's consecutive flight dates."""
    return reports.customer_flight_gaps(_m(spark, source_dir, params).orders_refined)


def time_of_day_revenue(spark, source_dir, params=None) -> DataFrame:
    """Orders and revenue by weekday and departure bucket."""
    m = _m(spark, source_dir, params)
    return reports.time_of_day_revenue(m.trips_enriched, m.current_bookings)


def late_arriving_bookings(spark, source_dir, params=None) -> DataFrame:
    """Booking deliveries that arrived after departure."""
    m = _m(spark, source_dir, params)
    return reports.late_arriving_bookings(m.sources.bookings, m.current_trips)


def load_lag_percentiles(spark, source_dir, params=None) -> DataFrame:
    """Approximate delivery-lag percentiles per departure month."""
    m = _m(spark, source_dir, params)
    return reports.load_lag_percentiles(m.sources.bookings, m.current_trips)


def booking_lead_time(spark, source_dir, params=None) -> DataFrame:
    """Days from first delivery to departure, per departure month."""
    m = _m(spark, source_dir, params)
    return reports.booking_lead_time(m.sources.bookings, m.current_trips)


def approx_daily_distinct_customers(spark, source_dir, params=None) -> DataFrame:
    """Estimated distinct customers per flight date."""
    return reports.approx_daily_distinct_customers(_m(spark, source_dir, params).orders_refined)


def approx_route_price_quantiles(spark, source_dir, params=None) -> DataFrame:
    """Approximate median and 95th-percentile price per route."""
    m = _m(spark, source_dir, params)
    return reports.approx_route_price_quantiles(m.trips_enriched, m.current_bookings)


def approx_top_routes(spark, source_dir, params=None) -> DataFrame:
    """The 20 heaviest routes by orders."""
    m = _m(spark, source_dir, params)
    return reports.approx_top_routes(m.trips_enriched, m.current_bookings)


def customers_sharing_email(spark, source_dir, params=None) -> DataFrame:
    """Customers whose emails match ignoring case and outer blanks."""
    return reports.customers_sharing_email(_m(spark, source_dir, params).current_customers)


def city_name_variants(spark, source_dir, params=None) -> DataFrame:
    """City names differing only in case or outer blanks."""
    return reports.city_name_variants(_m(spark, source_dir, params).current_trips)


def model_spec_conflicts(spark, source_dir, params=None) -> DataFrame:
    """Airplane model keys with conflicting specifications."""
    src = Sources(spark, source_dir)
    return reports.model_spec_conflicts(src.airplane_models, src.airplanes)


def fleet_mix_summary(spark, source_dir, params=None) -> DataFrame:
    """Airplanes and seats per manufacturer, size and range class."""
    return fleet.fleet_mix_summary(_m(spark, source_dir, params).airplane_details)


# Data quality -------------------------------------------------------------------

def source_quality_report(spark, source_dir, params=None) -> DataFrame:
    """Failures of each of the 24 declared source assertions."""
    return quality.source_quality_report(Sources(spark, source_dir))


def check_no_negative_price(spark, source_dir, params=None) -> DataFrame:
    """Each negative booking price with its number of rows."""
    return quality.check_no_negative_price(Sources(spark, source_dir).bookings)


def check_unique_keys(spark, source_dir, params=None) -> DataFrame:
    """Source key values delivered more than once."""
    return quality.check_unique_keys(Sources(spark, source_dir))


def check_not_null(spark, source_dir, params=None) -> DataFrame:
    """NULL rows per required source column."""
    return quality.check_not_null_report(Sources(spark, source_dir))


def check_accepted_status(spark, source_dir, params=None) -> DataFrame:
    """Order status values outside the accepted ones."""
    return quality.check_accepted_status(Sources(spark, source_dir).bookings)


def check_min_seats(spark, source_dir, params=None) -> DataFrame:
    """Airplane model rows with fewer than one seat."""
    return quality.check_min_seats(Sources(spark, source_dir).airplane_models)


def referential_integrity_report(spark, source_dir, params=None) -> DataFrame:
    """Dangling references along every link between the sources."""
    return quality.referential_integrity_report(Sources(spark, source_dir))


def trip_sanity_report(spark, source_dir, params=None) -> DataFrame:
    """Current trips with impossible schedules or routes."""
    src = Sources(spark, source_dir)
    return quality.trip_sanity_report(_current_trips(src.trips), src.airplanes)


def seat_conflicts(spark, source_dir, params=None) -> DataFrame:
    """Seats held by more than one live order on a trip."""
    return quality.seat_conflicts(_current_bookings(Sources(spark, source_dir).bookings))


def duplicate_delivery_report(spark, source_dir, params=None) -> DataFrame:
    """Exact re-deliveries and conflicting versions per source table."""
    return quality.duplicate_delivery_report(Sources(spark, source_dir))


def _stored(store: TableStore, name: str, df: DataFrame, run_id: str) -> DataFrame:
    """``df`` computed once and read back, for jobs that go over it several times."""
    store.write(name, df, run_id)
    return store.read(name)


def quarantine_invalid_bookings(spark, source_dir, params=None,
                                store: TableStore | None = None) -> DataFrame:
    """Split current orders into valid and quarantined orders, store both
    tables and return the stored quarantine."""
    src = Sources(spark, source_dir)
    run_id = run_id_of((params or RunParams()).run_ts)
    store = store or TableStore(spark, storage_root(spark))
    # Stored first: both results read the current orders, and the size of the
    # unknown keys is known, so that few of them are broadcast.
    orders = _stored(store, "bookings_checked", _current_bookings(src.bookings), run_id)
    customers = _stored(store, "unknown_customers", quality.unknown_keys(
        orders, src.customers, "customer_id"), run_id)
    trips = _stored(store, "unknown_trips", quality.unknown_keys(
        orders, src.trips, "trip_id"), run_id)
    valid, quarantined = quality.split_bookings(orders, customers, trips)
    store.write("bookings_quarantine", quarantined, run_id)
    store.write("bookings_valid", valid, run_id)
    return store.read("bookings_quarantine")


# Delivery history --------------------------------------------------------------

def booking_status_history(spark, source_dir, params=None) -> DataFrame:
    """Each order's status changes over its deliveries."""
    return history.status_history(Sources(spark, source_dir).bookings)


def order_status_timeline(spark, source_dir, params=None) -> DataFrame:
    """Per order, the time spent in each status between deliveries."""
    return history.status_timeline(Sources(spark, source_dir).bookings)


def customer_history_versions(spark, source_dir, params=None) -> DataFrame:
    """Every version of each customer's profile with its validity."""
    return history.customer_versions(Sources(spark, source_dir).customers)


def trip_reschedule_history(spark, source_dir, params=None) -> DataFrame:
    """Every schedule change of each trip."""
    return history.schedule_changes(Sources(spark, source_dir).trips)


# Ingestion -------------------------------------------------------------------------

def ingest_booking_sheets(spark, source_dir, params=None,
                          store: TableStore | None = None) -> DataFrame:
    """Type spreadsheet rows, store good rows and a quarantine of bad ones,
    adding only file rows not stored yet; returns the stored good rows."""
    params = params or RunParams()
    store = store or TableStore(spark, storage_root(spark))
    rows = Sources(spark, source_dir).booking_sheet_rows
    good, bad = sheets.ingest_sheet_rows(rows, params.run_ts)
    run_id = run_id_of(params.run_ts)
    if not store.committed_in("booking_sheets", run_id):
        if store.exists("booking_sheets"):
            good = sheets.new_rows_only(good, store.read("booking_sheets"))
            bad = sheets.new_rows_only(bad, store.read("booking_sheets_quarantine"))
        store.append("booking_sheets_quarantine", bad, run_id)
        store.append("booking_sheets", good, run_id)
    return store.read("booking_sheets")


EXPORTED_SOURCES = ("customers", "customer_groups", "airplanes", "trips")


def ingest_source_sheets(spark, exports_dir, params=None,
                         store: TableStore | None = None) -> DataFrame:
    """Load the CSV exports ``<exports_dir>/<source>/`` of four sources into one
    typed table each; returns the rows of all four."""
    params = params or RunParams()
    store = store or TableStore(spark, storage_root(spark))
    loaded = [csv_exports.load_exports(store, f"{exports_dir}/{name}", f"exported_{name}",
                                       schemas.SOURCES[name], params.run_ts, run_id_of(params.run_ts))
              .withColumn("table_name", F.lit(name)) for name in EXPORTED_SOURCES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)
    return rows.select("table_name", "customer_id", "customer_group_id", "airplane_id", "trip_id", "name",
                       "email", "phone_number", "type", "registry_number", "airplane_model", "manufacturer",
                       "origin_city", "destination_city", "start_timestamp", "end_timestamp", "loaded_at")


def publish_staging_relations(spark, source_dir, params=None) -> DataFrame:
    """Make the six staging relations queryable by name; size and freshness of each."""
    return staging.relation_report(staging.publish_staging_relations(Sources(spark, source_dir)))


def flatten_airplane_model_json(spark, source_dir, params=None,
                                store: TableStore | None = None) -> DataFrame:
    """Flatten nested specification lines into one row per model, storing
    the flattened table and the report of unparsable lines."""
    params = params or RunParams()
    store = store or TableStore(spark, storage_root(spark))
    lines = Sources(spark, source_dir).airplane_model_json
    run_id = run_id_of(params.run_ts)
    store.write("airplane_model_json_rejects", model_json.unparsable_lines(lines), run_id)
    store.write("airplane_models_flat", model_json.flatten_model_docs(lines), run_id)
    return store.read("airplane_models_flat")


# Stored runs and exports ---------------------------------------------------------

def run_full_build(spark, source_dir, params=None,
                   store: TableStore | None = None) -> DataFrame:
    """Build and store all eleven models; rows per stored table."""
    store = store or TableStore(spark, storage_root(spark))
    return runs.run_full_build(Sources(spark, source_dir), store, params or RunParams())


def audit_and_publish_models(spark, source_dir, params=None,
                             store: TableStore | None = None) -> DataFrame:
    """Build all models aside, test their keys and publish only sound ones."""
    store = store or TableStore(spark, storage_root(spark))
    return runs.audit_and_publish(Sources(spark, source_dir), store, params or RunParams())


def export_orders_by_flight_month(spark, source_dir, params=None,
                                  store: TableStore | None = None) -> DataFrame:
    """Write refined orders into one folder per flight month; rows and
    revenue per folder."""
    params = params or RunParams()
    store = store or TableStore(spark, storage_root(spark))
    export.export_by_flight_month(models(spark, source_dir, params).orders_refined, store,
                                  run_id_of(params.run_ts))
    return export.month_folder_summary(store)


# Route network -----------------------------------------------------------------------

def connecting_itineraries(spark, source_dir, params=None) -> DataFrame:
    """Two-leg connections per city triple and departure date."""
    return network.connecting_itineraries(_current_trips(Sources(spark, source_dir).trips))


def airplane_schedule_overlaps(spark, source_dir, params=None) -> DataFrame:
    """Pairs of trips of one airplane with overlapping flight times."""
    return network.airplane_schedule_overlaps(_current_trips(Sources(spark, source_dir).trips))


def route_reachability(spark, source_dir, params=None) -> DataFrame:
    """Cities reachable from each city and the fewest legs needed."""
    return network.route_reachability(spark, _current_trips(Sources(spark, source_dir).trips))


def city_hub_rank(spark, source_dir, params=None) -> DataFrame:
    """Cities ranked by a damped random-walk score over flown routes."""
    return network.city_hub_rank(_current_trips(Sources(spark, source_dir).trips))


def rolling_active_customers(spark, source_dir, params=None,
                             store: TableStore | None = None) -> DataFrame:
    """Different customers over each trailing window of the daily table."""
    m = _m(spark, source_dir, params)
    return active_customers.refresh_active_customers(
        store or TableStore(spark, storage_root(spark)), m.orders_refined, m.params.spine_start,
        m.params.as_of, run_id_of(m.params.run_ts))


# Past and coming flights ---------------------------------------------------------------

def forward_order_book(spark, source_dir, params=None) -> DataFrame:
    """Orders and revenue already booked for coming flights, at each month start."""
    src, params = Sources(spark, source_dir), params or RunParams()
    return order_book.forward_order_book(src.bookings, src.trips, params.spine_start, params.as_of)


def trip_demand_forecast(spark, source_dir, params=None) -> DataFrame:
    """Seats that each coming trip will have sold in the end."""
    src = Sources(spark, source_dir)
    return demand.trip_demand_forecast(src.trips, src.bookings, (params or RunParams()).run_ts)


def reconcile_daily_revenue(spark, source_dir, params=None) -> DataFrame:
    """What became of every delivered booking and its price."""
    m = _m(spark, source_dir, params)
    return reconciliation.reconcile_daily_revenue(m.sources.bookings, m.current_trips,
                                                  m.params.spine_start, m.params.as_of)


def unify_customer_accounts(spark, source_dir, params=None,
                            store: TableStore | None = None) -> DataFrame:
    """Persons over all their accounts; the person of each customer is stored."""
    m = _m(spark, source_dir, params)
    store = store or TableStore(spark, storage_root(spark))
    store.write("person_of_customer", persons.person_of_customer(m.sources.customers),
                run_id_of(m.params.run_ts))
    return persons.person_totals(store.read("person_of_customer"), m.customer_aggregations)


# Learned models ------------------------------------------------------------------------

def customer_segments(spark, source_dir, params=None) -> DataFrame:
    """Customers grouped by spend, frequency, recency and cancellations."""
    m = _m(spark, source_dir, params)
    customers = _stored(TableStore(spark, storage_root(spark)), "customer_aggregations",
                        m.customer_aggregations, run_id_of(m.params.run_ts))
    return learning.customer_segments(customers, m.params.as_of)


def cancellation_risk_model(spark, source_dir, params=None) -> DataFrame:
    """Open orders scored with their learned probability of cancellation."""
    m = _m(spark, source_dir, params)
    features = learning.order_features(m.sources.bookings, m.current_bookings,
                                       m.trips_enriched, m.airplane_details)
    features = _stored(TableStore(spark, storage_root(spark)), "order_features", features,
                       run_id_of(m.params.run_ts))
    return learning.cancellation_risk(features, m.params.as_of)


def daily_revenue_forecast(spark, source_dir, params=None) -> DataFrame:
    """Daily revenue forecast for the 90 days from the run date."""
    m = _m(spark, source_dir, params)
    series = _stored(TableStore(spark, storage_root(spark)), "daily_aggregations",
                     m.daily_aggregations, run_id_of(m.params.run_ts))
    return learning.daily_revenue_forecast(spark, series, m.params.as_of,
                                           m.params.spine_start)
