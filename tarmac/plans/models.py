"""The eleven published models, wired from one set of sources.

``ModelSet`` builds each model lazily from the raw sources and the run
parameters and shares intermediate DataFrames (current rows, refined orders,
enriched trips) between the models that read them. Nothing is computed until
a caller writes or collects a model; a caller that materializes several
models stores the shared ones first (see ``tarmac.plans.runs``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

from tarmac.config import RunParams
from tarmac.plans import calendar, customers, daily, fleet, orders, trips
from tarmac.sources import Sources, current_bookings, current_customers, current_trips

MODEL_NAMES = (
    "orders_refined", "trips_enriched", "airplane_details", "date_dimension",
    "customer_aggregations", "daily_aggregations", "mart_orders", "mart_trips",
    "mart_airplanes", "mart_customer_aggregations", "mart_customer_groups",
)


class ModelSet:
    """Lazily built models over ``sources`` with ``params``."""

    def __init__(self, sources: Sources, params: RunParams | None = None):
        self.sources = sources
        self.params = params or RunParams()
        self.spark = sources.spark

    # Current rows -------------------------------------------------------
    @cached_property
    def current_bookings(self) -> DataFrame:
        return current_bookings(self.sources.bookings)

    @cached_property
    def current_trips(self) -> DataFrame:
        return current_trips(self.sources.trips)

    @cached_property
    def current_customers(self) -> DataFrame:
        return current_customers(self.sources.customers)

    # Models -------------------------------------------------------------
    @cached_property
    def orders_refined(self) -> DataFrame:
        return orders.orders_refined(self.current_bookings, self.current_trips,
                                     self.params.run_ts)

    @cached_property
    def trips_enriched(self) -> DataFrame:
        return trips.enrich_trips(self.current_trips, self.params.run_ts)

    @cached_property
    def airplane_details(self) -> DataFrame:
        return fleet.airplane_details(self.sources.airplanes, self.sources.airplane_models,
                                      self.params.run_ts)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return calendar.date_dimension(self.spark, self.params.spine_start, self.params.as_of)

    @cached_property
    def customer_aggregations(self) -> DataFrame:
        return customers.customer_aggregations(
            self.current_customers, self.orders_refined, self.params.as_of,
            self.params.run_ts)

    @cached_property
    def daily_aggregations(self) -> DataFrame:
        return daily.daily_aggregations(
            self.spark, self.trips_enriched, self.airplane_details, self.orders_refined,
            self.params.spine_start, self.params.as_of, self.params.run_ts)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return orders.mart_orders(self.orders_refined, self.params.run_ts)

    @cached_property
    def mart_trips(self) -> DataFrame:
        return trips.mart_trips(self.trips_enriched, self.params.run_ts)

    @cached_property
    def mart_airplanes(self) -> DataFrame:
        return fleet.mart_airplanes(self.airplane_details, self.params.run_ts)

    @cached_property
    def mart_customer_aggregations(self) -> DataFrame:
        return self.customer_aggregations.withColumn(
            "updated_at", tf.instant(self.params.run_ts))

    @cached_property
    def mart_customer_groups(self) -> DataFrame:
        return self.sources.customer_groups.select(
            "customer_group_id", "type", "name", "registry_number",
            tf.instant(self.params.run_ts).alias("updated_at"))

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)
