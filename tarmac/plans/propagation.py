"""Carry new deliveries from staging through the keyed models.

A run reads only the source rows delivered since the last run and adds the latest
of each key to the staging tables. These only grow: the models hold all that a later
run needs of earlier deliveries. From there it works along the keys that the new
rows can affect:

- trips with a new delivery;
- orders with a new delivery, and those of trips that moved to another date;
- customers with a new profile, and the old and new customers of changed orders.

Rows of these keys are rebuilt and compared with the stored ones, and only real
differences are written, so the stored tables always equal a full build.

Each step commits under the run's id. A stopped run is started again with its
``run_ts``: it covers the same deliveries and continues where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import RunParams
from tarmac.operators.changes import INSERTED, row_changes
from tarmac.plans import customers, orders, trips
from tarmac.schemas import KEYS
from tarmac.sinks.bucketed_table import DEFAULT_BUCKETS, BucketedTable
from tarmac.sinks.table_store import TableStore, run_id_of
from tarmac.sources import Sources
from tarmac.sources.current import latest_by_key, tie_columns

STAGED = ("customers", "trips", "bookings")
MODEL_KEYS = {"trips_enriched": "trip_id", "orders_refined": "order_id",
              "customer_aggregations": "customer_id"}
PROFILE = ("customer_id", "name", "customer_group_id", "email", "phone_number")

# What each run covered, and what it changed; the latter marks a run as finished.
WINDOWS = "staging_windows"
CHANGES = "staging_changes"


class StagedModels:
    """The staging tables and the three models of one table store."""

    def __init__(self, store: TableStore, n_buckets: int = DEFAULT_BUCKETS):
        self.store = store
        self._n_buckets = n_buckets

    def staging(self, source: str) -> DataFrame:
        """The latest delivery of each key in every run so far."""
        return self.store.read(f"staging_{source}")

    def model(self, name: str) -> BucketedTable:
        return BucketedTable(self.store, name, MODEL_KEYS[name], self._n_buckets)

    def update(self, sources: Sources, params: RunParams) -> DataFrame:
        """Bring the models up to date; returns every row that is new or differs.

        One row per table and key: ``table_name``, ``key_value``, ``change`` and
        ``changed_columns``. The first run loads everything. Rows without a key
        or load time are left out. When ``as_of`` moved on since the last run,
        the columns that depend on it are restated for all customers.
        """
        run_id = run_id_of(params.run_ts)
        if not self.store.committed_in(CHANGES, run_id):
            windows = self._windows(sources, params, run_id)
            new = {name: self._stage(sources.table(name), name, windows[name], run_id)
                   for name in STAGED}
            self._update_trips(new["trips"], params, run_id)
            self._update_orders(new["bookings"], params, run_id)
            self._update_customers(new["customers"], params, run_id, windows["customers"]["moved"])
            self.store.write(CHANGES, self._listed_changes(), run_id)
        return self.store.read(CHANGES)

    def _windows(self, sources: Sources, params: RunParams, run_id: str) -> dict[str, dict]:
        """Per source, the load times that this run covers: after ``since``, up to ``until``."""
        store = self.store
        if not store.committed_in(WINDOWS, run_id):
            last: dict[str, dict] = {}
            if store.exists(WINDOWS):
                stopped = store.latest_commit(WINDOWS)["run_id"]
                if not store.committed_in(CHANGES, stopped):
                    raise RuntimeError(f"run {stopped} has stopped part-way; finish it first")
                last = {r["source"]: r.asDict() for r in store.read(WINDOWS).collect()}
            parts = []
            for name in STAGED:
                since = last[name]["until"] if name in last else None
                found = _delivered(sources.table(name), since).agg(F.max("loaded_at").alias("until"))
                parts.append(found.select(
                    F.lit(name).alias("source"), F.lit(since).cast("long").alias("since"),
                    F.coalesce(F.unix_micros("until"), F.lit(since)).alias("until"),
                    F.lit(params.as_of).alias("as_of"),
                    F.lit(bool(last) and last[name]["as_of"] != params.as_of).alias("moved")))
            store.write(WINDOWS, reduce(DataFrame.unionByName, parts), run_id)
        return {r["source"]: r.asDict() for r in store.read(WINDOWS).collect()}

    def _stage(self, source: DataFrame, name: str, window: dict, run_id: str) -> DataFrame:
        """Add the latest new row of each key to a source's staging table; returns these rows."""
        table, staging = f"new_{name}", f"staging_{name}"
        if not self.store.committed_in(table, run_id):
            delivered = _delivered(source, window["since"], window["until"])
            self.store.write(table, latest_by_key(
                delivered, KEYS[name], tie_breakers=tie_columns(delivered, KEYS[name])), run_id)
        if not self.store.committed_in(staging, run_id):
            self.store.publish(staging, table, run_id, "append")
        return self.store.read(table)

    def _apply(self, name: str, rebuilt: DataFrame, run_id: str) -> None:
        """Store how rebuilt rows differ from the model's, then write those that do."""
        log, model = f"{name}_changes", self.model(name)
        if not self.store.committed_in(log, run_id):
            before = model.read() if model.exists() else rebuilt.limit(0)
            self.store.write(log, row_changes(before, rebuilt, MODEL_KEYS[name]), run_id)
        model.upsert(self.store.read(log).select("after.*"), run_id)

    def _update_trips(self, new_trips: DataFrame, params: RunParams, run_id: str) -> None:
        self._apply("trips_enriched", trips.enrich_trips(new_trips, params.run_ts), run_id)

    def _update_orders(self, new_orders: DataFrame, params: RunParams, run_id: str) -> None:
        affected, model = new_orders.drop("loaded_at"), self.model("orders_refined")
        if model.exists():
            moved = self.store.read("trips_enriched_changes").filter(
                (F.col("change") == INSERTED) | F.array_contains("changed_columns", "flight_date"))
            affected = affected.unionByName(
                model.read().select(*affected.columns)
                .join(moved.select(F.col("key_value").alias("trip_id")), "trip_id", "left_semi")
                .join(new_orders.select("order_id"), "order_id", "left_anti"))
        self._apply("orders_refined", orders.orders_refined(
            affected, self.model("trips_enriched").read(), params.run_ts), run_id)

    def _update_customers(self, new_customers: DataFrame, params: RunParams, run_id: str,
                          restate: bool) -> None:
        changed = self.store.read("orders_refined_changes")
        touched = (new_customers.select("customer_id")
                   .unionByName(changed.select("before.customer_id"))
                   .unionByName(changed.select("after.customer_id"))
                   .filter("customer_id IS NOT NULL").distinct())
        # Metrics first: the semi-join then meets one row per customer, or is
        # pushed below the aggregate where the touched ids are few.
        metrics = customers.customer_order_metrics(self.model("orders_refined").read()) \
            .join(touched, "customer_id", "left_semi")
        profiles, model = new_customers.select(*PROFILE), self.model("customer_aggregations")
        if model.exists():
            profiles = profiles.unionByName(
                model.read().select(*PROFILE).join(touched, "customer_id", "left_semi")
                .join(new_customers.select("customer_id"), "customer_id", "left_anti"))
        rebuilt = customers.customers_with_metrics(
            profiles, customers.classify_customers(metrics, params.as_of), params.as_of, params.run_ts)
        if restate:
            others = model.read().join(touched, "customer_id", "left_anti")
            rebuilt = rebuilt.unionByName(customers.restated(others, params.as_of, params.run_ts))
        self._apply("customer_aggregations", rebuilt, run_id)

    def _listed_changes(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            self.store.read(f"{name}_changes").select(
                F.lit(name).alias("table_name"), "key_value", "change", "changed_columns")
            for name in MODEL_KEYS])


def _delivered(source: DataFrame, since: int | None, until: int | None = None) -> DataFrame:
    """Rows loaded after ``since`` and up to ``until``, in microseconds since 1970."""
    loaded = F.col("loaded_at")
    if since is not None:
        source = source.filter(loaded > F.timestamp_micros(F.lit(since)))
    return source if until is None else source.filter(loaded <= F.timestamp_micros(F.lit(until)))
