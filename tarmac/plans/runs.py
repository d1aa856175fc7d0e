"""Scheduled runs: the full build and the incremental cycle.

Both store every model in a ``TableStore`` in dependency order; a model is
read back from its stored version by the models that depend on it, which
cuts the lineage between steps and lets each step restart from storage.
Every step commits under the run's id (its ``run_ts``), so restarting a
stopped run skips the tables it already stored and a finished run started
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

from tarmac.config import RunParams
from tarmac.operators.quality import key_report
from tarmac.operators.upsert import high_water_mark
from tarmac.plans import calendar, customers, daily, fleet, incremental, orders, trips
from tarmac.plans.models import MODEL_NAMES
from tarmac.plans.quality import source_quality_report
from tarmac.sinks.table_store import TableStore, run_id_of
from tarmac.sources import Sources, current_bookings, current_customers, current_trips

# Each model and the stored models it reads.
DEPENDENCIES = {
    "orders_refined": (),
    "trips_enriched": (),
    "airplane_details": (),
    "date_dimension": (),
    "customer_aggregations": ("orders_refined",),
    "daily_aggregations": ("trips_enriched", "airplane_details", "orders_refined",
                           "date_dimension"),
    "mart_orders": ("orders_refined",),
    "mart_trips": ("trips_enriched",),
    "mart_airplanes": ("airplane_details",),
    "mart_customer_aggregations": ("customer_aggregations",),
    "mart_customer_groups": (),
}

QUALITY_TABLE = "source_quality_report"


class ModelFailed(RuntimeError):
    """Raised after a run in which some models failed or were skipped."""


def _full_builders(sources: Sources, store: TableStore,
                   params: RunParams) -> dict[str, Callable[[], DataFrame]]:
    spark, p = sources.spark, params
    return {
        "orders_refined": lambda: orders.orders_refined(
            current_bookings(sources.bookings), current_trips(sources.trips), p.run_ts),
        "trips_enriched": lambda: trips.enrich_trips(current_trips(sources.trips), p.run_ts),
        "airplane_details": lambda: fleet.airplane_details(
            sources.airplanes, sources.airplane_models, p.run_ts),
        "date_dimension": lambda: calendar.date_dimension(spark, p.spine_start, p.as_of),
        "customer_aggregations": lambda: customers.customer_aggregations(
            current_customers(sources.customers), store.read("orders_refined"), p.as_of,
            p.run_ts),
        "daily_aggregations": lambda: daily.daily_aggregations(
            spark, store.read("trips_enriched"), store.read("airplane_details"),
            store.read("orders_refined"), p.spine_start, p.as_of, p.run_ts),
        "mart_orders": lambda: orders.mart_orders(store.read("orders_refined"), p.run_ts),
        "mart_trips": lambda: trips.mart_trips(store.read("trips_enriched"), p.run_ts),
        "mart_airplanes": lambda: fleet.mart_airplanes(store.read("airplane_details"),
                                                       p.run_ts),
        "mart_customer_aggregations": lambda: store.read("customer_aggregations").withColumn(
            "updated_at", tf.instant(p.run_ts)),
        "mart_customer_groups": lambda: sources.customer_groups.select(
            "customer_group_id", "type", "name", "registry_number",
            tf.instant(p.run_ts).alias("updated_at")),
    }


def _run_steps(store: TableStore, run_id: str, builders: dict[str, Callable[[], DataFrame]],
               on_stored: Callable[[str], None] | None) -> None:
    """Store each model in order; a failed model stops its dependants, the
    others still run. Models already stored by this run are skipped."""
    failed: dict[str, str] = {}
    for name in MODEL_NAMES:
        blocked = [d for d in DEPENDENCIES[name] if d in failed]
        if blocked:
            failed[name] = f"depends on failed {', '.join(blocked)}"
            continue
        if store.committed_in(name, run_id):
            continue
        try:
            store.write(name, builders[name](), run_id)
        except Exception as exc:  # a failed model must not stop independent ones
            failed[name] = f"{type(exc).__name__}: {exc}"
            continue
        if on_stored is not None:
            on_stored(name)
    if failed:
        detail = "; ".join(f"{k}: {v}" for k, v in failed.items())
        raise ModelFailed(f"models not stored: {detail}")


def run_full_build(sources: Sources, store: TableStore, params: RunParams,
                   on_stored: Callable[[str], None] | None = None) -> DataFrame:
    """Run the source tests, then build and store all eleven models in
    dependency order. Returns ``(table_name, row_count)`` per model."""
    run_id = run_id_of(params.run_ts)
    if not store.committed_in(QUALITY_TABLE, run_id):
        store.write(QUALITY_TABLE, source_quality_report(sources), run_id)
    _run_steps(store, run_id, _full_builders(sources, store, params), on_stored)
    return store.summary(list(MODEL_NAMES))


# Audited publishing ----------------------------------------------------------------

# The key that each model's rows must be unique by.
MODEL_KEYS = {
    "orders_refined": "order_id", "mart_orders": "order_id",
    "trips_enriched": "trip_id", "mart_trips": "trip_id",
    "airplane_details": "airplane_id", "mart_airplanes": "airplane_id",
    "customer_aggregations": "customer_id", "mart_customer_aggregations": "customer_id",
    "mart_customer_groups": "customer_group_id",
    "date_dimension": "date", "daily_aggregations": "aggregation_date",
}

AUDIT_TABLE = "model_audit"
_AUDIT = ("table_name string, row_count bigint, null_keys bigint, repeated_keys bigint, "
          "passed boolean, published boolean")


def staged_name(model: str) -> str:
    """The table that holds a model until it may be published."""
    return f"unpublished_{model}"


class _StagedStore(TableStore):
    """The same store, each model's name standing for its unpublished table."""

    def read(self, name: str, before_run: str | None = None) -> DataFrame:
        return super().read(staged_name(name), before_run)

    def write(self, name: str, df: DataFrame, run_id: str, partition_by=None) -> int:
        return super().write(staged_name(name), df, run_id, partition_by)

    def committed_in(self, name: str, run_id: str) -> bool:
        return super().committed_in(staged_name(name), run_id)


def audit_and_publish(sources: Sources, store: TableStore, params: RunParams,
                      on_stored: Callable[[str], None] | None = None) -> DataFrame:
    """Build all models aside, test their keys and publish those that may be.

    A model passes if no key is NULL or repeated. It is published if it passes
    and all models it reads are published; readers of the others keep the last
    published version. Every model is built and tested whatever became of the
    ones before it; one that could not be built counts as not passed and has
    NULL counts. Returns the stored report, one row per model.
    """
    run_id = run_id_of(params.run_ts)
    if store.committed_in(AUDIT_TABLE, run_id):
        return store.read(AUDIT_TABLE)
    staged = _StagedStore(sources.spark, store.root)
    try:
        _run_steps(staged, run_id, _full_builders(sources, staged, params), on_stored)
    except ModelFailed:
        pass  # the report names the models that are missing
    store.refresh()
    built = [name for name in MODEL_NAMES if staged.committed_in(name, run_id)]
    tested = reduce(DataFrame.unionByName, [
        key_report(staged.read(name), MODEL_KEYS[name]).select(F.lit(name).alias("name"), "*")
        for name in built]).collect() if built else []
    counts = {r["name"]: r[1:] for r in tested}
    report: dict[str, tuple] = {}
    for name in MODEL_NAMES:
        rows, nulls, repeated = counts.get(name, (None, None, None))
        passed = rows is not None and not nulls and not repeated
        published = passed and all(report[read][-1] for read in DEPENDENCIES[name])
        report[name] = (name, rows, nulls, repeated, passed, published)
        if published and not store.committed_in(name, run_id):
            store.publish(name, staged_name(name), run_id)
    store.write(AUDIT_TABLE, sources.spark.createDataFrame(list(report.values()), _AUDIT), run_id)
    return store.read(AUDIT_TABLE)


def _cycle_builders(sources: Sources, store: TableStore,
                    params: RunParams) -> dict[str, Callable[[], DataFrame]]:
    builders = _full_builders(sources, store, params)

    def stored(name):
        return store.read(name) if store.exists(name) else None

    builders.update({
        "orders_refined": lambda: incremental.refresh_orders_refined(
            stored("orders_refined"), sources, params),
        "trips_enriched": lambda: incremental.refresh_trips_enriched(
            stored("trips_enriched"), sources, params),
        "customer_aggregations": lambda: incremental.refresh_customer_aggregations(
            stored("customer_aggregations"), store.read("orders_refined"), sources, params),
        "mart_orders": lambda: incremental.refresh_mart_orders(
            stored("mart_orders"), store.read("orders_refined"), params),
        "mart_trips": lambda: incremental.refresh_mart_trips(
            stored("mart_trips"), store.read("trips_enriched"), params),
    })
    return builders


# Refreshes first, then the rebuilt tables and marts.
CYCLE_ORDER = ("orders_refined", "trips_enriched", "customer_aggregations", "mart_orders",
               "mart_trips", "airplane_details", "date_dimension", "daily_aggregations",
               "mart_airplanes", "mart_customer_aggregations", "mart_customer_groups")


def check_run_is_later(store: TableStore, params: RunParams, run_id: str) -> None:
    """A cycle's ``run_ts`` must exceed every stored ``updated_at``, except in
    tables this run already stored (a restarted cycle)."""
    for name in MODEL_NAMES:
        if name == "date_dimension" or not store.exists(name) or \
                store.committed_in(name, run_id):
            continue
        mark = high_water_mark(store.read(name))
        if mark is not None and mark.replace(tzinfo=None) >= params.run_ts:
            raise ValueError(f"run_ts {params.run_ts} is not after {name}'s mark {mark}")


def run_incremental_cycle(sources: Sources, store: TableStore, params: RunParams,
                          on_stored: Callable[[str], None] | None = None) -> DataFrame:
    """Refresh the incremental models, rebuild the table models and marts,
    and report ``(table_name, row_count, rows_stamped)`` per table."""
    run_id = run_id_of(params.run_ts)
    check_run_is_later(store, params, run_id)
    builders = _cycle_builders(sources, store, params)
    failed: dict[str, str] = {}
    for name in CYCLE_ORDER:
        blocked = [d for d in DEPENDENCIES[name] if d in failed]
        if blocked:
            failed[name] = "dependency failed"
            continue
        if store.committed_in(name, run_id):
            continue
        try:
            store.write(name, builders[name](), run_id)
        except Exception as exc:  # a failed model must not stop independent ones
            failed[name] = f"{type(exc).__name__}: {exc}"
            continue
        if on_stored is not None:
            on_stored(name)
    if failed:
        raise ModelFailed("; ".join(f"{k}: {v}" for k, v in failed.items()))
    return cycle_report(store, params)


def cycle_report(store: TableStore, params: RunParams) -> DataFrame:
    """Rows and rows stamped with ``run_ts`` in each stored model."""
    stamp = tf.instant(params.run_ts)
    parts = []
    for name in MODEL_NAMES:
        table = store.read(name)
        stamped = (F.count_if(F.col("updated_at") == stamp) if "updated_at" in table.columns
                   else F.lit(0))
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count"),
                               stamped.cast("long").alias("rows_stamped"))
                     .select(F.lit(name).alias("table_name"), "row_count", "rows_stamped"))
    return reduce(DataFrame.unionByName, parts)
