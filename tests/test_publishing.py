"""Models are published only when they and all that they read are sound.

The deliveries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from tarmac.config import RunParams
from tarmac.operators.quality import key_report
from tarmac.plans import runs
from tarmac.plans.models import MODEL_NAMES
from tarmac.sinks.table_store import TableStore
from tests.scenario import AS_OF, LOADED, START, base_rows, sources_from

PARAMS = RunParams(as_of=AS_OF, run_ts=dt.datetime(2024, 8, 10), spine_start=START)


def test_key_report_counts_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(k,) for k in (1, 2, 2, 3, 3, 3, None, None)], "k long")
    assert tuple(key_report(rows, "k").first()) == (8, 2, 2)
    assert tuple(key_report(rows.limit(0), "k").first()) == (0, 0, 0)


def test_readers_of_a_failed_model_keep_the_version_before(spark, scratch):
    store, rows = TableStore(spark, scratch), base_rows()
    first = runs.audit_and_publish(sources_from(spark, rows), store, PARAMS).collect()
    assert {r.table_name for r in first} == set(MODEL_NAMES) and all(r.published for r in first)

    # A second specification of one model doubles its airplane, and a new customer shows what is current.
    rows["airplane_models"] += [("Boeing", "M1", 210, 80000, 5000, "Turbofan", LOADED)]
    rows["customers"] += [(4, "Di", None, None, None, LOADED)]
    built: list[str] = []
    run = replace(PARAMS, run_ts=dt.datetime(2024, 8, 11))
    report = {r.table_name: r for r in runs.audit_and_publish(
        sources_from(spark, rows), store, run, on_stored=built.append).collect()}
    assert set(built) == set(MODEL_NAMES)
    assert tuple(report["airplane_details"])[1:] == (4, 0, 1, False, False)
    assert tuple(report["daily_aggregations"])[1:] == (9, 0, 0, True, False)
    assert {n for n, r in report.items() if not r.published} == {
        "airplane_details", "mart_airplanes", "daily_aggregations"}
    for reader in (store, TableStore(spark, scratch)):
        assert reader.read("airplane_details").count() == reader.read("mart_airplanes").count() == 3
        assert reader.read("mart_customer_aggregations").count() == 4
        assert reader.latest_commit("daily_aggregations")["run_id"] == PARAMS.run_ts.isoformat()

    built.clear()
    runs.audit_and_publish(sources_from(spark, rows), store, run, on_stored=built.append)
    assert built == []


def test_a_model_that_cannot_be_built_stops_only_its_readers(spark, scratch, monkeypatch):
    def fail(*args):
        raise ValueError("no trips today")

    monkeypatch.setattr(runs.trips, "enrich_trips", fail)
    store = TableStore(spark, scratch)
    report = {r.table_name: r for r in runs.audit_and_publish(
        sources_from(spark, base_rows()), store, PARAMS).collect()}
    assert tuple(report["trips_enriched"])[1:] == (None, None, None, False, False)
    assert {n for n, r in report.items() if not r.published} == {
        "trips_enriched", "mart_trips", "daily_aggregations"}
    assert not store.exists("mart_trips") and store.exists("mart_orders")
