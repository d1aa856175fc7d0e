"""Jobs that go over their input several times build it once and read it back, and
wide aggregates keep what a task holds small."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac import jobs
from tarmac.operators import history
from tarmac.session import TASK_SIZE_CONF, apply_required_conf
from tarmac.sinks.table_store import TableStore


@pytest.mark.parametrize("job, stored", [
    (jobs.cancellation_risk_model, "order_features"),
    (jobs.customer_segments, "customer_aggregations"),
])
def test_models_are_learned_from_stored_features(spark, sf0001, job, stored):
    files = job(spark, sf0001).inputFiles()
    assert files and all(f"/{stored}/data/" in name for name in files)


def test_quarantine_reads_the_deliveries_once(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    bad = jobs.quarantine_invalid_bookings(spark, sf0001, store=store)
    assert store.row_count("bookings_checked") == bad.count() + store.row_count("bookings_valid")


def test_status_timeline_shuffles_once_and_skips_copies(spark):
    t1, t2 = dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 2)
    rows = [(1, t1, None), (1, t1, None), (1, t2, "Booked"), (1, t2, "Booked")]
    timeline = history.status_timeline(
        spark.createDataFrame(rows, "order_id long, loaded_at timestamp, status string"))
    assert {tuple(r)[1:] for r in timeline.collect()} == {
        (None, t1, 1, 86400, False), ("Booked", t2, 1, 0, True)}
    plan = timeline._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") + plan.count("SortAggregate") <= 2


def test_task_sizes_are_set_only_where_the_session_leaves_them_open(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "64m")
    apply_required_conf(spark)
    assert spark.conf.get(key) == "64m"
    spark.conf.unset(key)
    apply_required_conf(spark)
    assert spark.conf.get(key) == TASK_SIZE_CONF[key]
    if before is not None:
        spark.conf.set(key, before)
