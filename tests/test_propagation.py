"""Bucketed upserts, row comparison and change propagation from staging.

The deliveries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from tarmac.config import RunParams
from tarmac.operators.changes import row_changes
from tarmac.plans.models import ModelSet
from tarmac.plans.propagation import MODEL_KEYS, StagedModels
from tarmac.sinks.bucketed_table import BucketedTable
from tarmac.sinks.table_store import TableStore
from tarmac.sources import Sources
from tests.frames import assert_same_rows, spark_rows
from tests.scenario import AS_OF, START, base_rows, sources_from, ts

PARAMS = RunParams(as_of=AS_OF, run_ts=dt.datetime(2024, 8, 10), spine_start=START)
LATER = ts(9, 1)


def later(params, hours):
    return replace(params, run_ts=params.run_ts + dt.timedelta(hours=hours))


def test_upsert_rewrites_only_the_touched_buckets(spark, scratch):
    table = BucketedTable(TableStore(spark, scratch), "t", "k", n_buckets=16)
    table.upsert(spark.range(200).selectExpr("id AS k", "'old' AS v"), "run-1")
    before, files = table.live_folders(), set(table.read().inputFiles())
    touched = table.upsert(spark.createDataFrame([(3, "new"), (500, "new")], "k long, v string"), "run-2")
    after = table.live_folders()
    assert 1 <= len(touched) <= 2
    assert {b for b in after if after[b] != before[b]} == set(touched)
    kept = files & set(table.read().inputFiles())
    assert len(kept) == sum(f.split("_bucket=")[1].split("/")[0] not in map(str, touched) for f in files)
    assert {r.k: r.v for r in table.read().collect()} == \
        {k: "old" for k in range(200)} | {3: "new", 500: "new"}
    near = spark.createDataFrame([(3,)], "k long")
    assert 3 in {r.k for r in table.read(near).collect()} and table.read(near).count() < 50


def test_empty_and_repeated_upserts_commit_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    table = BucketedTable(store, "t", "k", n_buckets=4)
    none = spark.createDataFrame([], "k long, v string")
    table.upsert(none, "run-1")
    assert table.read().count() == 0 and table.read().columns == ["k", "v"]
    assert table.upsert(none, "run-2") == [] and not store.committed_in(table.live_list, "run-2")
    row = spark.createDataFrame([(None, "x"), (1, "y")], "k long, v string")
    assert table.upsert(row, "run-3") and table.upsert(row.filter("k = 1"), "run-3") == []
    assert table.read().count() == 2


def test_row_changes_compare_null_and_text_exactly(spark):
    schema = "id long, b string, a double, updated_at int"
    before = spark.createDataFrame([(1, "x", 1.0, 1), (2, None, None, 1), (3, "x", None, 1), (4, "x", 1.0, 1)],
                                   schema)
    after = spark.createDataFrame([(1, "x", 1.0, 2), (2, None, None, 2), (3, "X", 0.0, 2), (5, None, None, 2)],
                                  schema)
    rows = {r.key_value: r for r in row_changes(before, after, "id").collect()}
    assert {k: (r.change, r.changed_columns) for k, r in rows.items()} == {
        3: ("updated", ["a", "b"]), 5: ("inserted", [])}
    assert rows[3].before.b == "x" and rows[3].after.b == "X" and rows[5].before is None


def equals_full_build(staged, sources, params):
    models = ModelSet(sources, params)
    for name in MODEL_KEYS:
        assert_same_rows(spark_rows(staged.model(name).read().drop("updated_at")),
                         spark_rows(models.model(name).drop("updated_at")), name)


def test_new_deliveries_reach_every_affected_row(spark, scratch):
    rows = base_rows()
    staged = StagedModels(TableStore(spark, scratch), n_buckets=4)
    first = staged.update(sources_from(spark, rows), PARAMS).collect()
    assert {r.change for r in first} == {"inserted"} and len(first) == 4 + 5 + 3
    equals_full_build(staged, sources_from(spark, rows), PARAMS)

    rows["trips"] += [(3, "B", "A", 2, ts(5, 19), ts(5, 22), LATER),    # moved by two days
                      (4, "A", "C", 3, ts(10, 12), ts(10, 13), LATER),  # delivered again as it was
                      (99, "C", "A", 1, ts(8, 6), ts(8, 7), LATER)]     # known late; order 5 is on it
    rows["bookings"] += [(1, 3, 1, Decimal("100"), "12A", "Finished", LATER),  # now customer 3's
                         (2, 2, 1, Decimal("50"), "1B", "Cancelled", LATER)]
    rows["customers"] += [(2, "Bo", 1, None, "555-2", LATER)]
    sources = sources_from(spark, rows)
    changes = staged.update(sources, later(PARAMS, 1)).collect()
    assert {(r.table_name, r.key_value): (r.change, r.changed_columns) for r in changes} == {
        # From Saturday to Monday.
        ("trips_enriched", 3): ("updated", ["day_of_week", "end_timestamp", "flight_date", "is_weekend",
                                            "start_timestamp"]),
        ("trips_enriched", 99): ("inserted", []),
        ("orders_refined", 1): ("updated", ["customer_id"]),
        ("orders_refined", 3): ("updated", ["flight_date"]),
        ("orders_refined", 5): ("updated", ["flight_date"]),
        ("customer_aggregations", 1): ("updated", [
            "avg_booking_value", "first_flight_date", "total_bookings", "total_spent"]),
        ("customer_aggregations", 2): ("updated", ["days_since_last_booking", "email", "last_flight_date"]),
        ("customer_aggregations", 3): ("updated", [
            "avg_booking_value", "days_since_last_booking", "first_flight_date", "last_flight_date",
            "total_bookings", "total_spent"]),
    }
    equals_full_build(staged, sources, PARAMS)

    live = {name: staged.model(name).live_folders() for name in MODEL_KEYS}
    assert staged.update(sources, later(PARAMS, 2)).count() == 0
    assert live == {name: staged.model(name).live_folders() for name in MODEL_KEYS}

    # Without new rows a later date still moves recency and tiers.
    moved = replace(later(PARAMS, 3), as_of=dt.date(2025, 3, 1))
    assert {r.table_name for r in staged.update(sources, moved).collect()} == {"customer_aggregations"}
    equals_full_build(staged, sources, moved)


def test_stopped_run_continues_and_loses_nothing(spark, scratch, monkeypatch):
    rows = base_rows()
    store = TableStore(spark, scratch)
    staged = StagedModels(store, n_buckets=4)
    staged.update(sources_from(spark, rows), PARAMS)
    rows["bookings"] += [(1, 3, 1, Decimal("100"), "12A", "Finished", LATER)]
    run = later(PARAMS, 1)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(StagedModels, "_update_customers", stop)
        with pytest.raises(InterruptedError):
            staged.update(sources_from(spark, rows), run)
    rows["bookings"] += [(2, 3, 1, Decimal("50"), "1B", "Booked", LATER + dt.timedelta(hours=1))]
    sources = sources_from(spark, rows)
    with pytest.raises(RuntimeError, match="stopped part-way"):
        StagedModels(TableStore(spark, scratch)).update(sources, later(PARAMS, 2))
    resumed = StagedModels(TableStore(spark, scratch))
    changed = {(r.table_name, r.key_value) for r in resumed.update(sources, run).collect()}
    assert changed == {("orders_refined", 1), ("customer_aggregations", 1), ("customer_aggregations", 3)}
    resumed.update(sources, later(PARAMS, 2))
    equals_full_build(resumed, sources, PARAMS)


def test_staging_grows_by_the_new_rows_alone(spark, scratch):
    rows = base_rows()
    store = TableStore(spark, scratch)
    staged = StagedModels(store, n_buckets=4)
    staged.update(sources_from(spark, rows), PARAMS)
    before = set(staged.staging("bookings").inputFiles())
    rows["bookings"] += [(1, 3, 1, Decimal("100"), "12A", "Finished", LATER)]
    staged.update(sources_from(spark, rows), later(PARAMS, 1))
    assert before < set(staged.staging("bookings").inputFiles())
    assert [c["row_count"] for c in store.commits("staging_bookings")][1:] == [1]


def test_later_deliveries_equal_a_full_build(spark, sf0001, scratch):
    staged = StagedModels(TableStore(spark, scratch), n_buckets=4)
    sources, params = Sources(spark, sf0001), RunParams()
    before = sources.loaded_until(dt.datetime(2026, 3, 1))
    staged.update(before, replace(params, run_ts=dt.datetime(2026, 3, 1)))
    changes = staged.update(sources, params)
    equals_full_build(staged, sources, params)
    old, new = ModelSet(before, params), ModelSet(sources, params)
    expected = []
    for name, key in MODEL_KEYS.items():
        differing = row_changes(old.model(name), new.model(name), key)
        expected += [(name, *row) for row in spark_rows(
            differing.select("key_value", "change", "changed_columns"))]
    assert_same_rows(spark_rows(changes), expected)
