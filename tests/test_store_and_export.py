"""The versioned table store and the monthly export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.sinks import export
from tarmac.sinks.table_store import TableStore


def test_versions_appends_and_runs(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.write("t", spark.createDataFrame([(1,), (2,)], "k long"), "run-1")
    store.append("t", spark.createDataFrame([(3,)], "k long"), "run-2")
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    assert store.row_count("t") == 3
    store.write("t", store.read("t").filter("k > 1"), "run-3")
    assert sorted(r.k for r in store.read("t").collect()) == [2, 3]
    assert sorted(r.k for r in store.read("t", before_run="run-3").collect()) == [1, 2, 3]
    assert store.committed_in("t", "run-2") and not store.committed_in("t", "run-4")
    reopened = TableStore(spark, scratch)
    assert sorted(r.k for r in reopened.read("t").collect()) == [2, 3]


def test_uncommitted_data_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "k long"), "run-1")
    # An attempt that wrote its data but died before committing.
    spark.createDataFrame([(9,)], "k long").write.parquet(
        f"{scratch}/t/data/version=000002-deadbeef0000")
    reopened = TableStore(spark, scratch)
    assert [r.k for r in reopened.read("t").collect()] == [1]
    reopened.write("t", spark.createDataFrame([(2,)], "k long"), "run-2")
    assert [r.k for r in TableStore(spark, scratch).read("t").collect()] == [2]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, flight_date date, price decimal(12,2)")


def test_export_replaces_only_the_chosen_months(spark, scratch):
    store = TableStore(spark, scratch)
    july, aug = dt.date(2024, 7, 3), dt.date(2024, 8, 4)
    export.export_by_flight_month(_orders(spark, [(1, july, Decimal("1")), (2, aug, Decimal("2")),
                                                  (3, None, None)]), store, "run-1")
    summary = {r.flight_month: (r.n_rows, r.revenue)
               for r in export.month_folder_summary(store).collect()}
    assert summary == {dt.date(2024, 7, 1): (1, Decimal("1.00")),
                       dt.date(2024, 8, 1): (1, Decimal("2.00")), None: (1, Decimal("0.00"))}
    export.export_by_flight_month(_orders(spark, [(4, aug, Decimal("5"))]), store, "run-2",
                                  months=[dt.date(2024, 8, 1)])
    rows = {r.order_id: r.flight_month for r in store.read(export.EXPORT_TABLE).collect()}
    assert rows == {1: dt.date(2024, 7, 1), 3: None, 4: dt.date(2024, 8, 1)}
    pruned = store.read(export.EXPORT_TABLE).filter(F.col("flight_month") == dt.date(2024, 7, 1))
    assert "PartitionFilters: [isnotnull(flight_month" in \
        pruned._jdf.queryExecution().executedPlan().toString()
