"""Export refined orders into one folder per flight month.

The export is a stored table partitioned by ``flight_month`` (first day of
the flight month; orders without a flight date share one folder), so
readers prune by month. Each export commits a new version: the months being
rewritten come from the new rows, the other months are carried over from
the previous version, and readers switch to the new version only once it is
committed, so a rewritten month is replaced atomically and nothing is
deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.sinks.table_store import TableStore

EXPORT_TABLE = "orders_by_flight_month"


def with_flight_month(refined: DataFrame) -> DataFrame:
    return refined.withColumn("flight_month", tf.month_start("flight_date"))


def export_by_flight_month(refined: DataFrame, store: TableStore, run_id: str,
                           months: Sequence[dt.date | None] | None = None) -> int:
    """Write the export as a new committed version; with ``months``, only
    those months are rewritten from ``refined`` (``None`` in the list stands
    for the folder of orders without a flight date). Rows are clustered by
    month before the write so that each month is written by few tasks."""
    fresh = with_flight_month(refined)
    if months is not None and store.exists(EXPORT_TABLE):
        dated = [m for m in months if m is not None]
        chosen = F.col("flight_month").isin(dated) if dated else F.lit(False)
        if None in months:
            chosen = chosen | F.col("flight_month").isNull()
        chosen = F.coalesce(chosen, F.lit(False))
        kept = store.read(EXPORT_TABLE).filter(~chosen)
        fresh = kept.unionByName(fresh.filter(chosen).select(*kept.columns))
    return store.write(EXPORT_TABLE, fresh.hint("rebalance", "flight_month"), run_id,
                       partition_by=["flight_month"])


def month_folder_summary(store: TableStore) -> DataFrame:
    """Rows and revenue per month folder, read back from the export."""
    return (store.read(EXPORT_TABLE).groupBy("flight_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
        .alias("revenue")))
