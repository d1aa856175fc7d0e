"""Exact numbers of different customers over days, weeks, months and trailing windows.

Distinct counts of days can't be added up, but sets can be united. The customers
of each flight date are stored as bitmaps, one for every 32,768 neighbouring
ids. Any period's count comes from uniting its dates' bitmaps, and a change to
some dates needs only their orders: the others keep their bitmaps.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.plans.calendar import date_spine
from tarmac.sinks.bucketed_table import BucketedTable
from tarmac.sinks.table_store import TableStore

WINDOWS = (5, 7, 15, 30, 60, 90, 180, 365)

BITMAPS = "customers_by_flight_date"
COUNTS = "active_customers"


def customer_bitmaps(refined_orders: DataFrame) -> DataFrame:
    """``flight_date``, ``id_range`` and ``bitmap`` of the customers with orders on each date."""
    known = refined_orders.filter("flight_date IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy("flight_date", F.bitmap_bucket_number("customer_id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("bitmap"))


def customers_per_period(bitmaps: DataFrame, period: Column) -> DataFrame:
    """Different customers per ``period``, an expression of ``flight_date`` such as its week."""
    united = bitmaps.filter("bitmap IS NOT NULL").groupBy(period.alias("period"), "id_range").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"))
    return united.groupBy("period").agg(F.sum(F.bitmap_count("bitmap")).alias("customers"))


def trailing_counts(days: np.ndarray, windows=WINDOWS) -> dict[int, np.ndarray]:
    """Set bits of the united rows of ``days`` over each trailing window, at every day.

    Sets may be united twice, so a window of any length is two windows of the
    next smaller power of two, the later one ending at the day itself.
    """
    counts, span, united = {}, 1, days
    for n in sorted(windows):
        while 2 * span <= n:
            longer = united.copy()
            longer[span:] |= united[:-span]
            united, span = longer, 2 * span
        window = united.copy()
        if n > span:
            window[n - span:] |= united[:-(n - span)]
        counts[n] = np.bitwise_count(window).sum(axis=1, dtype=np.int64)
    return counts


def rolling_customers(bitmaps: DataFrame, start: dt.date, as_of: dt.date,
                      windows=WINDOWS) -> DataFrame:
    """Per date from ``start`` to the day before ``as_of``: customers over each trailing window.

    Ranges of ids are counted apart and added up. One range takes 4 KB a day, so
    a task holds a few megabytes however many orders there are.
    """
    n_days = (as_of - start).days
    names = [f"customers_last_{n}d" for n in windows]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.zeros((n_days, 512), np.uint64)
        for day, bitmap in zip(rows["day"], rows["bitmap"]):
            days[day] = np.frombuffer(bitmap, np.uint64)
        counts = trailing_counts(days, windows)
        return pd.DataFrame({"day": np.arange(n_days)} | {name: counts[n] for n, name in zip(windows, names)})

    day = F.datediff("flight_date", F.lit(start))
    counted = (bitmaps.filter(F.col("bitmap").isNotNull() & day.between(0, n_days - 1))
               .select("id_range", day.alias("day"), "bitmap").groupBy("id_range")
               .applyInPandas(count, "day int, " + ", ".join(f"{name} long" for name in names))
               .groupBy("day").agg(*[F.sum(name).alias(name) for name in names]))
    spine = date_spine(bitmaps.sparkSession, start, as_of, "aggregation_date")
    return (spine.withColumn("day", F.datediff("aggregation_date", F.lit(start)))
            .join(counted, "day", "left").fillna(0, names)
            .select("aggregation_date", *names).orderBy("aggregation_date"))


def refresh_active_customers(store: TableStore, refined_orders: DataFrame, start: dt.date,
                             as_of: dt.date, run_id: str, dates: DataFrame | None = None) -> DataFrame:
    """Bring the stored counts up to date and return them.

    ``dates`` (``flight_date``) are those whose orders changed; only their orders
    are read. Without it, or on the first run, all dates are built.
    """
    bitmaps = BucketedTable(store, BITMAPS, "flight_date")
    if dates is None or not bitmaps.exists():
        fresh = customer_bitmaps(refined_orders)
    else:
        # Dates are bounded by the calendar. One that lost all its customers
        # gets a row without a bitmap, which replaces its old ones.
        dates = dates.filter("flight_date IS NOT NULL").distinct()
        fresh = dates.join(customer_bitmaps(refined_orders.join(F.broadcast(dates), "flight_date", "left_semi")),
                           "flight_date", "left")
    if not store.committed_in(f"new_{BITMAPS}", run_id):
        store.write(f"new_{BITMAPS}", fresh, run_id)
    bitmaps.upsert(store.read(f"new_{BITMAPS}"), run_id)
    if not store.committed_in(COUNTS, run_id):
        store.write(COUNTS, rolling_customers(bitmaps.read(), start, as_of), run_id)
    return store.read(COUNTS).orderBy("aggregation_date")
