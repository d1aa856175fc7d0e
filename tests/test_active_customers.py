"""Exact distinct customers from bitmaps, also after changes to some dates.

The orders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.plans import active_customers
from tarmac.sinks.table_store import TableStore

START = dt.date(2025, 1, 1)
AS_OF = START + dt.timedelta(days=50)
IDS = [1, 2, 32_767, 32_768, 32_769, 7_000_000_001, 7_000_000_002, None]


def made_up_orders(seed, count):
    source = random.Random(seed)
    return [(START + dt.timedelta(days=source.randrange(-3, 53)), source.choice(IDS)) for _ in range(count)]


def expected(orders):
    table = {}
    for k in range(50):
        day = START + dt.timedelta(days=k)
        table[day] = tuple(len({c for d, c in orders if c and d >= START
                                and day - dt.timedelta(days=n) < d <= day})
                           for n in active_customers.WINDOWS)
    return table


def test_trailing_counts_of_every_length():
    days = np.random.default_rng(1).integers(0, 16, (40, 2)).astype(np.uint64)
    counts = active_customers.trailing_counts(days, range(1, 41))
    for n in range(1, 41):
        for day in range(40):
            united = np.bitwise_or.reduce(days[max(0, day - n + 1):day + 1])
            assert counts[n][day] == np.bitwise_count(united).sum()


def test_changed_dates_are_recounted_from_their_own_orders(spark, scratch):
    schema = "flight_date date, customer_id long"
    store, orders = TableStore(spark, scratch), made_up_orders(2, 60)
    first = active_customers.refresh_active_customers(
        store, spark.createDataFrame(orders, schema), START, AS_OF, "run-1")
    assert {r[0]: tuple(r)[1:] for r in first.collect()} == expected(orders)

    # One date loses all its orders and another gains some.
    emptied, grown = sorted({d for d, _ in orders if START <= d < AS_OF})[:2]
    orders = [o for o in orders if o[0] != emptied] + [(grown, c) for c in IDS]
    changed = spark.createDataFrame([(emptied,), (grown,), (grown,), (None,)], "flight_date date")
    only_these = spark.createDataFrame([o for o in orders if o[0] == grown], schema)
    second = active_customers.refresh_active_customers(store, only_these, START, AS_OF, "run-2", changed)
    assert {r[0]: tuple(r)[1:] for r in second.collect()} == expected(orders)

    bitmaps = active_customers.customer_bitmaps(spark.createDataFrame(orders, schema))
    weekly = active_customers.customers_per_period(bitmaps, tf.week_start("flight_date"))
    direct = (spark.createDataFrame(orders, schema).groupBy(tf.week_start("flight_date"))
              .agg(F.countDistinct("customer_id")).collect())
    assert dict(weekly.collect()) == {week: n for week, n in direct if n}
