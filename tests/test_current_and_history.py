"""Current rows and change histories on made-up deliveries with copies,
NULL keys and ties."""

from __future__ import annotations

import datetime as dt

from tarmac.operators import history
from tarmac.sources import Sources, current_bookings
from tarmac.sources.current import latest_by_key

T1, T2, T3, T4 = (dt.datetime(2024, 1, d) for d in (1, 2, 3, 4))


def test_latest_delivery_wins_and_copies_count_once(spark):
    rows = [(1, "a", T1), (1, "b", T2), (1, "b", T2), (2, "c", T1), (None, "z", T4)]
    df = spark.createDataFrame(rows, "k long, v string, loaded_at timestamp")
    got = sorted(tuple(r) for r in latest_by_key(df, "k").collect())
    assert got == [(1, "b", T2), (2, "c", T1)]
    assert latest_by_key(df, "k").columns == ["k", "v", "loaded_at"]


def test_status_history(spark):
    rows = [(1, T1, "Booked"), (1, T2, "Booked"), (1, T3, "Cancelled"), (1, T3, "Cancelled"),
            (2, T1, None), (2, T2, "Booked"), (3, T1, "Finished"), (None, T1, "Booked")]
    df = spark.createDataFrame(rows, "order_id long, loaded_at timestamp, status string")
    got = sorted(tuple(r) for r in history.status_history(df).collect())
    assert got == [(1, 1, None, "Booked", T1, T3), (1, 2, "Booked", "Cancelled", T3, None),
                   (2, 1, None, None, T1, T2), (2, 2, None, "Booked", T2, None),
                   (3, 1, None, "Finished", T1, None)]


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, name string, customer_group_id long, "
                                       "email string, phone_number string, loaded_at timestamp")


def test_customer_versions_skip_repeated_profiles(spark):
    rows = [(1, "Ann", 1, "a@x", "1", T1), (1, "Ann", 1, "a@x", "1", T2),
            (1, "Ann", 1, "A@x", "1", T3), (1, "Ann", 1, "a@x", "1", T4),
            (2, None, None, None, None, T1), (2, None, None, None, None, T2)]
    got = sorted(tuple(r) for r in history.customer_versions(_customers(spark, rows)).collect())
    assert got == [(1, 1, "Ann", 1, "a@x", "1", T1, T3, False),
                   (1, 2, "Ann", 1, "A@x", "1", T3, T4, False),
                   (1, 3, "Ann", 1, "a@x", "1", T4, None, True),
                   (2, 1, None, None, None, None, T1, None, True)]


def test_merging_deliveries_equals_rebuilding_history(spark):
    old = [(1, "Ann", 1, "a@x", "1", T1), (2, "Bo", 2, "b@x", "2", T1),
           (3, "Cy", 3, "c@x", "3", T1)]
    new = [(1, "Ann", 1, "a@y", "1", T3), (2, "Bo", 2, "b@x", "2", T3),
           (1, "Ann", 1, "a@z", "1", T4), (4, "Di", 4, "d@x", "4", T2)]
    stored = history.customer_versions(_customers(spark, old))
    merged = history.merge_customer_versions(stored, _customers(spark, new))
    rebuilt = history.customer_versions(_customers(spark, old + new))
    assert sorted(tuple(r) for r in merged.collect()) == \
        sorted(tuple(r) for r in rebuilt.collect())


def test_schedule_changes(spark):
    s, e = dt.datetime(2024, 8, 1, 10), dt.datetime(2024, 8, 1, 12)
    later = dt.timedelta(minutes=90)
    rows = [(1, "A", "B", 1, s, e, T1), (1, "A", "B", 1, s, e, T1),
            (1, "a", "B", 1, s, e, T2), (1, "a", "B", 1, s + later, e + later, T3),
            (1, "a", "B", 1, s + later, None, T4), (2, "A", "B", 1, s, e, T1)]
    df = spark.createDataFrame(rows, "trip_id long, origin_city string, destination_city string, "
                                     "airplane_id long, start_timestamp timestamp, "
                                     "end_timestamp timestamp, loaded_at timestamp")
    got = sorted(tuple(r) for r in history.schedule_changes(df).collect())
    assert got == [(1, T3, s, s + later, e, e + later, 90),
                   (1, T4, s + later, s + later, e + later, None, 0)]


def test_a_larger_feed_gets_more_tasks(spark):
    # Made-up deliveries, with sizes that make this feed a large one.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    feed = spark.range(100_000).selectExpr(
        "xxhash64(id) AS order_id", "id AS trip_id", "1.5 AS price", "'Booked' AS status",
        "timestamp_seconds(id) AS loaded_at")
    Sources.from_frames(spark, {})  # sets how much one task reads
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        tasks = current_bookings(feed).rdd.getNumPartitions()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert tasks > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
