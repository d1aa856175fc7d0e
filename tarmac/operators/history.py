"""Change history from successive deliveries.

Each function orders a key's deliveries by ``loaded_at`` in a window
partitioned by the key, keeps the deliveries that change the tracked
attributes and links each kept row to the next. Keys hold few deliveries
each, so the per-key sort is small; rows are deduplicated before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as tf


def _changed(cols: list[str], w) -> F.Column:
    """TRUE for the first row of a key or when any column differs
    (NULL-safe) from the previous row."""
    first = F.lag(F.lit(True)).over(w).isNull()
    diffs = [tf.null_safe_differs(F.col(c), F.lag(c).over(w)) for c in cols]
    return first | reduce(lambda a, b: a | b, diffs)


def change_points(df: DataFrame, key: str, tracked: list[str],
                  order_col: str = "loaded_at") -> DataFrame:
    """Rows of ``df`` (distinct, non-NULL key) that start a new value of the
    ``tracked`` columns, in ``order_col`` order per key."""
    rows = df.filter(F.col(key).isNotNull()).distinct()
    tie = [c for c in rows.columns if c not in (key, order_col)]
    w = Window.partitionBy(key).orderBy(order_col, *tie)
    return rows.withColumn("_changed", _changed(tracked, w)).filter("_changed").drop("_changed")


def status_history(bookings: DataFrame) -> DataFrame:
    """One row per status change of an order: change number, previous and new
    status, when it changed and until when it held."""
    points = change_points(bookings.select("order_id", "loaded_at", "status"),
                           "order_id", ["status"])
    w = Window.partitionBy("order_id").orderBy("loaded_at", "status")
    return points.select(
        "order_id",
        F.row_number().over(w).alias("change_number"),
        F.lag("status").over(w).alias("previous_status"),
        "status",
        F.col("loaded_at").alias("changed_at"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )


CUSTOMER_ATTRIBUTES = ["name", "customer_group_id", "email", "phone_number"]


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every version of each customer's profile with its validity interval:
    a delivery that repeats the previous profile is not a new version."""
    points = change_points(customers.select("customer_id", *CUSTOMER_ATTRIBUTES, "loaded_at"),
                           "customer_id", CUSTOMER_ATTRIBUTES)
    w = Window.partitionBy("customer_id").orderBy("loaded_at", *CUSTOMER_ATTRIBUTES)
    valid_to = F.lead("loaded_at").over(w)
    return points.select(
        "customer_id", F.row_number().over(w).alias("version"), *CUSTOMER_ATTRIBUTES,
        F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


def merge_customer_versions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge new customer deliveries into a stored version history.

    For each customer with new rows, the open version and the new rows are
    replayed: a new profile closes the open version and appends a version;
    a repeated profile changes nothing. Closed versions and customers without
    new rows are kept as stored. New deliveries are expected to be later
    than the stored open version.
    """
    new = deliveries.select("customer_id", *CUSTOMER_ATTRIBUTES, "loaded_at") \
        .filter(F.col("customer_id").isNotNull()).distinct()
    touched = new.select("customer_id").distinct()
    open_versions = history.filter("is_current").join(touched, "customer_id", "left_semi")
    replay = open_versions.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("valid_from").alias("loaded_at"),
        (F.col("version") - 1).alias("_base")).unionByName(
        new.withColumn("_base", F.lit(None).cast("int")))
    points = change_points(replay.drop("_base"), "customer_id", CUSTOMER_ATTRIBUTES)
    base = open_versions.select("customer_id", (F.col("version") - 1).alias("_base"))
    w = Window.partitionBy("customer_id").orderBy("loaded_at", *CUSTOMER_ATTRIBUTES)
    valid_to = F.lead("loaded_at").over(w)
    replayed = (points.join(base, "customer_id", "left").select(
        "customer_id",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("version"),
        *CUSTOMER_ATTRIBUTES, F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")))
    kept = history.join(open_versions.select("customer_id", "version"),
                        ["customer_id", "version"], "left_anti")
    return kept.unionByName(replayed)


def schedule_changes(trips: DataFrame) -> DataFrame:
    """Every change of a trip's start or end time between successive
    distinct deliveries, with the shift of the departure in minutes."""
    rows = trips.filter(F.col("trip_id").isNotNull()).distinct()
    tie = [c for c in rows.columns if c not in ("trip_id", "loaded_at")]
    w = Window.partitionBy("trip_id").orderBy("loaded_at", *tie)
    prev_start = F.lag("start_timestamp").over(w)
    prev_end = F.lag("end_timestamp").over(w)
    with_prev = rows.select(
        "trip_id", F.col("loaded_at").alias("changed_at"),
        prev_start.alias("old_start"), F.col("start_timestamp").alias("new_start"),
        prev_end.alias("old_end"), F.col("end_timestamp").alias("new_end"),
        F.lag(F.lit(True)).over(w).alias("_has_prev"))
    changed = F.col("_has_prev") & (
        tf.null_safe_differs(F.col("new_start"), F.col("old_start"))
        | tf.null_safe_differs(F.col("new_end"), F.col("old_end")))
    return with_prev.filter(changed).select(
        "trip_id", "changed_at", "old_start", "new_start", "old_end", "new_end",
        tf.whole_minutes_between("new_start", "old_start").alias("shift_minutes"))


def status_timeline(bookings: DataFrame) -> DataFrame:
    """Per order and status it ever had: when it was first entered, how often,
    the whole seconds it held until the next delivery, and whether it is current.

    Exact copies count once. The time after an order's last delivery isn't
    counted. NULL is a status of its own.
    """
    # Copies follow each other in an order's sequence, so the one sort finds them; a
    # hash table of all deliveries that a task reads would find few and fill its memory.
    order = Window.partitionBy("order_id").orderBy("loaded_at", "status")
    is_copy = (F.lag("loaded_at").over(order).eqNullSafe(F.col("loaded_at"))
               & F.lag("status").over(order).eqNullSafe(F.col("status"))
               & (F.row_number().over(order) > 1))
    deliveries = bookings.select("order_id", "loaded_at", "status", is_copy.alias("is_copy")) \
        .filter(~F.col("is_copy"))
    following = F.lead("loaded_at").over(order)
    held = deliveries.select(
        "order_id", "status", "loaded_at",
        (F.row_number().over(order) == 1).alias("is_first"),
        (~F.lag("status").over(order).eqNullSafe(F.col("status"))).alias("changed"),
        (F.unix_micros(following) - F.unix_micros("loaded_at")).alias("micros"))
    return held.groupBy("order_id", "status").agg(
        F.min("loaded_at").alias("first_entered_at"),
        F.count_if(F.col("is_first") | F.col("changed")).alias("n_entries"),
        F.floor(F.coalesce(F.sum("micros"), F.lit(0)) / 1_000_000).cast("long")
         .alias("seconds_in_status"),
        F.bool_or(F.col("micros").isNull()).alias("is_current"))
