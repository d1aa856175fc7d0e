"""Reduce a delivery feed to each key's current row.

Sources are delivered again and again: exact copies, reloaded profiles,
rescheduled trips and orders whose status moved on. The current row of a key
is its latest delivery by ``loaded_at``.

The reduction keeps the first row per key by descending ``loaded_at``
(``row_number() == 1``). Spark plans it with a partial group limit before
the shuffle: every task first keeps one row per key, so a key that holds a
large share of all rows is reduced inside each task instead of landing whole
in one task. Because it is a window and not an aggregate over whole rows,
Catalyst still prunes the columns a consumer does not read down to the scan.

Differing rows of a key may share their ``loaded_at``. Such ties go by the columns
that decide dates and revenue, so that all jobs agree on these; jobs that read
whole rows anyway go on with the other columns (``tie_columns``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BOOKING_TIES = ("trip_id", "price", "status")
TRIP_TIES = ("start_timestamp",)


def tie_columns(df: DataFrame, key: str) -> tuple[str, ...]:
    """All columns of a feed but its key and load time, the deciding ones first."""
    others = [c for c in df.columns if c not in (key, "loaded_at")]
    return tuple(sorted(others, key=lambda c: c not in BOOKING_TIES + TRIP_TIES))


def latest_by_key(df: DataFrame, key: str, order_col: str = "loaded_at",
                  tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_col``.

    Ties go to the greatest ``tie_breakers``, from left to right. Columns and
    their order are kept as in ``df``.
    """
    order = [F.col(order_col).desc()] + [F.col(c).desc() for c in tie_breakers]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.filter(F.col(key).isNotNull())
            .withColumn("_latest", F.row_number().over(w))
            .filter(F.col("_latest") == 1).drop("_latest"))


def rows_as_of(df: DataFrame, cutoff: Column | object, order_col: str = "loaded_at") -> DataFrame:
    """Rows delivered at or before ``cutoff``."""
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return df.filter(F.col(order_col) <= bound)


def current_bookings(bookings: DataFrame) -> DataFrame:
    """Each order's latest delivery."""
    return latest_by_key(bookings, "order_id", tie_breakers=BOOKING_TIES)


def current_trips(trips: DataFrame) -> DataFrame:
    """Each trip's latest delivery; reschedules replace earlier schedules."""
    return latest_by_key(trips, "trip_id", tie_breakers=TRIP_TIES)


def current_customers(customers: DataFrame) -> DataFrame:
    """Each customer's latest delivery; reloaded contact data wins."""
    return latest_by_key(customers, "customer_id")
