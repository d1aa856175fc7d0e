"""The declared source assertions and the data-quality reports.

The 24 assertions are declared as data below. Row-level assertions of one
table are evaluated together in a single aggregate over that table, and each
uniqueness assertion is one grouped count, so a report costs one scan per
table plus one shuffle per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.operators import quality as q
from tarmac.sources import Sources, current_bookings, current_customers, current_trips

ACCEPTED_STATUSES = ("Booked", "Finished", "Cancelled")

# The declared source assertions: (table, column, check, arguments).
SOURCE_ASSERTIONS = [
    ("customers", "customer_id", "unique", {}),
    ("customers", "customer_id", "not_null", {}),
    ("customer_groups", "customer_group_id", "unique", {}),
    ("customer_groups", "customer_group_id", "not_null", {}),
    ("airplanes", "airplane_id", "unique", {}),
    ("airplanes", "airplane_id", "not_null", {}),
    ("airplane_models", "manufacturer", "not_null", {}),
    ("airplane_models", "airplane_model", "not_null", {}),
    ("airplane_models", "max_seats", "not_null", {}),
    ("airplane_models", "max_seats", "accepted_range", {"min_value": 1}),
    ("trips", "trip_id", "unique", {}),
    ("trips", "trip_id", "not_null", {}),
    ("trips", "origin_city", "not_null", {}),
    ("trips", "destination_city", "not_null", {}),
    ("trips", "airplane_id", "not_null", {}),
    ("trips", "start_timestamp", "not_null", {}),
    ("trips", "end_timestamp", "not_null", {}),
    ("bookings", "order_id", "unique", {}),
    ("bookings", "order_id", "not_null", {}),
    ("bookings", "customer_id", "not_null", {}),
    ("bookings", "trip_id", "not_null", {}),
    ("bookings", "status", "not_null", {}),
    ("bookings", "price", "no_negative_values", {}),
    ("bookings", "status", "accepted_values", {"values": ACCEPTED_STATUSES}),
]

# Keyed sources whose key is tested for uniqueness.
UNIQUE_KEYS = [(t, c) for t, c, check, _ in SOURCE_ASSERTIONS if check == "unique"]


def _row_level_failures(table: str, df: DataFrame, assertions) -> DataFrame | None:
    """All row-level assertions of one table in one aggregate, unpivoted to
    ``(table_name, column_name, check_name, failures)``."""
    exprs = []
    for _, column, check, args in assertions:
        agg = q.failure_count(check, column, **args)
        if agg is not None:
            exprs.append(F.struct(F.lit(column).alias("column_name"),
                                  F.lit(check).alias("check_name"),
                                  agg.cast("long").alias("failures")))
    if not exprs:
        return None
    return (df.agg(F.array(*exprs).alias("_a"))
            .select(F.explode("_a").alias("_r"))
            .select(F.lit(table).alias("table_name"), "_r.column_name", "_r.check_name",
                    "_r.failures"))


def source_quality_report(sources: Sources, assertions=SOURCE_ASSERTIONS) -> DataFrame:
    """Every declared assertion with its number of failures and a pass flag.
    A failing assertion does not stop the others."""
    parts = []
    for table in dict.fromkeys(t for t, *_ in assertions):
        mine = [a for a in assertions if a[0] == table]
        df = sources.table(table)
        rows = _row_level_failures(table, df, mine)
        if rows is not None:
            parts.append(rows)
        for _, column, check, _args in mine:
            if check == "unique":
                parts.append(q.unique_failures(df, column).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("check_name"), F.col("failures").cast("long")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def check_not_null_report(sources: Sources, assertions=SOURCE_ASSERTIONS) -> DataFrame:
    """NULL rows per column declared not-null."""
    parts = []
    for table in dict.fromkeys(t for t, *_ in assertions):
        mine = [a for a in assertions if a[0] == table and a[2] == "not_null"]
        rows = _row_level_failures(table, sources.table(table), mine)
        if rows is not None:
            parts.append(rows)
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("failures").alias("null_rows"))


def check_unique_keys(sources: Sources, keys=UNIQUE_KEYS) -> DataFrame:
    """Key values delivered in more than one row, per keyed source."""
    parts = [q.check_unique(sources.table(t).select(c), c).select(
        F.lit(t).alias("table_name"), F.col(c).cast("long").alias("key_value"), "n_records")
        for t, c in keys]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_status(bookings: DataFrame) -> DataFrame:
    """Status values outside the accepted ones, with their row counts."""
    return q.check_accepted_values(bookings, "status", ACCEPTED_STATUSES)


def check_min_seats(airplane_models: DataFrame) -> DataFrame:
    """Model rows with fewer than one seat."""
    return q.check_accepted_range(airplane_models, "max_seats", 1)


def check_no_negative_price(bookings: DataFrame) -> DataFrame:
    """Each negative price with how often it occurs."""
    return q.check_no_negative_values(bookings, "price")


# Links between sources ------------------------------------------------------

def _link(name: str, child: DataFrame, refs: list[str], parent: DataFrame,
          parent_keys: list[str]) -> DataFrame:
    """Null, dangling and distinct dangling references of one link."""
    keys = parent.select(*[F.col(p).alias(r) for p, r in zip(parent_keys, refs)]).filter(
        reduce(lambda a, b: a & b, [F.col(r).isNotNull() for r in refs])).distinct() \
        .withColumn("_found", F.lit(True))
    any_null = reduce(lambda a, b: a | b, [F.col(r).isNull() for r in refs])
    joined = child.select(*refs).join(keys, refs, "left")
    dangling = ~any_null & F.col("_found").isNull()
    ref_value = F.struct(*refs) if len(refs) > 1 else F.col(refs[0])
    return joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(any_null).alias("null_refs"),
        F.count_if(dangling).alias("dangling_refs"),
        F.countDistinct(F.when(dangling, ref_value)).alias("distinct_dangling"),
    ).select(F.lit(name).alias("link_name"), "*")


def referential_integrity_report(sources: Sources) -> DataFrame:
    """Dangling references along every link between the sources, over current
    rows of the delivery feeds."""
    bookings = current_bookings(sources.bookings)
    trips = current_trips(sources.trips)
    customers = current_customers(sources.customers)
    links = [
        _link("bookings_customer", bookings, ["customer_id"], customers, ["customer_id"]),
        _link("bookings_trip", bookings, ["trip_id"], trips, ["trip_id"]),
        _link("trips_airplane", trips, ["airplane_id"], sources.airplanes, ["airplane_id"]),
        _link("customers_group", customers, ["customer_group_id"], sources.customer_groups,
              ["customer_group_id"]),
        _link("airplanes_model", sources.airplanes, ["manufacturer", "airplane_model"],
              sources.airplane_models, ["manufacturer", "airplane_model"]),
    ]
    return reduce(DataFrame.unionByName, links)


# Row-level rules ----------------------------------------------------------------

def trip_sanity_report(current: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Current trips with at least one impossible schedule or route, listing
    the problems in a fixed order."""
    known = airplanes.select("airplane_id").filter(F.col("airplane_id").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    start, end = F.col("start_timestamp"), F.col("end_timestamp")
    def norm(c):
        return F.lower(tf.strip_blanks(F.col(c)))

    checks = [
        ("end_before_start", end < start),
        ("missing_end", end.isNull()),
        ("missing_city", F.col("origin_city").isNull() | F.col("destination_city").isNull()),
        ("same_city", norm("origin_city") == norm("destination_city")),
        ("unknown_airplane", F.col("airplane_id").isNull() | F.col("_known").isNull()),
    ]
    problems = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return (current.join(known, "airplane_id", "left")
            .select("trip_id", problems.alias("problems"),
                    tf.whole_minutes_between(end, start).alias("duration_minutes"))
            .filter(F.size("problems") > 0))


def seat_conflicts(current_orders: DataFrame) -> DataFrame:
    """Normalized seats held by two or more live orders on the same trip."""
    seat = F.upper(tf.strip_blanks(F.col("seat_number_assigned")))
    live = (current_orders.filter(F.col("status").isin(*tf.LIVE_STATUSES)
                                  & F.col("trip_id").isNotNull())
            .select("trip_id", seat.alias("seat"), "order_id")
            .filter(F.col("seat").isNotNull() & (F.length("seat") > 0)).distinct())
    return (live.groupBy("trip_id", "seat").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.array_sort(F.collect_list("order_id")).alias("order_ids"))
        .filter(F.col("n_orders") >= 2))


BOOKING_RULES = ("null_customer", "null_trip", "unknown_customer", "unknown_trip",
                 "negative_price", "null_status", "bad_status")


def unknown_keys(orders: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` in ``orders`` that ``known`` lacks."""
    return (orders.select(key).filter(F.col(key).isNotNull()).distinct()
            .join(known.select(key), key, "left_anti"))


def booking_violations(current_orders: DataFrame, unknown_customers: DataFrame,
                       unknown_trips: DataFrame) -> DataFrame:
    """Current orders with ``reasons``: every rule each order breaks, in a
    fixed order; an empty list means the order is valid. The unknown keys are
    distinct (see ``unknown_keys``)."""
    joined = (current_orders
              .join(unknown_customers.withColumn("_uc", F.lit(True)), "customer_id", "left")
              .join(unknown_trips.withColumn("_ut", F.lit(True)), "trip_id", "left"))
    status = F.col("status")
    rules = {
        "null_customer": F.col("customer_id").isNull(),
        "null_trip": F.col("trip_id").isNull(),
        "unknown_customer": F.col("_uc").isNotNull(),
        "unknown_trip": F.col("_ut").isNotNull(),
        "negative_price": F.coalesce(F.col("price") < 0, F.lit(False)),
        "null_status": status.isNull(),
        "bad_status": status.isNotNull() & ~status.isin(*ACCEPTED_STATUSES),
    }
    reasons = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in BOOKING_RULES]))
    return joined.select(*current_orders.columns, reasons.alias("reasons"))


def split_bookings(current_orders: DataFrame, unknown_customers: DataFrame,
                   unknown_trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid orders, quarantined orders with their reasons)."""
    checked = booking_violations(current_orders, unknown_customers, unknown_trips)
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.filter(F.size("reasons") > 0)
    return valid, quarantined


# Re-deliveries ------------------------------------------------------------------

DUPLICATE_REPORT_TABLES = ("customers", "trips", "bookings", "customer_groups", "airplanes")


def duplicate_delivery_profile(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows, keys, keys with exact copies and keys with
    differing versions of one table. Whole rows are counted once, then keys
    are profiled from those counts, so each stage shuffles reduced data."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.max("_n").alias("_max_copies"),
        F.sum("_n").alias("_rows"))
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("_max_copies") > 1)).alias("keys_with_copies"),
        F.count_if(has_key & (F.col("_versions") >= 2)).alias("keys_with_versions"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_delivery_report(sources: Sources, tables=DUPLICATE_REPORT_TABLES) -> DataFrame:
    from tarmac.schemas import KEYS

    return reduce(DataFrame.unionByName, [
        duplicate_delivery_profile(t, sources.table(t), KEYS[t]) for t in tables])
