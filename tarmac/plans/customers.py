"""Customer aggregations: spend, recency, loyalty tier and cancellations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

CUSTOMER_AGGREGATION_COLUMNS = [
    "customer_id", "name", "customer_group_id", "email", "phone_number",
    "total_bookings", "total_spent", "avg_booking_value", "first_flight_date",
    "last_flight_date", "days_since_last_booking", "customer_tier",
    "is_frequent_flyer", "cancellation_rate", "updated_at",
]


def customer_order_metrics(refined_orders: DataFrame) -> DataFrame:
    """Per customer over every status: bookings, spend, average price, first
    and last flight date, cancelled and completed bookings.

    A plain grouped aggregate: Spark combines partial results on the map
    side, so a customer holding a large share of all orders costs no more
    than any other key after the shuffle.
    """
    return (refined_orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("total_bookings"),
                F.sum("price").alias("total_spent"),
                F.avg("price").alias("avg_booking_value"),
                F.min("flight_date").alias("first_flight_date"),
                F.max("flight_date").alias("last_flight_date"),
                F.count_if(F.col("is_cancelled")).alias("cancelled_bookings"),
                F.count_if(F.col("is_completed")).alias("completed_bookings"),
            ))


def classify_customers(metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """Tenure in whole months, loyalty tier, frequent-flyer flag and
    cancellation rate. Runs on customers that have orders, before any
    zero-filling, so customers without orders keep a NULL tier."""
    months = tf.whole_months_between(F.lit(as_of), F.col("first_flight_date"))
    return (metrics
            .withColumn("months_since_first_flight", months)
            .withColumn("customer_tier",
                        tf.customer_tier("total_bookings", "months_since_first_flight"))
            .withColumn("is_frequent_flyer", tf.is_frequent_flyer("customer_tier"))
            .withColumn("cancellation_rate",
                        F.col("cancelled_bookings").cast("double")
                        / F.col("total_bookings").cast("double")))


def customers_with_metrics(customers: DataFrame, classified: DataFrame,
                           as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Every customer with their metrics; customers without orders get zero
    totals, NULL dates and tier, and a FALSE flag."""
    joined = customers.join(classified, "customer_id", "left")
    zero_money = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "customer_id", "name", "customer_group_id", "email", "phone_number",
        F.coalesce(F.col("total_bookings"), F.lit(0)).cast("long").alias("total_bookings"),
        F.coalesce(F.col("total_spent"), zero_money).cast("decimal(22,2)").alias("total_spent"),
        F.coalesce(F.col("avg_booking_value"), F.lit(0).cast("decimal(16,6)"))
        .cast("decimal(16,6)").alias("avg_booking_value"),
        "first_flight_date", "last_flight_date",
        F.datediff(F.lit(as_of), F.col("last_flight_date")).alias("days_since_last_booking"),
        "customer_tier",
        F.coalesce(F.col("is_frequent_flyer"), F.lit(False)).alias("is_frequent_flyer"),
        F.coalesce(F.col("cancellation_rate"), F.lit(0.0)).alias("cancellation_rate"),
        tf.instant(run_ts).alias("updated_at"),
    )


def restated(aggregations: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Stored customer rows as of another date: recency, tier and frequent-flyer
    flag follow from the stored totals, so no order is read."""
    tier = tf.customer_tier("total_bookings",
                            tf.whole_months_between(F.lit(as_of), F.col("first_flight_date")))
    return aggregations.withColumns({
        "days_since_last_booking": F.datediff(F.lit(as_of), F.col("last_flight_date")),
        "customer_tier": tier,
        "is_frequent_flyer": tf.is_frequent_flyer(tier),
        "updated_at": tf.instant(run_ts),
    })


def customer_aggregations(current_customers: DataFrame, refined_orders: DataFrame,
                          as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Per current customer: totals, spend, flights, recency and loyalty.

    Orders of unknown customers are ignored by the left join from customers.
    """
    metrics = classify_customers(customer_order_metrics(refined_orders), as_of)
    return customers_with_metrics(
        current_customers.select("customer_id", "name", "customer_group_id",
                                 "email", "phone_number"),
        metrics, as_of, run_ts)
