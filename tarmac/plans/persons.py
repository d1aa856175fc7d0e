"""Customer accounts joined into persons by the email addresses they ever had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac.operators.components import connected_components


def person_of_customer(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id`` (the person's least customer id) of every customer.

    Accounts that had an email address in common at any time are one person, and
    so are accounts joined by a chain of such addresses. Case and outer white
    space of an address don't matter; NULL and empty ones join nobody. Accounts
    are linked to addresses, not to each other, so an address shared by very
    many accounts takes one link each.
    """
    def node(customer_id, email):
        return F.struct(F.lit(email is not None).alias("is_email"), customer_id.alias("customer_id"),
                        (F.lit("") if email is None else email).alias("email"))

    known = customers.filter("customer_id IS NOT NULL")
    email = F.lower(tf.strip_blanks("email"))
    links = (known.select("customer_id", email.alias("email")).filter("email != ''").distinct()
             .select(node(F.col("customer_id"), None).alias("a"),
                     node(F.lit(0).cast("long"), F.col("email")).alias("b")))
    persons = (connected_components(links).filter("NOT node.is_email")
               .select("node.customer_id", F.col("component.customer_id").alias("person_id")))
    return (known.select("customer_id").distinct().join(persons, "customer_id", "left")
            .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")))


def person_totals(person_of: DataFrame, customer_aggregations: DataFrame) -> DataFrame:
    """Per person: all accounts, and bookings, spend and flight dates over them."""
    return (person_of.join(customer_aggregations, "customer_id", "left").groupBy("person_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.count("*").alias("n_accounts"),
        F.coalesce(F.sum("total_bookings"), F.lit(0)).alias("total_bookings"),
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(32,2)").alias("total_spent"),
        F.min("first_flight_date").alias("first_flight_date"),
        F.max("last_flight_date").alias("last_flight_date")))
