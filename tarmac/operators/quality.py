"""Generic data tests. Each returns its violations as a DataFrame; an empty
result means the test passes. Only violating rows are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with ``n_records``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with ``n_records``."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_accepted_range(df: DataFrame, column: str, min_value) -> DataFrame:
    """Rows below the inclusive lower bound; NULL passes."""
    return df.filter(F.col(column) < F.lit(min_value))


def check_no_negative_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, count_negative_values)`` per distinct negative value; zero
    and NULL pass."""
    return (df.filter(F.col(column) < 0).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count_negative_values")))


def failure_count(check: str, column: str, **args) -> Column | None:
    """The number of failing rows of a row-level check, as an aggregate over
    the table (``None`` for checks that need a grouping)."""
    c = F.col(column)
    if check == "not_null":
        return F.count_if(c.isNull())
    if check == "accepted_range":
        return F.count_if(c < F.lit(args["min_value"]))
    if check == "no_negative_values":
        return F.count_if(c < 0)
    if check == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(*args["values"]))
    return None


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of non-NULL values occurring more than once."""
    return check_unique(df.select(column), column).agg(
        F.count(F.lit(1)).alias("failures"))


def key_report(df: DataFrame, key: str) -> DataFrame:
    """One row: all rows, rows with a NULL key, and key values found in several rows."""
    per_key = df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    is_null = F.col("key").isNull()
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~is_null & (F.col("n") > 1)).alias("repeated_keys"))
