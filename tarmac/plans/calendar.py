"""The calendar spine and its date attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as tf


def date_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date,
               column: str = "date") -> DataFrame:
    """One row per date in ``[start, end_exclusive)``; empty when the end is
    not after the start. Generated in parallel by ``range``."""
    days = max((end_exclusive - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))


def date_dimension(spark: SparkSession, start: dt.date, as_of: dt.date) -> DataFrame:
    """Calendar attributes for every date from ``start`` to the day before
    ``as_of``. ``week`` is the ISO week; ``day_of_week`` counts from Sunday = 1."""
    d = F.col("date")
    return date_spine(spark, start, as_of).select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        tf.month_name(d).alias("month_name"),
        tf.day_name(d).alias("day_name"),
        tf.is_weekend(d).alias("is_weekend"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
    )
