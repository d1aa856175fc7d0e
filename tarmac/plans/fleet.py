"""Airplane details, the airplane mart and fleet composition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

AIRPLANE_DETAILS_COLUMNS = [
    "airplane_id", "airplane_model", "manufacturer", "max_seats", "max_weight",
    "max_distance", "engine_type", "airplane_size_category",
    "airplane_range_category", "updated_at",
]


def airplanes_with_specs(airplanes: DataFrame, airplane_models: DataFrame) -> DataFrame:
    """Each airplane with the specification rows of its exact
    (manufacturer, model) key. A key delivered twice gives two rows; an
    unknown model keeps the airplane with NULL specifications.

    The model catalogue is small and bounded, so Spark's size-checked
    broadcast applies; a grown catalogue falls back to a shuffled join.
    """
    specs = airplane_models.select(
        "manufacturer", "airplane_model", "max_seats", "max_weight",
        "max_distance", "engine_type")
    return airplanes.select("airplane_id", "airplane_model", "manufacturer").join(
        specs, ["manufacturer", "airplane_model"], "left")


def airplane_details(airplanes: DataFrame, airplane_models: DataFrame,
                     run_ts: dt.datetime) -> DataFrame:
    """Airplanes with specifications, size class and range class."""
    return airplanes_with_specs(airplanes, airplane_models).select(
        "airplane_id", "airplane_model", "manufacturer", "max_seats",
        "max_weight", "max_distance", "engine_type",
        tf.airplane_size_category("max_seats").alias("airplane_size_category"),
        tf.airplane_range_category("max_distance").alias("airplane_range_category"),
        tf.instant(run_ts).alias("updated_at"),
    )


def mart_airplanes(details: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Airplane mart: the category columns renamed for reporting."""
    return (details.withColumnsRenamed({
        "airplane_size_category": "aircraft_size_category",
        "airplane_range_category": "aircraft_range_category",
    }).withColumn("updated_at", tf.instant(run_ts)))


def largest_spec_per_airplane(details: DataFrame) -> DataFrame:
    """One row per airplane: the detail row with the largest seat count
    (ties resolved deterministically by the whole row)."""
    best = details.groupBy("airplane_id").agg(
        F.max(F.struct(
            F.col("max_seats"), F.col("manufacturer"), F.col("airplane_size_category"),
            F.col("airplane_model"))).alias("_best"))
    return best.select(
        "airplane_id",
        F.col("_best.max_seats").alias("max_seats"),
        F.col("_best.manufacturer").alias("manufacturer"),
        F.col("_best.airplane_size_category").alias("airplane_size_category"),
        F.col("_best.airplane_model").alias("airplane_model"),
    )


def fleet_mix_summary(details: DataFrame) -> DataFrame:
    """Airplanes, detail rows and seats per manufacturer, size and range."""
    return details.groupBy(
        "manufacturer", "airplane_size_category", "airplane_range_category"
    ).agg(
        F.countDistinct("airplane_id").alias("airplanes"),
        F.count(F.lit(1)).alias("detail_rows"),
        F.coalesce(F.sum("max_seats"), F.lit(0)).cast("long").alias("total_seats"),
    )
