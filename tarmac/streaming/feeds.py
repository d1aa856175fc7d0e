"""Streaming readers of landing folders, with explicit schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas


def booking_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Booking deliveries landing as Parquet files anywhere under ``path``."""
    reader = spark.readStream.schema(schemas.BOOKINGS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def sheet_file_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Spreadsheet exports landing under ``path``: one row per whole file
    with its path, so every line keeps its line number."""
    from pyspark.sql import functions as F

    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"),
                                    F.col("value").alias("content"))


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    """The id under which a stream's batch commits to a table store.

    Spark numbers every stream's batches from 0; the checkpoint folder tells
    streams that write to one store apart and stays the same after a restart.
    """
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-batch-{batch_id}"
