"""Load spreadsheet exports of any source into typed rows.

Files have a header and one record per row, every field as text. Quoted fields
may hold separators, line breaks and doubled quotes. Fields are trimmed and cast
with ``try_cast``, so a bad value never fails the job; ``load_exports`` puts records
with one into a quarantine. ``loaded_at`` is the run time.

A stored row remembers its file and the record's number in it. Loading a file
again therefore adds nothing, while rows repeated within a file all stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import functions as tf
from tarmac.sinks.table_store import TableStore

# How quoted fields are written: quotes inside are doubled.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

ORIGIN = ["file_path", "record"]


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header row, every column of ``schema`` read as text,
    with the ``file_path`` and number (``record``, from 1) of each record."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType())
                                for f in schema.fields if f.name != "loaded_at"])
    rows = (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").schema(text_schema).csv(path)
            .select("*", F.col("_metadata.file_path").alias("file_path"),
                    F.monotonically_increasing_id().alias("_at")))
    # Ids rise by one within a file, as one task reads it from start to end.
    first = F.min("_at").over(Window.partitionBy("file_path"))
    return rows.withColumn("record", F.col("_at") - first + 1).drop("_at")


def type_text_rows(rows: DataFrame, schema: T.StructType, run_ts: dt.datetime) -> DataFrame:
    """Trim every text column and cast it to the type in ``schema``.

    Empty text becomes NULL; ``loaded_at`` is the run time. ``failed_column``
    names the first column with a text that doesn't convert. Columns beyond the
    schema are kept.
    """
    typed, failed = {}, []
    for f in schema.fields:
        if f.name == "loaded_at":
            typed[f.name] = tf.instant(run_ts)
            continue
        text = tf.strip_blanks(F.col(f.name))
        text = F.when(F.length(text) > 0, text)
        typed[f.name] = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        failed.append(F.when(text.isNotNull() & typed[f.name].isNull(), F.lit(f.name)))
    others = [c for c in rows.columns if c not in typed]
    return rows.select(*others, *[value.alias(name) for name, value in typed.items()],
                       F.coalesce(*failed).alias("failed_column"))


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType,
               run_ts: dt.datetime) -> DataFrame:
    """Typed rows of the CSV exports under ``path``; what doesn't convert is NULL."""
    return type_text_rows(read_text_csv(spark, path, schema), schema, run_ts).select(*schema.names)


def load_exports(store: TableStore, path: str, name: str, schema: T.StructType,
                 run_ts: dt.datetime, run_id: str) -> DataFrame:
    """Add the exports under ``path`` to the stored table ``name``; returns its rows.

    Records that don't convert are stored in ``<name>_quarantine`` as they were,
    with the first failing column. Records stored before are not added again.
    """
    read = read_text_csv(store.spark, path, schema)
    originals = F.struct(*[c for c in read.columns if c not in ORIGIN]).alias("fields")
    typed = type_text_rows(read.select("*", originals), schema, run_ts)
    parts = {
        f"{name}_quarantine": typed.filter("failed_column IS NOT NULL").select(
            *ORIGIN, "failed_column", "fields.*", "loaded_at"),
        name: typed.filter("failed_column IS NULL").select(*ORIGIN, *schema.names),
    }
    for table, rows in parts.items():
        if store.committed_in(table, run_id):
            continue
        if store.exists(table):
            rows = rows.join(store.read(table).select(*ORIGIN), ORIGIN, "left_anti")
        store.append(table, rows, run_id)
    return store.read(name).select(*schema.names)
