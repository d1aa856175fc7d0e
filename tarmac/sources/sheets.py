"""Ingestion of spreadsheet exports of orders.

Exports arrive as small CSV files, one per sales desk and day, with every
field as text. Each row is trimmed and typed with built-in expressions; rows
whose identifiers or price do not convert go to a quarantine together with
the first failing column. A file row is identified by (file_name,
row_number), so re-delivered files add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as tf
from tarmac import schemas

# Integer identifiers: an optional minus sign and ASCII digits.
ID_PATTERN = r"^-?[0-9]+$"
# Prices: optional minus, up to ten digits, optionally '.' and one or two digits.
PRICE_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"

# One record of a file: text without line breaks, or anything within quotes.
RECORD = r'((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|$)'

ID_COLUMNS = ("order_id", "customer_id", "trip_id")
TYPED_COLUMNS = ["file_name", "row_number", "order_id", "customer_id", "trip_id", "price",
                 "seat_number_assigned", "status", "loaded_at"]
QUARANTINE_COLUMNS = ["file_name", "row_number", "failed_column", "order_id", "customer_id",
                      "trip_id", "price", "seat_number_assigned", "status", "loaded_at"]


def _typed_id(text: Column) -> Column:
    return F.when(text.rlike(ID_PATTERN), text.try_cast("long"))


def _typed_price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(12,2)"))


def _blank_to_null(text: Column) -> Column:
    return F.when(F.length(text) > 0, text)


def type_sheet_rows(rows: DataFrame, loaded_at: Column | dt.datetime) -> DataFrame:
    """Trim and type sheet rows; ``failed_column`` names the first column
    that does not convert (NULL for good rows). Exact re-deliveries of a file
    row count once."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    trimmed = rows.select(
        "file_name", "row_number",
        *[tf.strip_blanks(F.col(c)).alias(c) for c in
          ("order_id", "customer_id", "trip_id", "price", "seat_number_assigned", "status")]
    ).dropDuplicates(["file_name", "row_number"])
    typed = trimmed.select(
        "file_name", "row_number",
        *[_typed_id(F.col(c)).alias(c) for c in ID_COLUMNS],
        _typed_price(F.col("price")).alias("price"),
        _blank_to_null(F.col("seat_number_assigned")).alias("seat_number_assigned"),
        _blank_to_null(F.col("status")).alias("status"),
        stamp.alias("loaded_at"),
    )
    failed = None
    for c in (*ID_COLUMNS, "price"):
        cond = F.col(c).isNull()
        failed = F.when(cond, F.lit(c)) if failed is None else failed.when(cond, F.lit(c))
    return typed.withColumn("failed_column", failed)


def ingest_sheet_rows(rows: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantine of bad rows with the failing column)."""
    checked = type_sheet_rows(rows, loaded_at)
    good = checked.filter(F.col("failed_column").isNull()).select(*TYPED_COLUMNS)
    bad = checked.filter(F.col("failed_column").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def new_rows_only(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (file_name, row_number) is not stored yet."""
    return batch.join(existing.select("file_name", "row_number"),
                      ["file_name", "row_number"], "left_anti")


def file_name_of(path: str) -> Column:
    """The last part of a file's path."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def parse_sheet_files(files: DataFrame) -> DataFrame:
    """Sheet rows from whole CSV files given as ``(path, content)``.

    Each export is a small file read whole, so every record keeps its number
    (the header is 1, empty lines count); fields are parsed with the explicit
    all-text schema of the export. A line break within quotes is part of a field.
    """
    lines = files.select(
        file_name_of("path").alias("file_name"),
        F.posexplode(F.regexp_extract_all("content", F.lit(RECORD), F.lit(1))).alias("_pos", "_line"))
    body = lines.filter((F.col("_pos") > 0) & (F.length("_line") > 0))
    ddl = ", ".join(f"{f.name} STRING" for f in schemas.BOOKING_SHEET_CSV.fields)
    parsed = body.select("file_name", (F.col("_pos") + 1).cast("long").alias("row_number"),
                         F.from_csv("_line", ddl, {"quote": '"', "escape": '"'}).alias("_r"))
    return parsed.select("file_name", "row_number", "_r.*")


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV export under ``path`` into sheet rows."""
    files = (spark.read.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .load(path).select(F.col("_metadata.file_path").alias("path"),
                                F.col("value").alias("content")))
    return parse_sheet_files(files)
