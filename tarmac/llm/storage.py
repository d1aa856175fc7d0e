"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and return the stored table.

    The stored copy cuts the lineage and survives lost executors. Each call
    uses a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def with_new_text(docs: DataFrame, changed: DataFrame, text_col: str) -> DataFrame:
    """The columns of ``docs`` from ``changed.row``, with ``changed.new`` as the text.

    ``n_chars``, if there, becomes the length of the new text.
    """
    columns = {c: F.col("row")[c] for c in docs.columns} | {text_col: F.col("new")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("new").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(column.alias(name) for name, column in columns.items()))
