"""Staging: the declared columns of each source, published as views.

A staging view is a column allow-list over a raw table; nothing is cast,
renamed or filtered. Publishing registers it as a temporary view so that
SQL users can query the same relation by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.sources.raw import Sources

STAGED_SOURCES = ("customers", "customer_groups", "airplanes", "airplane_models", "trips",
                  "bookings")


def staged(sources: Sources, name: str) -> DataFrame:
    """The declared columns of one source, ``loaded_at`` last."""
    return sources.table(name).select(*[f.name for f in schemas.SOURCES[name].fields])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_staging_views(sources: Sources, prefix: str = "stg_") -> dict[str, DataFrame]:
    """Register ``stg_<source>`` views for the six sources."""
    return {name: publish_view(staged(sources, name), f"{prefix}{name}")
            for name in STAGED_SOURCES}


# The relations by the names that queries use.
RELATIONS = {f"stg_{name}": name for name in STAGED_SOURCES if name != "bookings"} | {
    "stg_orders": "bookings"}


def publish_staging_relations(sources: Sources) -> dict[str, DataFrame]:
    """Register every source, as delivered, under its staging name.

    The relations are views of this session; nothing is copied, and a query reads
    only the columns and rows that it needs.
    """
    return {relation: publish_view(staged(sources, name), relation)
            for relation, name in RELATIONS.items()}


def relation_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Columns, rows and first and last load time of each relation."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("n_rows"), F.min("loaded_at").alias("first_loaded_at"),
               F.max("loaded_at").alias("last_loaded_at"))
        .select(F.lit(name).alias("relation_name"), F.array(*map(F.lit, df.columns)).alias("column_names"), "*")
        for name, df in relations.items()])
