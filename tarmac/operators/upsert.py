"""Keyed upsert and high-water marks for incremental models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import storage_root


def high_water_mark(target: DataFrame, column: str = "updated_at") -> dt.datetime | None:
    """The target's greatest ``column`` value in UTC; None for an empty target."""
    micros = target.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def upsert(target: DataFrame, delta: DataFrame, key: str | list[str]) -> DataFrame:
    """A delta row replaces the target row with the same key or is inserted;
    target rows without a delta row are kept; nothing is deleted.

    The anti-join shuffles the target and the (usually small) delta key set
    on the key; the delta keys are expected to be unique, as the current-row
    reduction guarantees.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def upsert_large(target: DataFrame, delta: DataFrame, key: str,
                 delta_keys: DataFrame | None = None) -> DataFrame:
    """``upsert`` into a large stored table, of which a delta often replaces little.

    Only keys are compared first. Those that both sides have are stored, so Spark
    knows their size before it plans the rest: it broadcasts a few and leaves the
    target's rows where they are, or shuffles both sides if there are many.
    ``delta_keys`` gives the delta's keys where they can be read without building
    its rows; they may repeat.
    """
    keys = (delta if delta_keys is None else delta_keys).select(key)
    path = f"{storage_root(target.sparkSession)}/replaced_keys"
    # Uncompressed, the files are as large as the keys will be in memory.
    (target.select(key).join(keys, key, "left_semi")
     .write.option("compression", "none").parquet(path))
    replaced = target.sparkSession.read.schema(target.select(key).schema).parquet(path)
    return target.join(replaced, key, "left_anti").unionByName(delta.select(*target.columns))


def duplicate_keys(delta: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values occurring more than once in a delta (empty when valid)."""
    keys = [key] if isinstance(key, str) else list(key)
    return delta.groupBy(*keys).count().filter(F.col("count") > 1)
