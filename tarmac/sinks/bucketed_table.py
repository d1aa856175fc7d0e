"""Keyed tables stored in buckets, so that an upsert rewrites only some files.

Rows are spread over a fixed number of buckets by a hash of their key, and every
bucket is a folder of its own. An upsert writes new folders for the buckets that
its keys fall into and then commits the list of all live folders, one row per
bucket, through the table store. Readers follow the latest list; a stopped
upsert leaves folders that no list names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sinks.table_store import TableStore

# Buckets of a new table. At 256 MB a bucket, a table of 10 TB wants 40,000.
DEFAULT_BUCKETS = 32

_BUCKET = "_bucket"
_LIVE = "bucket int, folder string, table_schema string"


class BucketedTable:
    """One table of ``store``, written by ``key``.

    Usually a key has one row. If it has several, an upsert replaces all of them.
    ``n_buckets`` counts for the first write; later ones keep its buckets.
    """

    def __init__(self, store: TableStore, name: str, key: str, n_buckets: int = DEFAULT_BUCKETS):
        self.store, self.name, self.key = store, name, key
        self.live_list = f"{name}_buckets"
        self._new_buckets = n_buckets

    def exists(self) -> bool:
        return self.store.exists(self.live_list)

    def live_folders(self) -> dict[int, str | None]:
        """The folder that holds each bucket; None for a bucket without rows."""
        return {bucket: folder for bucket, (folder, _) in self._live().items()}

    def _live(self) -> dict[int, tuple[str | None, str]]:
        if not self.exists():
            return {}
        return {r["bucket"]: (r["folder"], r["table_schema"])
                for r in self.store.read(self.live_list).collect()}

    def _bucket_of(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets)).cast("int")

    def _touched(self, rows: DataFrame, n_buckets: int) -> list[int]:
        return [r[0] for r in rows.select(self._bucket_of(n_buckets)).distinct().collect()]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """All rows, or only the buckets that the keys of ``near`` fall into."""
        live = self._live()
        if not live:
            raise KeyError(f"table {self.name!r} was never written")
        return self._rows(live, live if near is None else self._touched(near, len(live)))

    def _rows(self, live: dict[int, tuple[str | None, str]], buckets) -> DataFrame:
        spark = self.store.spark
        schema = T.StructType.fromJson(json.loads(next(iter(live.values()))[1]))
        folders = [live[b][0] for b in buckets if live[b][0] is not None]
        return spark.read.schema(schema).parquet(*folders) if folders else \
            spark.createDataFrame([], schema)

    def upsert(self, delta: DataFrame, run_id: str) -> list[int]:
        """Insert or replace rows by key; returns the rewritten buckets.

        ``delta`` is read more than once, so it should be a stored table. An empty one commits nothing once the table exists, and a
        run that has committed this table before does not write it again.
        """
        if self.store.committed_in(self.live_list, run_id):
            return []
        live = self._live()
        if live:
            touched = self._touched(delta, len(live))
            if not touched:
                return []
            old = self._rows(live, touched)
            rows = old.join(delta.select(self.key), self.key, "left_anti").select(*old.columns) \
                .unionByName(delta)
        else:
            touched, rows = list(range(self._new_buckets)), delta
            live = dict.fromkeys(touched, (None, delta.schema.json()))
        path = f"{self.store.root}/{self.name}/data/{uuid.uuid4().hex}"
        (rows.withColumn(_BUCKET, self._bucket_of(len(live))).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).option("compression", "zstd").parquet(path))
        written = self.store.spark.read.schema(f"{_BUCKET} int").parquet(path)
        filled = {r[0] for r in written.distinct().collect()}
        schema = next(iter(live.values()))[1]
        folders = {b: folder for b, (folder, _) in live.items()}
        folders.update({b: f"{path}/{_BUCKET}={b}" if b in filled else None for b in touched})
        listed = self.store.spark.createDataFrame(
            [(b, folder, schema) for b, folder in sorted(folders.items())], _LIVE)
        self.store.write(self.live_list, listed.coalesce(1), run_id)
        return sorted(touched)
