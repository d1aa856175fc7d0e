"""Versioned Parquet tables with atomic replacement.

Plain Parquet has no transactional replace, and overwriting a folder that
the same plan reads destroys the input. A stored table is therefore a series
of immutable versions::

    <root>/<table>/data/version=000003-<attempt>/part-*.parquet
    <root>/<table>/_commits/version=000003/attempt=<attempt>/part-*.parquet

A job writes the next version's data into a fresh folder and only then
writes the one-row commit record, which names that folder. Every attempt
uses folders of its own, so an attempt that died part-way never blocks the
retry, and its leftovers are never read. A commit either replaces the table or
appends a segment to it; readers take the latest replacing version and the
segments appended after it. A stopped job leaves at most an uncommitted data folder that no
reader sees, so a table is either fully replaced or untouched. Each record
carries the ``run_id`` of the run that wrote it, so a restarted run can skip
tables it already committed. Old versions stay readable; nothing is deleted.

On a catalog with a transactional table format, the same role is played by
``MERGE INTO`` / ``replaceWhere`` and this class is not needed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as tf
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Commit records as read back: version and attempt come from folder names.
COMMIT_READ_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [
    T.StructField("version", T.IntegerType()), T.StructField("attempt", T.StringType())])


class TableStore:
    """Tables under one root folder on storage shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, list[dict]] = {}

    def _data_path(self, name: str, version: int, attempt: str) -> str:
        return f"{self.root}/{name}/data/version={version:06d}-{attempt}"

    def _commit_path(self, name: str, version: int | None = None,
                     attempt: str | None = None) -> str:
        base = f"{self.root}/{name}/_commits"
        if version is None:
            return base
        return f"{base}/version={version:06d}/attempt={attempt}"

    def commits(self, name: str) -> list[dict]:
        """Commit records of a table, oldest first (a few rows per table).

        The log is read once per store object and then kept up to date by
        its own writes; a store has one writer at a time.
        """
        if name not in self._log:
            try:
                records = self.spark.read.schema(COMMIT_READ_SCHEMA).parquet(
                    self._commit_path(name))
                by_version: dict[int, dict] = {}
                for r in records.orderBy("version", "committed_at").collect():
                    by_version[r["version"]] = r.asDict()
                self._log[name] = [by_version[v] for v in sorted(by_version)]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._log[name] = []
        return list(self._log[name])

    def refresh(self) -> None:
        """Forget the cached commit logs (after another writer committed)."""
        self._log.clear()

    def latest_commit(self, name: str) -> dict | None:
        records = self.commits(name)
        return records[-1] if records else None

    def exists(self, name: str, before_run: str | None = None) -> bool:
        return bool(self._live_commits(name, before_run))

    def _live_commits(self, name: str, before_run: str | None = None) -> list[dict]:
        """The latest replacing commit and the appends after it, optionally
        as the table stood before ``before_run`` first committed to it."""
        history = self.commits(name)
        if before_run is not None:
            ran = [c["version"] for c in history if c["run_id"] == before_run]
            if ran:
                history = [c for c in history if c["version"] < min(ran)]
        live: list[dict] = []
        for commit in history:
            if commit["kind"] == "replace":
                live = [commit]
            else:
                live.append(commit)
        return live

    def read(self, name: str, before_run: str | None = None) -> DataFrame:
        """The table as of its latest commit, or as it stood before run
        ``before_run`` wrote to it (to replay that run)."""
        live = self._live_commits(name, before_run)
        if not live:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*[c["path"] for c in live])

    def committed_in(self, name: str, run_id: str) -> bool:
        """Whether ``run_id`` has committed a version of ``name``."""
        return any(c["run_id"] == run_id for c in self.commits(name))

    def write(self, name: str, df: DataFrame, run_id: str,
              partition_by: list[str] | None = None) -> int:
        """Store ``df`` as the next version of ``name``, replacing the table.

        Returns the committed version. ``df`` may read the table's current
        version: the new version goes to a new folder.
        """
        return self._commit(name, df, run_id, "replace", partition_by)

    def append(self, name: str, df: DataFrame, run_id: str) -> int:
        """Add the rows of ``df`` to ``name`` as one committed segment."""
        return self._commit(name, df, run_id, "append", None)

    def _commit(self, name: str, df: DataFrame, run_id: str, kind: str,
                partition_by: list[str] | None) -> int:
        previous = self.latest_commit(name)
        version = 1 if previous is None else previous["version"] + 1
        attempt = uuid.uuid4().hex[:12]
        path = self._data_path(name, version, attempt)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._record(name, version, attempt, run_id, kind, path,
                            self.spark.read.parquet(path).count())

    def publish(self, name: str, staged: str, run_id: str, kind: str = "replace") -> int:
        """Make the latest version of table ``staged`` the next version of ``name``, or with
        ``kind`` "append" a segment added to it.

        Only the commit record is written: both tables share the data, which no
        one changes. ``staged`` has to hold one replacing version.
        """
        (source,) = self._live_commits(staged)
        previous = self.latest_commit(name)
        version = 1 if previous is None else previous["version"] + 1
        return self._record(name, version, uuid.uuid4().hex[:12], run_id, kind,
                            source["path"], source["row_count"])

    def _record(self, name: str, version: int, attempt: str, run_id: str, kind: str, path: str,
                row_count: int) -> int:
        committed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        values = (name, run_id, kind, path, row_count, tf.instant(committed_at))
        record = self.spark.range(0, 1, 1, 1).select(
            *[(v if isinstance(v, Column) else F.lit(v)).cast(f.dataType).alias(f.name)
              for v, f in zip(values, COMMIT_SCHEMA)])
        record.write.mode("errorifexists").parquet(
            self._commit_path(name, version, attempt))
        self.commits(name)
        self._log[name].append({"table_name": name, "run_id": run_id, "kind": kind,
                                "path": path, "row_count": row_count,
                                "committed_at": committed_at, "version": version,
                                "attempt": attempt})
        return version

    def row_count(self, name: str) -> int:
        return sum(int(c["row_count"]) for c in self._live_commits(name))

    def summary(self, names: list[str]) -> DataFrame:
        """``(table_name, row_count)`` of the latest version of each table."""
        rows = [(n, self.row_count(n)) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_id_of(run_ts: dt.datetime) -> str:
    """Identifier of a scheduled run: its processing timestamp."""
    return run_ts.isoformat()


def count_stamped(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows whose ``updated_at`` equals ``run_ts`` (as a one-row frame)."""
    return df.agg(F.count_if(F.col("updated_at") == tf.instant(run_ts))
                  .alias("rows_stamped"))


def _path_of(uri: str) -> str:
    parsed = urlparse(uri)
    return (parsed.path if parsed.scheme else uri).rstrip("/")


def write_table(df: DataFrame, dest: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to ``dest``, refusing a destination that the
    plan itself reads (overwriting an input while reading it destroys it)."""
    target = _path_of(dest)
    for source in df.inputFiles():
        path = _path_of(source)
        if path == target or path.startswith(target + "/"):
            raise ValueError(f"{dest} is read by the plan being written")
    df.write.mode(mode).parquet(dest)
