"""Streaming ingestion of spreadsheet exports as files land in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks.table_store import TableStore
from tarmac.sources import sheets
from tarmac.streaming.feeds import batch_run_id

SHEET_TABLE = "booking_sheets"
SHEET_QUARANTINE = "booking_sheets_quarantine"


class SheetBatchIngest:
    """``foreachBatch`` function: parse the files of a batch, type their
    rows, stamp the processing time and append file rows not stored yet to
    the typed table, bad rows to the quarantine."""

    def __init__(self, store: TableStore, checkpoint: str = ""):
        self.store = store
        self.checkpoint = checkpoint

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(self.checkpoint, batch_id)
        if self.store.committed_in(SHEET_TABLE, run_id):
            return
        processed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        good, bad = sheets.ingest_sheet_rows(sheets.parse_sheet_files(files), processed_at)
        # Only rows of the batch's own files can be there already.
        names = F.broadcast(files.select(sheets.file_name_of("path").alias("file_name")).distinct())
        if self.store.exists(SHEET_TABLE):
            good = sheets.new_rows_only(good, self._stored_rows(SHEET_TABLE, names))
        if self.store.exists(SHEET_QUARANTINE):
            bad = sheets.new_rows_only(bad, self._stored_rows(SHEET_QUARANTINE, names))
        if not self.store.committed_in(SHEET_QUARANTINE, run_id):
            self.store.append(SHEET_QUARANTINE, bad, run_id)
        self.store.append(SHEET_TABLE, good, run_id)

    def _stored_rows(self, table: str, names: DataFrame) -> DataFrame:
        return self.store.read(table).select("file_name", "row_number").join(
            names, "file_name", "left_semi")


def run_sheet_ingest(spark: SparkSession, feed: DataFrame, store: TableStore,
                     checkpoint: str):
    """Ingest every landed file not yet processed, then stop. The query
    checkpoint records processed files, so a restart resumes with the next
    unprocessed file."""
    query = (feed.writeStream.foreachBatch(SheetBatchIngest(store, checkpoint))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
