"""Writers of stored tables and exported folders."""

from tarmac.sinks.table_store import TableStore

__all__ = ["TableStore"]
