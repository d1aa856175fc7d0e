"""Readers of the raw deliveries and of exported files."""

from tarmac.sources.raw import Sources, read_source
from tarmac.sources.current import (
    current_bookings,
    current_customers,
    current_trips,
    latest_by_key,
    rows_as_of,
)

__all__ = [
    "Sources",
    "read_source",
    "latest_by_key",
    "rows_as_of",
    "current_bookings",
    "current_customers",
    "current_trips",
]
