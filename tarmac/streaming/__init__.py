"""Structured Streaming jobs over the booking feed and the sheet exports."""
