"""Column builders for the flight-booking models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "STATUS_BOOKED", "STATUS_FINISHED", "STATUS_CANCELLED", "LIVE_STATUSES",
    "MANUFACTURERS", "status_flag", "seat_row", "seat_position",
    "flight_duration_hours", "utc_date", "day_name", "month_name", "is_weekend",
    "time_of_day_category", "route", "airplane_size_category",
    "airplane_range_category", "whole_months_between", "customer_tier",
    "is_frequent_flyer", "month_start", "week_start", "whole_minutes_between",
    "whole_hours_between", "null_safe_differs", "end_date_or_open", "strip_blanks",
    "instant",
]

# Order status values, matched exactly (case and blanks matter).
STATUS_BOOKED = "Booked"
STATUS_FINISHED = "Finished"
STATUS_CANCELLED = "Cancelled"
LIVE_STATUSES = (STATUS_BOOKED, STATUS_FINISHED)

# Manufacturers counted individually in the daily fleet mix.
MANUFACTURERS = ("Boeing", "Airbus", "Embraer", "Bombardier", "Gulfstream")

# Seat-count upper bounds of the size classes, smallest first; above the
# last bound an airplane has no size class.
SIZE_CLASSES = ((50, "Small"), (100, "Medium"), (200, "Large"), (400, "Very Large"))

# Range upper bounds in km; beyond the last bound the class is ultra-long-haul.
RANGE_CLASSES = ((2500, "Short-haul"), (5000, "Medium-haul"), (10000, "Long-haul"))
ULTRA_LONG_HAUL = "Ultra-long-haul"

# Departure hour buckets (inclusive bounds); hour 0 has no bucket.
TIME_OF_DAY = ((1, 5, "Dawn"), (6, 11, "Morning"), (12, 18, "Afternoon"), (19, 23, "Night"))

# Loyalty tiers by bookings per month of tenure (inclusive upper bounds);
# above the last bound a customer is Gold. The label spelling is the
# published one.
TIERS = ((0.1, "Ocasional"), (0.2, "Regular"), (0.5, "Frequent"), (1.0, "VIP"))
TIER_ABOVE = "Gold"
FREQUENT_FLYER_TIERS = ("Frequent", "VIP", "Gold")

# Open-ended trips (no end time) count as ending on this date.
OPEN_END_DATE = dt.date(2050, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_flag(status: Column | str, value: str) -> Column:
    """TRUE when the status equals ``value`` exactly; never NULL."""
    return F.coalesce(_col(status) == F.lit(value), F.lit(False))


def seat_row(seat: Column | str) -> Column:
    """All but the last character of the seat, kept as text."""
    s = _col(seat)
    return F.substring(s, F.lit(1), F.greatest(F.length(s) - 1, F.lit(0)))


def seat_position(seat: Column | str) -> Column:
    """The last character of the seat; empty for an empty seat."""
    s = _col(seat)
    return F.when(F.length(s) == 0, F.lit("")).otherwise(F.substring(s, -1, 1))


def flight_duration_hours(start: Column | str, end: Column | str) -> Column:
    """Whole epoch seconds from start to end, in hours; may be negative."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(ts))


def day_name(d: Column | str) -> Column:
    """Full English day name."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday; FALSE when the date is NULL."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


def time_of_day_category(ts: Column | str) -> Column:
    """Bucket of the departure hour; NULL for hour 0 and for NULL."""
    hour = F.hour(_col(ts))
    expr = None
    for low, high, label in TIME_OF_DAY:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def route(origin: Column | str, destination: Column | str) -> Column:
    """Directional route text; NULL if either city is NULL."""
    return F.concat(_col(origin), F.lit(" - "), _col(destination))


def airplane_size_category(max_seats: Column | str) -> Column:
    """Size class by seats; NULL above the largest bound or for NULL."""
    seats = _col(max_seats)
    expr = None
    for bound, label in SIZE_CLASSES:
        cond = seats <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def airplane_range_category(max_distance: Column | str) -> Column:
    """Range class by km; NULL stays NULL."""
    km = _col(max_distance)
    expr = None
    for bound, label in RANGE_CLASSES:
        cond = km <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(km > RANGE_CLASSES[-1][0], F.lit(ULTRA_LONG_HAUL))


def whole_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Months from ``earlier`` to ``later``: 12 per year plus months plus
    days/31 (days ignored when both are month ends), truncated toward zero."""
    return F.months_between(_col(later), _col(earlier), False).cast("int")


def customer_tier(total_bookings: Column | str, months: Column | str) -> Column:
    """Loyalty tier from bookings per month of tenure.

    NULL when the tenure is 0 or NULL or there are no bookings.
    """
    n = _col(total_bookings)
    m = _col(months)
    rate = n.cast("double") / m.cast("double")
    expr = F.when(m.isNull() | (m == 0) | n.isNull() | (n == 0), F.lit(None).cast("string"))
    for bound, label in TIERS:
        expr = expr.when(rate <= bound, F.lit(label))
    return expr.when(rate > TIERS[-1][0], F.lit(TIER_ABOVE))


def is_frequent_flyer(tier: Column | str) -> Column:
    """Tier is Frequent, VIP or Gold; FALSE for NULL."""
    return F.coalesce(_col(tier).isin(*FREQUENT_FLYER_TIERS), F.lit(False))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def whole_minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    secs = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (secs / F.lit(60_000_000)).cast("long")


def whole_hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole hours from ``earlier`` to ``later``, truncated toward zero."""
    secs = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (secs / F.lit(3_600_000_000)).cast("long")


def null_safe_differs(a: Column, b: Column) -> Column:
    """TRUE when two values differ, NULL counting as a value."""
    return ~a.eqNullSafe(b)


def end_date_or_open(end: Column | str) -> Column:
    """End date of a trip; a missing end counts as a far-future date."""
    return F.coalesce(F.to_date(_col(end)), F.lit(OPEN_END_DATE))


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def instant(moment: dt.datetime) -> Column:
    """A timestamp literal; a datetime without a zone is taken as UTC, whatever
    the time zone of the machine that plans the job."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)).cast("long"))
