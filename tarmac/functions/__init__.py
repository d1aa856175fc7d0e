"""Column expressions shared by the models and reports.

Every builder returns a ``Column`` of built-in Spark functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from tarmac.functions import columns
from tarmac.functions.columns import (
    LIVE_STATUSES,
    MANUFACTURERS,
    STATUS_BOOKED,
    STATUS_CANCELLED,
    STATUS_FINISHED,
    airplane_range_category,
    airplane_size_category,
    customer_tier,
    day_name,
    end_date_or_open,
    flight_duration_hours,
    instant,
    is_frequent_flyer,
    is_weekend,
    month_name,
    month_start,
    null_safe_differs,
    route,
    seat_position,
    seat_row,
    status_flag,
    strip_blanks,
    time_of_day_category,
    utc_date,
    week_start,
    whole_hours_between,
    whole_minutes_between,
    whole_months_between,
)

__all__ = columns.__all__
