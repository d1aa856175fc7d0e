"""Run parameters shared by every job.

No transform reads the clock: the reporting date (``as_of``), the processing
timestamp stamped into ``updated_at`` (``run_ts``) and the first day of the
calendar spine are passed in, so that a run can be repeated exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# First day of operations: the calendar spine of the daily tables starts here.
OPERATIONS_START = dt.date(2024, 8, 1)

# Reporting date and processing time of the scheduled run that the packaged
# jobs reproduce.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)

# Cut-over of the previous scheduled run; incremental jobs refresh from it.
PREVIOUS_RUN_TS = dt.datetime(2026, 3, 1, 0, 0, 0)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one run.

    as_of: the run date; the daily spine ends the day before it.
    run_ts: processing time (UTC) written to ``updated_at``.
    spine_start: first date of the calendar spine.
    order_lookback_days: the order mart refreshes flights from
        ``as_of - order_lookback_days`` onward.
    """

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS
    spine_start: dt.date = OPERATIONS_START
    order_lookback_days: int = 2

    def at(self, when: dt.datetime) -> "RunParams":
        """The same parameters for a run at ``when`` (date and timestamp)."""
        return replace(self, as_of=when.date(), run_ts=when)
