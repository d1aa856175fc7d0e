"""A small hand-built booking world with hand-computed expectations.

Customers 1, 2 and 3; airplane 1 is a Boeing M1 with 200 seats, 2 an Airbus
M1 with 500 seats (the shared model name catches a join on one key column)
and 3 an Embraer without a model row. Every row is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tarmac import schemas
from tarmac.sources import Sources

LOADED = dt.datetime(2024, 8, 1, 0, 0)
START = dt.date(2024, 8, 1)
AS_OF = dt.date(2024, 8, 10)


def ts(day, hour, minute=0):
    return dt.datetime(2024, 8, day, hour, minute)


def base_rows():
    return {
        "customers": [(1, "Ann", 1, "ann@example.com", "555-1", LOADED),
                      (2, "Bo", 1, "bo@example.com", "555-2", LOADED),
                      (3, "Cy", None, "cy@example.com", "555-3", LOADED)],
        "customer_groups": [(1, "Company", "Acme", "RG-1", LOADED)],
        "airplanes": [(1, "M1", "Boeing", LOADED), (2, "M1", "Airbus", LOADED),
                      (3, "E9", "Embraer", LOADED)],
        "airplane_models": [("Boeing", "M1", 200, 80000, 5000, "Turbofan", LOADED),
                            ("Airbus", "M1", 500, 90000, 9000, "Turbofan", LOADED)],
        "trips": [(1, "A", "B", 1, ts(2, 6), ts(2, 8, 30), LOADED),
                  (2, "A", "B", 1, ts(3, 0, 30), ts(3, 1, 30), LOADED),
                  (3, "B", "A", 2, ts(3, 19), ts(3, 22), LOADED),
                  (4, "A", "C", 3, ts(10, 12), ts(10, 13), LOADED)],
        "bookings": [(1, 1, 1, Decimal("100"), "12A", "Finished", LOADED),
                     (2, 2, 1, Decimal("50"), "1B", "Cancelled", LOADED),
                     (3, 1, 3, Decimal("200"), "3C", "Booked", LOADED),
                     (4, 1, 4, Decimal("80"), "4D", "Booked", LOADED),
                     (5, 2, 99, Decimal("10"), None, "Finished", LOADED)],
    }


def sources_from(spark, rows) -> Sources:
    frames = {name: spark.createDataFrame(data, schemas.SOURCES[name])
              for name, data in rows.items()}
    return Sources.from_frames(spark, frames)
