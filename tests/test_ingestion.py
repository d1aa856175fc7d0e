"""Typing of spreadsheet exports and flattening of specification files, on
made-up rows that include the malformed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tarmac import schemas
from tarmac.sources import sheets

RUN = dt.datetime(2026, 7, 1)

# Made-up export rows, malformed on purpose.
SHEET_ROWS = [
    ("f1.csv", 2, "100", "5", "7", " 12.50 ", " 3A ", "Booked "),
    ("f1.csv", 2, "100", "5", "7", " 12.50 ", " 3A ", "Booked "),
    ("f1.csv", 3, "101", "5", "7", "€12.50", "3B", "Booked"),
    ("f1.csv", 4, "102", None, "7", "1.00", "3C", "Booked"),
    ("f1.csv", 5, "#REF!", "5", "7", "1.00", "3C", "Booked"),
    ("f1.csv", 6, "103", "5", "7", "-12.5", "", ""),
    ("f1.csv", 7, "104", "5", "7", "12,50", "3D", "Booked"),
    ("f1.csv", 8, "105", "5", " 9000000000000 ", "N/A", "3D", "Booked"),
    ("f2.csv", 2, "106", "5", "7000....0", "1", "x", "CANCELLED"),
    ("f2.csv", 3, "99999999999999999999", "5", "7", "1", "x", "Booked"),
    ("f2.csv", 4, "107", "5", "7", "12345678901", "x", "Booked"),
    ("f2.csv", 5, "108", "5", "7", "1234567890.12", "x", "Booked"),
]


def test_sheet_rows_are_typed_and_bad_rows_quarantined(spark):
    rows = spark.createDataFrame(SHEET_ROWS, schemas.BOOKING_SHEET_ROWS)
    good, bad = sheets.ingest_sheet_rows(rows, RUN)
    got = sorted(tuple(r)[:8] for r in good.collect())
    assert got == [("f1.csv", 2, 100, 5, 7, Decimal("12.50"), "3A", "Booked"),
                   ("f1.csv", 6, 103, 5, 7, Decimal("-12.50"), None, None),
                   ("f2.csv", 5, 108, 5, 7, Decimal("1234567890.12"), "x", "Booked")]
    failed = {(r.file_name, r.row_number): r.failed_column for r in bad.collect()}
    assert failed == {("f1.csv", 3): "price", ("f1.csv", 4): "customer_id",
                      ("f1.csv", 5): "order_id", ("f1.csv", 7): "price",
                      ("f1.csv", 8): "price", ("f2.csv", 2): "trip_id",
                      ("f2.csv", 3): "order_id", ("f2.csv", 4): "price"}
    assert all(r.loaded_at == RUN for r in good.collect())


def test_csv_files_round_trip(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "bookings_export_D1_2024-07-01.csv").write_text(
        "order_id,customer_id,trip_id,price,seat_number_assigned,status\n"
        "1,5,7,12.50,3A,Booked\n"
        "\n"
        "2,5,7,\"12,50\",3B, Finished\n")
    rows = sheets.read_sheet_files(spark, str(folder))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("bookings_export_D1_2024-07-01.csv", 2, "1", "5", "7", "12.50", "3A",
                    "Booked"),
                   ("bookings_export_D1_2024-07-01.csv", 4, "2", "5", "7", "12,50", "3B",
                    " Finished")]


def test_new_rows_only(spark):
    rows = spark.createDataFrame(SHEET_ROWS, schemas.BOOKING_SHEET_ROWS)
    good, _ = sheets.ingest_sheet_rows(rows, RUN)
    assert sheets.new_rows_only(good, good).count() == 0


# Made-up specification lines, malformed on purpose.
DOC_LINES = [
    ("a.json", 1, '{"Boeing": {"M1": {"max_seats": 50, "max_weight": 100, '
                  '"max_distance": 2500, "engine_type": "Turbofan"}, '
                  '"M2": {"max_seats": null, "engine_type": null}}}', dt.datetime(2024, 6, 1)),
    ("a.json", 2, '{"Airbus": {"X1": {"max_seats": "  120 ", "max_weight": "61000", '
                  '"max_distance": "abc", "engine_type": "Turboprop"}}}', dt.datetime(2024, 6, 1)),
    ("b.json", 1, '{"Boeing": {"M1": {"max_seats": 58, "engine_type": "Turbofan"}}}',
     dt.datetime(2024, 7, 1)),
    ("b.json", 2, '{"Embraer": {"E-CUT": {"max_seats": 88, "max_wei', dt.datetime(2024, 7, 1)),
    ("b.json", 3, '', dt.datetime(2024, 7, 1)),
]


def _python_flatten(lines):
    """A plain-Python reading of the specification lines."""
    import json

    def as_int(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and v.strip().lstrip("-").isdigit() and v.strip().isascii():
            return int(v.strip())
        return None

    best = {}
    for file_name, line_number, doc, loaded_at in lines:
        try:
            parsed = json.loads(doc)
        except (ValueError, TypeError):
            continue
        for maker, models in parsed.items():
            for model, spec in models.items():
                spec = spec or {}
                rank = (loaded_at, file_name, line_number)
                row = (as_int(spec.get("max_seats")), as_int(spec.get("max_weight")),
                       as_int(spec.get("max_distance")), spec.get("engine_type"), loaded_at)
                if (maker, model) not in best or best[(maker, model)][0] < rank:
                    best[(maker, model)] = (rank, row)
    return {k: v[1] for k, v in best.items()}
