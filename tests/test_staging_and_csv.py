"""Staging views, generic CSV loading and the guarded table writer, on
made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac import schemas
from tarmac.sinks.table_store import write_table
from tarmac.sources import Sources
from tarmac.sources.csv_exports import ingest_csv
from tarmac.sources.staging import publish_staging_views


def test_staging_views_keep_declared_columns(spark, sf0001):
    views = publish_staging_views(Sources(spark, sf0001))
    assert spark.table("stg_bookings").columns == \
        [f.name for f in schemas.BOOKINGS.fields]
    assert set(views) == {"customers", "customer_groups", "airplanes", "airplane_models",
                          "trips", "bookings"}


def test_csv_round_trip_of_a_source(spark, sf0001, tmp_path):
    src = Sources(spark, sf0001)
    trips = src.trips.drop("loaded_at")
    out = str(tmp_path / "trips_csv")
    trips.write.option("header", "true").csv(out)
    run = dt.datetime(2026, 7, 1)
    loaded = ingest_csv(spark, out, schemas.TRIPS, run)
    def trimmed(v):
        return (v.strip() or None) if isinstance(v, str) else v

    expected = [tuple(trimmed(v) for v in r) for r in src.trips.drop("loaded_at").collect()]
    got = [tuple(r) for r in loaded.drop("loaded_at").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.loaded_at for r in loaded.select("loaded_at").distinct().collect()} == {run}


def test_padded_and_bad_values(spark, tmp_path):
    # Made-up export with padded, empty and unparsable fields.
    path = tmp_path / "airplanes.csv"
    path.write_text("airplane_id,airplane_model,manufacturer\n 7 , M1 ,Boeing\nx,,Airbus\n")
    rows = ingest_csv(spark, str(path), schemas.AIRPLANES, dt.datetime(2026, 7, 1)).collect()
    assert [tuple(r)[:3] for r in rows] == [(7, "M1", "Boeing"), (None, None, "Airbus")]


def test_writer_refuses_its_own_input(spark, tmp_path):
    dest = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "k long").write.parquet(dest)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(dest), dest, mode="overwrite")
    write_table(spark.read.parquet(dest), str(tmp_path / "u"))
    assert spark.read.parquet(str(tmp_path / "u")).count() == 1
