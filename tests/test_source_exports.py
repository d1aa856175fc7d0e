"""Exports with quoted separators, quotes and line breaks; loading them twice.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tarmac import jobs, schemas
from tarmac.config import RunParams
from tarmac.sinks.table_store import TableStore
from tarmac.sources import Sources, csv_exports, sheets, staging

RUN = dt.datetime(2026, 7, 1)
NAMES = ['Ann "A" Lee', "Bo,\nthe second", "back\\slash", "tab\tin", "  outer  ", '"', "é\r\nü", ""]


def write_groups(path, names, first_id=1):
    """One file; repeated names give equal records if their ids are equal."""
    lines = ["customer_group_id,type,name,registry_number"]
    for i, name in enumerate(names):
        quoted = '"' + name.replace('"', '""') + '"'
        lines.append(f"{first_id + i},,{quoted},RG")
    path.write_bytes(("\n".join(lines) + "\n").encode())


def load(store, path, run_id):
    return csv_exports.load_exports(store, str(path), "groups", schemas.CUSTOMER_GROUPS, RUN, run_id)


def test_texts_survive_and_a_second_load_adds_nothing(spark, scratch, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    write_groups(folder / "a.csv", NAMES)
    with (folder / "a.csv").open("ab") as file:
        file.write(b"x9,,bad id,RG\n50,,twice,RG\n50,,twice,RG\n,,no id,\n")
    store = TableStore(spark, f"{scratch}/store")
    rows = load(store, folder, "run-1").collect()
    expected = [(i, name.strip() or None) for i, name in enumerate(NAMES, 1)] + [
        (50, "twice"), (50, "twice"), (None, "no id")]
    assert sorted(((r.customer_group_id, r.name) for r in rows), key=repr) == sorted(expected, key=repr)
    assert {r.loaded_at for r in rows} == {RUN} and {r.type for r in rows} == {None}
    (bad,) = store.read("groups_quarantine").collect()
    assert (bad.customer_group_id, bad.name, bad.failed_column, bad.record) == (
        "x9", "bad id", "customer_group_id", len(NAMES) + 1)

    write_groups(folder / "b.csv", ["new"], 80)
    with (folder / "a.csv").open("ab") as file:
        file.write(b"81,,added,RG\n")
    again = load(store, folder, "run-2")
    assert again.count() == len(rows) + 2 and load(store, folder, "run-3").count() == len(rows) + 2
    assert store.read("groups_quarantine").count() == 1


def test_sheet_records_with_line_breaks_stay_whole(spark, tmp_path):
    text = ('order_id,customer_id,trip_id,price,seat_number_assigned,status\r\n'
            '1,2,3,4.5,"window,\nplease ""now""",Booked\r\n\r\n5,6,7,8,,Finished')
    (tmp_path / "desk.csv").write_bytes(text.encode())
    rows = sheets.read_sheet_files(spark, str(tmp_path)).orderBy("row_number").collect()
    assert [(r.row_number, r.order_id, r.seat_number_assigned, r.status) for r in rows] == [
        (2, "1", 'window,\nplease "now"', "Booked"), (4, "5", None, "Finished")]


def test_long_fields_in_sheets(spark, tmp_path):
    seat = "x" * 200_000 + '""' * 5_000
    (tmp_path / "desk.csv").write_text(f'h,h,h,h,h,h\n1,2,3,4,"{seat}",Booked\n')
    (row,) = sheets.read_sheet_files(spark, str(tmp_path)).collect()
    assert row.seat_number_assigned == seat.replace('""', '"')


def test_staging_relations_are_views_by_name(spark, sf0001):
    report = {r.relation_name: r for r in jobs.publish_staging_relations(spark, sf0001, RunParams()).collect()}
    assert set(report) == set(staging.RELATIONS)
    for relation, name in staging.RELATIONS.items():
        source = Sources(spark, sf0001).table(name)
        named = spark.sql(f"SELECT * FROM {relation}")
        assert named.columns == source.columns == report[relation].column_names
        assert named.count() == source.count() == report[relation].n_rows
        # A view reads the delivery itself.
        assert set(named.inputFiles()) == set(source.inputFiles())
