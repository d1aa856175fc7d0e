"""The stored full build equals the standalone builds, and a finished run
started again stores nothing."""

from __future__ import annotations

from tarmac import jobs
from tarmac.config import RunParams
from tarmac.plans import runs
from tarmac.plans.models import MODEL_NAMES
from tarmac.sinks.table_store import TableStore
from tarmac.sources import Sources
from tests.frames import assert_same_rows, spark_rows


def test_stored_models_equal_their_builds(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    report = {r.table_name: r.row_count
              for r in jobs.run_full_build(spark, sf0001, store=store).collect()}
    assert set(report) == set(MODEL_NAMES)
    for name in MODEL_NAMES:
        stored = store.read(name)
        built = getattr(jobs, f"build_{name}")(spark, sf0001)
        assert stored.columns == built.columns, name
        assert report[name] == built.count(), name
        assert_same_rows(spark_rows(stored), spark_rows(built), name)
    again: list[str] = []
    runs.run_full_build(Sources(spark, sf0001), store, RunParams(), on_stored=again.append)
    assert again == []
