"""One star over successive loads against full builds from the rows so far."""

import datetime as dt

import pytest

from starcheck.plans import loads
from starcheck.sources import changes
from starcheck.sources.staging import read_all


def test_the_first_load_stores_its_rows_once(spark, work_dir, monkeypatch):
    copies = []
    monkeypatch.setattr(changes, "cut_lineage", lambda rows: copies.append(rows) or rows)
    schema = "k LONG, v STRING"
    kept = changes.ChangedTables(changes.Warehouse(spark, work_dir), {"t": "k"}, {"t": spark.createDataFrame([], schema).schema})
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], schema)
    keys, added, removed = kept.change("t", 1, rows)
    assert (added, removed, copies) == (3, 0, []) and {r.k for r in keys.collect()} == {1, None}
    kept.publish(1)
    assert kept.read("t").exceptAll(rows).isEmpty() and kept.read("t").count() == 3
