"""Export folders that are finished over several runs.  All lines are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import export_ledger, exports
from tests.compare import assert_same_rows
from tests.test_exports import ROWS, _files


class Store:
    """Export files that appear one by one, and which folders were read."""

    def __init__(self, spark, folder):
        self.spark, self.state, self.rows, self.reads = spark, f"{folder}/state", [], []

    def files(self):
        return _files(self.spark, self.rows)

    def load(self):
        def read(folders):
            self.reads += folders
            return self.files().where(F.regexp_extract("file_path", "^(.*)/", 1).isin(folders)).select("file_path", "line_no", "line")
        return export_ledger.load_finished_folders(self.spark, self.files().select("file_path"), read, self.state)

    def ledger(self):
        return {r["folder"].rsplit("/", 1)[1]: tuple(r)[3:] for r in export_ledger.export_ledger(self.spark, self.state).collect()}


def _tables_match(store):
    got = export_ledger.loaded_snapshots(store.spark, store.state)
    want = exports.snapshot_rows(store.files())
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())
    legs = exports.leg_table(exports.export_folder_scan(store.files()))
    assert_same_rows(export_ledger.loaded_legs(store.spark, store.state).toPandas(), legs.toPandas())


def test_ledger(spark, scratch):
    store = Store(spark, scratch)
    store.rows = list(ROWS)
    store.load()
    ledger = store.ledger()
    assert ledger["origin_carrier.9"] == ("superseded", None, None)
    assert ledger["origin_carrier.10"] == ("loaded", 6, 3)
    assert ledger["origin_carrier.11"] == ("incomplete", None, None)
    assert ledger["trip_legs.2"] == ("loaded", 3, 1)
    assert not any(f.endswith("origin_carrier.9") for f in store.reads)
    _tables_match(store)
    assert store.load() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival(spark, scratch, seed):
    at_once = Store(spark, f"{scratch}/a")
    at_once.rows = list(ROWS) + [("/exports/run1/origin_carrier.010/_SUCCESS", None, None),
                                 ("/exports/run1/origin_carrier.010/part-0", 1, "LAX,1,AA")]
    at_once.load()
    store, rows = Store(spark, f"{scratch}/b"), list(at_once.rows)
    # A marker comes after its folder's files; folders come in any order.
    folders = sorted({r[0].rsplit("/", 1)[0] for r in rows})
    random.Random(seed).shuffle(folders)
    for i in range(0, len(folders), 3):
        for marker in (False, True):
            store.rows += [r for r in rows if r[0].rsplit("/", 1)[0] in folders[i:i + 3] and r[0].endswith("_SUCCESS") == marker]
            store.load()
    assert store.ledger() == at_once.ledger()
    assert len(store.reads) == len(set(store.reads))
    _tables_match(store)
