"""Versioned and keyed tables: nothing is lost when runs meet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import versioned

SCHEMA = "k string, day string, n bigint"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sum(rows):
    return rows.groupBy("k", "day").agg(F.sum("n").alias("n"))


def _content(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_commit_that_was_overtaken_is_told(spark, scratch):
    base = versioned.current(spark, scratch)
    versioned.commit(spark, scratch, {"a": _rows(spark, [("x", "d", 1)])}, after=base)
    with pytest.raises(versioned.Conflict):
        versioned.commit(spark, scratch, {"a": _rows(spark, [("y", "d", 1)])}, after=base)
    assert _content(versioned.read(spark, scratch, "a")) == [("x", "d", 1)]
    for n in range(5):
        versioned.commit(spark, scratch, {"b": _rows(spark, [("z", "d", n)])}, add={"log": _rows(spark, [("l", "d", n)])})
    assert versioned.current(spark, scratch).number == 5
    assert _content(versioned.read(spark, scratch, "b")) == [("z", "d", 4)]
    assert [r[2] for r in _content(versioned.read(spark, scratch, "log"))] == list(range(5))


def test_updates_touch_their_slices_only_and_count_once(spark, scratch):
    table = f"{scratch}/t"
    update = lambda rows, batch: versioned.update_slices(
        _rows(spark, rows), table, SCHEMA, F.col("day"), _sum, "stream", batch)
    update([("a", "mon", 1), ("a", "tue", 1), ("b", None, 5)], 0)
    before = versioned.current(spark, table).parts
    update([("a", "mon", 2), ("c", "mon", 7)], 1)
    update([("a", "mon", 2), ("c", "mon", 7)], 1)
    after = versioned.current(spark, table)
    assert after.number == 1 and before["rows/tue"] == after.parts["rows/tue"] and before["rows/mon"] != after.parts["rows/mon"]
    assert _content(versioned.read_slices(spark, table, SCHEMA).na.fill("none")) == [
        ("a", "mon", 3), ("a", "tue", 1), ("b", "none", 5), ("c", "mon", 7)]
    assert _content(versioned.read_slices(spark, table, SCHEMA, ["mon"])) == [("a", "mon", 3), ("c", "mon", 7)]


def test_two_updates_at_once_are_both_kept(spark, scratch):
    table, other = f"{scratch}/t", []

    def merge(rows):
        if not other:  # another run commits while this one is at work
            other.append(versioned.update_slices(_rows(spark, [("a", "mon", 10)]), table, SCHEMA, F.col("day"), _sum, "second", 0))
        return _sum(rows)

    versioned.update_slices(_rows(spark, [("a", "mon", 1)]), table, SCHEMA, F.col("day"), merge, "first", 0)
    assert _content(versioned.read_slices(spark, table, SCHEMA)) == [("a", "mon", 11)]
