"""Counter deltas: latest write per batch wins, identical rows count once,
and compaction folds deltas incrementally to the same totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import counters
from tarmac.plans import counters as plans
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up deltas: stream s1 batch 0 written twice identically, batch 1
# replayed later with other numbers; stream s2 is a restarted stream.
FIRST = [
    ("s1", 0, "origin_carrier", "BOS", None, "DL", 10, 2, _t(0)),
    ("s1", 0, "origin_carrier", "BOS", None, "DL", 10, 2, _t(0)),
    ("s1", 0, "origin_carrier", "ATL", None, "FL", 3, 1, _t(0)),
    ("s1", 1, "origin_carrier", "BOS", None, "DL", 5, 1, _t(1)),
    ("s1", 0, "origin_dest", "BOS", "ATL", None, 7, 3, _t(0)),
]
LATER = [
    ("s1", 1, "origin_carrier", "BOS", None, "DL", 8, 2, _t(5)),
    ("s1", 1, "origin_carrier", "ATL", None, "AA", 1, 1, _t(5)),
    ("s2", 0, "origin_carrier", "BOS", None, "DL", 4, 1, _t(6)),
    ("s2", 0, "route_carrier", "BOS", "ATL", "DL", 9, 1, _t(6)),
]


def _deltas(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTER_DELTAS)


def _totals(df):
    return {(r.counter, r.origin, r.dest, r.carrier): (r.delay_sum, r.total)
            for r in df.collect()}


def test_merge_totals(spark):
    merged = _totals(counters.merge_totals(_deltas(spark, FIRST + LATER)))
    assert merged == {
        ("origin_carrier", "BOS", None, "DL"): (10 + 8 + 4, 2 + 2 + 1),
        ("origin_carrier", "ATL", None, "FL"): (3, 1),
        ("origin_carrier", "ATL", None, "AA"): (1, 1),
        ("origin_dest", "BOS", "ATL", None): (7, 3),
        ("route_carrier", "BOS", "ATL", "DL"): (9, 1),
    }


def test_compaction_is_incremental_and_idempotent(spark, scratch):
    state = f"{scratch}/state"
    first = counters.compact_counters(_deltas(spark, FIRST), state)
    assert _totals(counters.compacted_totals(spark, state)) == _totals(
        counters.merge_totals(_deltas(spark, FIRST)))
    everything = _deltas(spark, FIRST + LATER)
    second = counters.compact_counters(everything, state)
    assert second == first + 1
    assert _totals(counters.compacted_totals(spark, state)) == _totals(
        counters.merge_totals(everything))
    # Nothing new: no new version.
    assert counters.compact_counters(everything, state) == second
    progress = {r.stream_name: r.last_batch_id
                for r in counters.folding_progress(spark, state).collect()}
    assert progress == {"s1": 1, "s2": 0}


def test_compaction_on_sample_tables(spark, tables_dir, scratch):
    deltas = spark.read.parquet(f"{tables_dir}/counter_deltas.parquet")
    cut = deltas.agg(F.expr("percentile_approx(written_at, 0.5)")).first()[0]
    state = f"{scratch}/sample-state"
    counters.compact_counters(deltas.where(F.col("written_at") <= cut), state)
    counters.compact_counters(deltas, state)
    got = counters.compacted_totals(spark, state).select(*counters.COUNTER_KEY, "delay_sum",
                                                         "total")
    assert_same_rows(got.toPandas(), counters.merge_totals(deltas).toPandas())


def test_folded_deltas_may_be_purged(spark, scratch):
    state = f"{scratch}/purged"
    counters.compact_counters(_deltas(spark, FIRST), state)
    last = counters.compact_counters(_deltas(spark, LATER), state)   # the first ones are gone
    everything = _totals(counters.merge_totals(_deltas(spark, FIRST + LATER)))
    assert _totals(counters.compacted_totals(spark, state)) == everything
    # A replaced write that turns up again is older than what was folded.
    assert counters.compact_counters(_deltas(spark, [FIRST[3]]), state) == last
    # A folded batch written once more replaces its contribution, whose deltas are gone.
    again = [("s2", 0, "route_carrier", "BOS", "ATL", "DL", 2, 3, _t(9))]
    counters.compact_counters(_deltas(spark, again), state)
    assert _totals(counters.compacted_totals(spark, state)) == everything | {
        ("route_carrier", "BOS", "ATL", "DL"): (2, 3)}


def test_lookup_reads_one_key_of_the_compact_totals(spark, scratch, capsys):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plans.counter_compaction(spark, tables, f"{scratch}/state")
    want = plans.route_lookup(spark, tables).toPandas()
    origin, dest = want[["origin", "dest"]].iloc[0]
    # The deltas are not there to be read.
    got = plans.route_lookup(spark, f"{scratch}/nothing", origin, dest, f"{scratch}/state")
    assert_same_rows(got.toPandas(), want)
    got.explain()
    assert f"EqualTo(origin,{origin})" in capsys.readouterr().out
