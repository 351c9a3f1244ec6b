"""Physical plans: no Python in the hot path, no cartesian products, pruned
scans, and top-k limits applied before the shuffle."""

from __future__ import annotations

import pytest

from tarmac.plans.catalog import BATCH_JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_airports", "top_carriers_by_origin", "trip_options",
                                  "best_itinerary_all", "merge_totals", "snapshot_top_k",
                                  "attach_airport_names", "best_itinerary"])
def test_no_python_or_cartesian(spark, tables_dir, name):
    plan = _plan(BATCH_JOBS[name](spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(BATCH_JOBS["top_airports"](spark, tables_dir))
    assert "msg_key" not in plan and "received_at" not in plan


def test_per_key_top_k_limits_before_shuffle(spark, tables_dir):
    df = BATCH_JOBS["top_carriers_by_route"](spark, tables_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized
