"""The command line lists jobs, runs a batch job into a new folder, and
refuses to write over an existing one."""

from __future__ import annotations

import os

import pytest

from tarmac.__main__ import main


def test_list(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "top_airports" in names and "trip_options" in names


def test_run_writes_result(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{scratch}/top_airports"
    main(["run", "top_airports", "--tables", tables, "--out", out])
    result = spark.read.parquet(out)
    assert result.columns == ["airport", "total", "rank"]
    assert result.count() == 10
    with pytest.raises(Exception):
        main(["run", "top_airports", "--tables", tables, "--out", out])


def test_run_on_the_typed_table(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    flights, out = f"{scratch}/flights", f"{scratch}/top_airports"
    main(["run", "ingest_flights", "--tables", tables, "--out", flights])
    main(["run", "top_airports", "--tables", tables, "--flights", flights, "--out", out])
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(SystemExit):
        main(["run", "merge_totals", "--tables", tables, "--flights", flights])
