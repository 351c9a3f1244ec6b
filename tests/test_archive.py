"""Text files of flight lines become typed flights, each file once.  All lines
are made up for the test."""

from __future__ import annotations

from pathlib import Path

from tarmac.plans import delays
from tarmac.sources.archive import archive_rejects, archived_flights, load_archive


def _line(origin: str, dest: str, delay: int = 5) -> str:
    return f"2008,2008-04-03,101,{origin},{dest},1,DL,900,{delay},905,556,{delay},0,4"


HEADER = "Year,FlightDate,FlightNum,Origin,Dest,Market,Carrier,a,b,c,d,e,f,g"


def test_each_file_is_loaded_once(spark, scratch):
    folder, table = Path(scratch) / "two words", f"{scratch}/table"
    folder.mkdir()
    (folder / "a.txt").write_text("\r\n".join([HEADER, _line("BOS", "ATL"), _line("BOS", "ATL"), "short,line", ""]) + "\n")
    assert load_archive(spark, str(folder), table) == 1
    first = {r.line_id for r in archived_flights(spark, table).collect()}
    assert len(first) == 2                       # equal lines are two records
    (folder / "b.txt").write_text("\n".join([_line("ATL", "LAX"), _line("BOS", "ATL")]))
    assert load_archive(spark, str(folder), table) == 1
    assert load_archive(spark, str(folder), table) == 0
    flights = archived_flights(spark, table)
    ids = [r.line_id for r in flights.collect()]
    assert len(ids) == len(set(ids)) == 4 and first < set(ids)
    assert {r.dow for r in flights.collect()} == {4}
    assert sorted(r.value for r in archive_rejects(spark, table).collect()) == ["", "short,line"]
    ranked = delays.top_airports(spark, "", flights=flights).collect()
    assert [(r.airport, r.total) for r in ranked] == [("ATL", 4), ("BOS", 3), ("LAX", 1)]


def test_files_get_the_same_ids_in_every_table(spark, scratch):
    (Path(scratch) / "in").mkdir()
    (Path(scratch) / "in" / "a.txt").write_text("\n".join([_line("BOS", "ATL", k % 3) for k in range(9)]))
    ids = []
    for table in ("one", "two"):
        load_archive(spark, f"{scratch}/in", f"{scratch}/{table}")
        ids.append({r.line_id for r in archived_flights(spark, f"{scratch}/{table}").collect()})
    assert ids[0] == ids[1] and len(ids[0]) == 9


def test_an_empty_folder_gives_an_empty_table(spark, scratch):
    assert load_archive(spark, f"{scratch}/none", f"{scratch}/table") == 0
    assert archived_flights(spark, f"{scratch}/table").count() == 0
