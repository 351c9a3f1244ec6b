"""Tables replaced by writing a new version, never by deleting the old one.

A versioned table at ``root`` keeps its rows in ``data/<run id>/<part>`` folders and one
small marker file per version, which says where each part lies.  A run writes its parts
first and then creates the next marker.  That succeeds for one run only: another that
began at the same version is told, and starts again from the new one.  A run that dies
before its marker is never read, and nothing a reader may be using is removed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.storage import create_file, entry_names, exists, file_text

T = TypeVar("T")


class Version(NamedTuple):
    number: int
    parts: dict[str, list[str]]  # the folders of each part
    notes: dict[str, Any]


NO_VERSION = Version(-1, {}, {})


class Conflict(RuntimeError):
    """Another run has committed since this one read the table."""


def _marker(root: str, number: int) -> str:
    return f"{root}/versions/{number:012d}.json"


def _numbers(spark: SparkSession, root: str) -> int:
    """How many versions there are.  Their numbers have no gaps, so a few markers tell."""
    there = lambda n: exists(spark, _marker(root, n))
    if not there(0):
        return 0
    low, high = 0, 1
    while there(high):
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    return high


def current(spark: SparkSession, root: str) -> Version:
    """The newest committed version; ``NO_VERSION`` if there is none."""
    newest = _numbers(spark, root) - 1
    for number in range(newest, -1, -1):
        for _ in range(50):  # a marker that is being written right now is still empty
            if text := file_text(spark, _marker(root, number)):
                found = json.loads(text)
                return Version(newest, found["parts"], found["notes"])
            time.sleep(0.1)
    return NO_VERSION._replace(number=newest)


def commit(spark: SparkSession, root: str, parts: Mapping[str, DataFrame], after: Version | None = None,
           add: Mapping[str, DataFrame] | None = None, slices: Mapping[str, tuple[DataFrame, Column, list[str]]] | None = None,
           notes: Mapping[str, Any] | None = None) -> int:
    """Write the next version of the table at ``root`` and return its number.

    ``parts`` replace what the table has under their names, ``add`` puts rows to it, and
    other parts stay as they are.  ``slices`` replace some slices of a part: the rows, a
    column that names each row's slice, and all names that are replaced.  Give as
    ``after`` the version that the rows were worked out from; if the table has moved on,
    :class:`Conflict` is raised.
    """
    base = current(spark, root) if after is None else after
    run = f"{root}/data/{uuid.uuid4().hex}"
    placed = dict(base.parts)
    for name, df in parts.items():
        df.write.parquet(f"{run}/{name}")
        placed[name] = [f"{run}/{name}"]
    for name, df in (add or {}).items():
        df.write.parquet(f"{run}/{name}")
        placed[name] = [*placed.get(name, []), f"{run}/{name}"]
    for name, (df, slice_of, replaced) in (slices or {}).items():
        # All tasks write: many slices are dealt whole, a few are each spread over several.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.pmod(F.xxhash64(*df.columns), F.lit(-(-tasks // max(1, len(replaced)))))
        (df.withColumn("_slice", slice_of).repartition(tasks, "_slice", spread)
         .write.partitionBy("_slice").parquet(f"{run}/{name}"))
        there = set(entry_names(spark, f"{run}/{name}"))
        for s in replaced:
            placed[f"{name}/{s}"] = [f"{run}/{name}/_slice={s}"] if f"_slice={s}" in there else []
    return _publish(spark, root, base, placed, {**base.notes, **(notes or {})})


def _publish(spark: SparkSession, root: str, base: Version, parts: dict[str, list[str]], notes: Mapping[str, Any]) -> int:
    number = base.number + 1
    if not create_file(spark, _marker(root, number), json.dumps({"parts": parts, "notes": notes})):
        raise Conflict(f"version {number} of {root} exists already")
    return number


def until_committed(attempt: Callable[[], T]) -> T:
    """Repeat ``attempt`` for as long as other runs commit first."""
    while True:
        try:
            return attempt()
        except Conflict:
            time.sleep(0.1)


def read(spark: SparkSession, root: str, part: str, version: Version | None = None) -> DataFrame | None:
    """Part ``part`` of a version, the newest by default; None if it has none."""
    folders = (version or current(spark, root)).parts.get(part)
    return spark.read.parquet(*folders) if folders else None


# ------------------------------------------------------------------ keyed tables
#
# A keyed table is a versioned table of slices, such as one per month.  An update writes
# the slices that it touches anew and leaves the others where they are.


def slice_names(version: Version, part: str = "rows") -> list[str]:
    return [name.removeprefix(f"{part}/") for name in version.parts if name.startswith(f"{part}/")]


def read_slices(spark: SparkSession, root: str, schema: str, slices: list[str] | None = None,
                part: str = "rows", version: Version | None = None) -> DataFrame:
    """The rows of a keyed table, or of some slices of it."""
    version = version or current(spark, root)
    names = slice_names(version, part) if slices is None else slices
    folders = [folder for name in names for folder in version.parts.get(f"{part}/{name}", [])]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_slices(changes: DataFrame, root: str, schema: str, slice_of: Column,
                  merge: Callable[[DataFrame], DataFrame], writer: str | None = None, batch_id: int = 0) -> None:
    """Merge ``changes`` into the keyed table at ``root``.

    ``slice_of`` names the slice of a row by its key, in letters, digits and dashes.
    ``merge`` gets the stored rows of the touched slices together with the changes, both
    of ``schema``, and returns what the slices hold from now on.  An update by a stream
    names its ``writer`` and ``batch_id``; one that the table already holds changes nothing.
    """
    spark = changes.sparkSession
    name = F.coalesce(slice_of.cast("string"), F.lit("none"))
    touched = [r[0] for r in changes.select(name).distinct().collect()]

    def attempt() -> None:
        base = current(spark, root)
        if not touched or writer is not None and base.notes.get(writer, -1) >= batch_id:
            return
        merged = merge(read_slices(spark, root, schema, touched, version=base).unionByName(changes))
        commit(spark, root, {}, base, slices={"rows": (merged, name, touched)}, notes={writer: batch_id} if writer else None)

    until_committed(attempt)
