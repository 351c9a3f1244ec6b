"""Stored delay counters: per-batch deltas written by streaming jobs, merged
into totals on read or folded into a compact table.

A delta row is ``(stream_name, batch_id, counter, origin, dest, carrier,
delay_sum, total, written_at)``.  A batch may be written more than once (a
retried write lands twice; a batch replayed after a restart is written again,
possibly with other numbers): only the rows carrying a batch's latest
``written_at`` are valid, and identical rows count once.  A restarted stream
with a fresh checkpoint writes under a new stream name, so batch ids never
collide across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tarmac import versioned
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.ranking import lowest_first, top_k_per_key
from tarmac.session import cut_lineage

BATCH = ["stream_name", "counter", "batch_id"]
COUNTER_KEY = ["counter", "origin", "dest", "carrier"]
DELTA_COLUMNS = ["stream_name", "batch_id", "counter", "origin", "dest", "carrier",
                 "delay_sum", "total", "written_at"]

# Ranked views of the three counters: (counter, group keys, ranked item,
# name of the delay sum, name of the mean).
COUNTER_RANKINGS = {
    "origin_carrier": (["origin"], "carrier", "depdelay", "depdelayavg"),
    "origin_dest": (["origin"], "dest", "depdelay", "depdelayavg"),
    "route_carrier": (["origin", "dest"], "carrier", "arrdelay", "arrdelayavg"),
}


def valid_deltas(deltas: DataFrame) -> DataFrame:
    """Rows of each batch's latest write, identical rows once.

    The window and the de-duplication share one shuffle: hash partitioning on
    the batch columns already groups identical rows together.
    """
    latest = F.max("written_at").over(Window.partitionBy(*BATCH))
    current = (deltas.select(*DELTA_COLUMNS).withColumn("_latest", latest)
               .where(F.col("written_at") == F.col("_latest")).drop("_latest"))
    return current.distinct()


def merge_totals(deltas: DataFrame) -> DataFrame:
    """Final ``delay_sum`` and ``total`` per counter key over all streams and
    batches; null ``dest`` or ``carrier`` group together."""
    return (valid_deltas(deltas).groupBy(*COUNTER_KEY)
            .agg(F.sum("delay_sum").cast("long").alias("delay_sum"),
                 F.sum("total").cast("long").alias("total")))


def counter_averages(merged: DataFrame) -> DataFrame:
    """Merged totals with ``delayavg = delay_sum / total`` (null if total 0)."""
    return merged.withColumn(
        "delayavg", F.try_divide(F.col("delay_sum").cast("double"),
                                 F.col("total").cast("double")))


def counter_ranking(merged: DataFrame, counter: str, k: int = 10) -> DataFrame:
    """Per group of ``counter``, the ``k`` items with the lowest mean delay."""
    keys, item, sum_name, mean_name = COUNTER_RANKINGS[counter]
    rows = merged.where(F.col("counter") == counter).select(
        *keys, item, F.col("delay_sum").alias(sum_name), "total",
        F.try_divide(F.col("delay_sum").cast("double"),
                     F.col("total").cast("double")).alias(mean_name))
    return top_k_per_key(rows, keys, lowest_first(mean_name, item), k)


# ----------------------------------------------------------------- compaction
#
# The state is a versioned table (see :mod:`tarmac.versioned`) with these parts:
#   totals    compact totals per counter key (plus contributing rows)
#   ledger    one row per folded batch: its write time and fingerprint
#   progress  the last folded batch per stream
#   folded    the delta rows that this version folded; those of all versions
#             together tell what a batch contributed, should it be written again

TOTALS_COLUMNS = [*COUNTER_KEY, "delay_sum", "total", "n_rows"]
LEDGER_COLUMNS = [*BATCH, "written_at", "n_rows", "sum_delay", "sum_total"]


def current_version(spark, state_dir: str) -> int | None:
    latest = versioned.current(spark, state_dir)
    return latest.number if latest.parts else None


def compacted_totals(spark, state_dir: str) -> DataFrame | None:
    """The compact totals of the latest committed version (None if none)."""
    return versioned.read(spark, state_dir, "totals")


def folding_progress(spark, state_dir: str) -> DataFrame | None:
    """Per stream, the last batch folded into the compact totals."""
    return versioned.read(spark, state_dir, "progress")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(*COUNTER_KEY,
                       (F.col("delay_sum") * sign).alias("delay_sum"),
                       (F.col("total") * sign).alias("total"),
                       F.lit(sign).cast("long").alias("n_rows"))


def _sum_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*COUNTER_KEY)
            .agg(F.sum("delay_sum").cast("long").alias("delay_sum"),
                 F.sum("total").cast("long").alias("total"),
                 F.sum("n_rows").cast("long").alias("n_rows"))
            .where(F.col("n_rows") > 0))


def _fingerprints(valid: DataFrame) -> DataFrame:
    """One row per batch (:data:`LEDGER_COLUMNS`)."""
    return valid.groupBy(*BATCH).agg(
        F.max("written_at").alias("written_at"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("delay_sum").cast("long").alias("sum_delay"),
        F.sum("total").cast("long").alias("sum_total"))


def compact_counters(deltas: DataFrame, state_dir: str) -> int:
    """Fold counter deltas into the compact totals under ``state_dir``.

    ``deltas`` may be all that were ever written or only those since the last
    run: what was folded stays counted when its deltas are gone.  Batches already
    folded with the same write are skipped; a batch written again later replaces
    its earlier contribution, and an older write that turns up late changes
    nothing.  A run that finds nothing new writes nothing, and one that another run
    overtakes starts again from that run's totals.  Returns the committed version.
    """
    return versioned.until_committed(lambda: _compact_once(deltas, state_dir))


def _compact_once(deltas: DataFrame, state_dir: str) -> int:
    spark = deltas.sparkSession
    base = versioned.current(spark, state_dir)
    incoming = valid_deltas(deltas)
    if not base.parts:
        folded = cut_lineage(incoming)
        totals, ledger = _sum_totals(_contributions(folded, 1)), _fingerprints(folded)
    else:
        known = versioned.read(spark, state_dir, "ledger", base)
        newest = known.select(*BATCH, F.col("written_at").alias("_folded_at"))
        changed = cut_lineage(
            _fingerprints(incoming).join(known, LEDGER_COLUMNS, "left_anti").join(newest, BATCH, "left")
            .where(F.col("_folded_at").isNull() | (F.col("written_at") >= F.col("_folded_at")))
            .select(*BATCH, F.col("_folded_at").isNotNull().alias("_again")))
        if changed.isEmpty():
            return base.number
        batches = broadcast_if_small(changed.select(*BATCH))
        # What was folded is read again only for batches that were written again.
        again = changed.where("_again").select(*BATCH)
        before = (incoming.limit(0) if again.isEmpty() else valid_deltas(
            versioned.read(spark, state_dir, "folded", base).join(broadcast_if_small(again), BATCH, "left_semi")))
        # Rows of one write may arrive in parts, so earlier rows of the same write stay.
        folded = cut_lineage(valid_deltas(before.unionByName(
            incoming.join(batches, BATCH, "left_semi"))))
        ledger = known.join(batches, BATCH, "left_anti").unionByName(_fingerprints(folded))
        totals = _sum_totals(versioned.read(spark, state_dir, "totals", base).select(*TOTALS_COLUMNS)
                             .unionByName(_contributions(folded, 1))
                             .unionByName(_contributions(before, -1)))
    progress = ledger.groupBy("stream_name").agg(
        F.max("batch_id").alias("last_batch_id"), F.max("written_at").alias("last_written_at"))
    # In key order, so that a lookup skips the files and row groups of other keys.
    in_order = totals.repartitionByRange(*COUNTER_KEY).sortWithinPartitions(*COUNTER_KEY)
    return versioned.commit(spark, state_dir, {"totals": in_order, "ledger": ledger, "progress": progress},
                            after=base, add={"folded": folded})
