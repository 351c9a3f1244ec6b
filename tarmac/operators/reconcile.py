"""Stored counters against totals recomputed from the flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.counters import COUNTER_KEY, COUNTER_RANKINGS


def recomputed_counters(flights: DataFrame) -> DataFrame:
    """``delay_sum`` and ``total`` of every counter key, from the flights.

    Flights are summed per route and carrier first; all three counters follow
    from those sums, so the flights are read and shuffled once.
    """
    sums = flights.groupBy("origin", "dest", "carrier").agg(
        F.sum("dep_delay").alias("depdelay"), F.sum("arr_delay").alias("arrdelay"),
        F.count("*").alias("total"))
    counters = []
    for counter, (keys, item, delay, _) in COUNTER_RANKINGS.items():
        used = {*keys, item}
        counters.append(F.struct(
            F.lit(counter).alias("counter"),
            *[(F.col(c) if c in used else F.lit(None).cast("string")).alias(c)
              for c in ("origin", "dest", "carrier")],
            F.col(delay).alias("delay_sum"), F.col("total").alias("total")))
    return (sums.select(F.inline(F.array(*counters))).groupBy(*COUNTER_KEY)
            .agg(F.sum("delay_sum").alias("delay_sum"), F.sum("total").alias("total")))


def counter_differences(flights: DataFrame, merged: DataFrame) -> DataFrame:
    """Keys that only the flights or only the stored counters have, or whose
    delay sum or flight count differs.

    Both sides are grouped by key instead of joined: nulls in a key then match
    each other, and one shuffle serves both.
    """
    stored = merged.where(F.col("counter").isin(list(COUNTER_RANKINGS)))
    columns = [*COUNTER_KEY, "delay_sum", "total"]
    both = (recomputed_counters(flights).select(*columns, F.lit(True).alias("in_feed"))
            .unionByName(stored.select(*columns, F.lit(False).alias("in_feed"))))
    feed, kept = F.col("in_feed"), ~F.col("in_feed")
    compared = both.groupBy(*COUNTER_KEY).agg(
        F.max(F.when(feed, F.col("delay_sum"))).alias("feed_delay"),
        F.max(F.when(feed, F.col("total"))).alias("feed_total"),
        F.max(F.when(kept, F.col("delay_sum"))).alias("stored_delay"),
        F.max(F.when(kept, F.col("total"))).alias("stored_total"),
        F.count("*").alias("_sides"))
    agree = (F.col("feed_delay").eqNullSafe(F.col("stored_delay"))
             & F.col("feed_total").eqNullSafe(F.col("stored_total")))
    missing = F.coalesce("feed_total", F.lit(0)) - F.coalesce("stored_total", F.lit(0))
    return (compared.where((F.col("_sides") < 2) | ~agree).drop("_sides")
            .withColumn("missing_flights", missing))
