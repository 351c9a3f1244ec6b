"""Rankings that allow for what a plain mean hides: few flights, and difficult routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import top_k_per_key
from tarmac.operators.totals import mean


def reliable_ranking(flights: DataFrame, keys: Sequence[str], item: str, measure: str, k: int = 10) -> DataFrame:
    """Per ``keys``, the ``k`` items with the lowest mean delay, each mean drawn towards
    that of all flights by how little its own flights say: ``total, delayavg, score, rank``.

    How much means differ between groups, and delays within them, is estimated from the
    flights of all groups.  A group of few flights says little where delays vary a lot.
    """
    groups = flights.groupBy(*keys, item).agg(
        F.count(F.lit(1)).alias("total"), F.sum(measure).cast("long").alias("_sum"),
        (F.var_pop(measure) * F.count(F.lit(1))).alias("_within")).withColumn("delayavg", mean("_sum", "total"))
    n, m = F.col("total").cast("double"), F.col("delayavg")
    # The mean of all is needed before the spread of the groups around it.
    sums = groups.agg(F.sum(n).alias("_n"), F.count(F.lit(1)).alias("_groups"), F.sum(F.col("_sum").cast("double")).alias("_all"),
                      F.sum("_within").alias("_inside"), F.sum(n * n).alias("_squares")).withColumn(
        "_mean", F.try_divide(F.col("_all"), F.col("_n")))
    apart = groups.crossJoin(F.broadcast(sums.select("_mean"))).agg(F.sum(n * (m - F.col("_mean")) ** 2).alias("_apart"))
    spread = sums.crossJoin(apart).withColumn("_w", F.try_divide(F.col("_inside"), F.col("_n") - F.col("_groups"))).withColumn(
        "_b", F.try_divide(F.col("_apart") - (F.col("_groups") - 1) * F.col("_w"), F.col("_n") - F.col("_squares") / F.col("_n")))
    between = F.when(F.col("_b") < 0, 0.0).otherwise(F.col("_b"))
    scored = groups.crossJoin(F.broadcast(spread.select("_mean", "_w", between.alias("_b")))).withColumn(
        "score", F.coalesce(F.try_divide(n * F.col("_b") * m + F.col("_w") * F.col("_mean"), n * F.col("_b") + F.col("_w")), m))
    return top_k_per_key(scored.select(*keys, item, "total", "delayavg", "score"), keys, [F.asc("score"), F.asc(item)], k)


def carrier_head_to_head(flights: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay beside its rivals' on the same routes: ``carrier,
    total, delayavg, rivalsavg``.  Routes that one carrier has to itself are left out."""
    own = flights.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_delay").cast("long").alias("delay"))
    route = Window.partitionBy("origin", "dest")
    rivals = own.select("carrier", "n", "delay", (F.sum("n").over(route) - F.col("n")).alias("others"),
                        (F.sum("delay").over(route) - F.col("delay")).alias("others_delay")).where("others > 0")
    return rivals.groupBy("carrier").agg(
        F.sum("n").alias("total"), (F.sum("delay").cast("double") / F.sum("n")).alias("delayavg"),
        (F.sum(F.col("n") * F.col("others_delay") / F.col("others")) / F.sum("n")).alias("rivalsavg"))
