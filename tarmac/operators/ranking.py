"""Top-k rankings.

Ranks are dense row numbers 1..k.  Ties on the measure are broken by the
item's code in code-point order (Spark compares strings by their UTF-8
bytes, which orders them by code point), so a ranking never depends on how
the data was partitioned.

``row_number() <= k`` lets Catalyst insert a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = DEFAULT_K,
          rank_name: str = "rank") -> DataFrame:
    """Global ranking by ``order``; keep ranks ``1..k`` (all when k is None)."""
    ranked = df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(rank_name) <= k)


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  k: int | None = DEFAULT_K, rank_name: str = "rank") -> DataFrame:
    """Ranking within each group of ``keys``; keep ranks ``1..k``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(window))
    return ranked if k is None else ranked.where(F.col(rank_name) <= k)


def lowest_first(measure: str, item: str) -> list[Column]:
    """Ascending measure, then ascending item code."""
    return [F.col(measure).asc(), F.col(item).asc()]


def highest_first(measure: str, item: str) -> list[Column]:
    """Descending measure, then ascending item code."""
    return [F.col(measure).desc(), F.col(item).asc()]
