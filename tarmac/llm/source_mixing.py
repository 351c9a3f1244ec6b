"""Mixing sources by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural shares, 0 makes all sources equal.  The
exponent is found by repeatedly narrowing an interval until the mixture has the
wanted entropy, or until no source is repeated more often than allowed.

The weights are then realised within a token budget.  Every source is laid out
in one random order, repeated as often as its weight asks; the last repetition
stops where the source's tokens are used up.  The mixture is cut into blocks;
each source is spread evenly over them and each block is shuffled, so any run
of blocks holds the wanted mixture and copies of a document lie far apart.

Only per-source and per-slice totals are shuffled; a source that holds most of
the rows is never gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import cut_lineage, read, set_aside

# A document's random place in its source's order is a 48-bit number, cut into
# slices of equal width to find where a budget ends.
PLACES = 1 << 48
SLICES = 1 << 12


def count_words(text: F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _measures(totals: DataFrame, exponents: list[float], budget: float) -> list[tuple[float, float]]:
    """For each exponent: the mixture's entropy (nats) and its highest repetition."""
    log_share = F.log("share")
    sums = []
    for i, a in enumerate(exponents):
        weight = F.pow("share", F.lit(a))
        sums += [F.sum(weight).alias(f"z{i}"), F.sum(weight * log_share).alias(f"l{i}"),
                 F.max(weight / F.col("tokens")).alias(f"m{i}")]
    row = totals.agg(*sums).first()
    return [(math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"],
             budget * row[f"m{i}"] / row[f"z{i}"]) for i, a in enumerate(exponents)]


def find_exponent(totals: DataFrame, budget: float, n_sources: int,
                  entropy_share: float | None, max_repeats: float | None) -> float:
    """The largest exponent in [0, 1] whose mixture has ``entropy_share`` of the
    highest possible entropy, raised where needed so that no source is read more
    than ``max_repeats`` times (1, the natural shares, if none is low enough).

    ``totals`` has a row (tokens, share) per source with tokens.  Entropy and
    repetition both fall as the exponent rises, so each interval is narrowed by
    testing evenly spaced points within it in one aggregate.
    """
    def narrow(holds) -> tuple[float, float]:
        low, high = 0.0, 1.0  # holds(low), not holds(high)
        for _ in range(8):
            points = [low + (high - low) * k / 16 for k in range(1, 16)]
            found = [holds(m) for m in _measures(totals, points, budget)]
            n = sum(found)
            low, high = ([low] + points)[n], (points + [high])[n]
        return low, high

    exponent = 1.0
    (flat_entropy, flat_repeats), (entropy, repeats) = _measures(totals, [0.0, 1.0], budget)
    if entropy_share is not None:
        wanted = entropy_share * math.log(n_sources)
        if entropy < wanted <= flat_entropy:
            exponent = narrow(lambda m: m[0] >= wanted)[0]
        elif entropy < wanted:
            exponent = 0.0
    elif max_repeats is not None:
        exponent = 0.0
    if max_repeats is not None and repeats <= max_repeats < flat_repeats:
        exponent = max(exponent, narrow(lambda m: m[1] > max_repeats)[1])
    elif max_repeats is not None and repeats > max_repeats:
        exponent = 1.0
    return exponent


def mix_sources(docs: DataFrame, entropy_share: float | None = 0.95,
                max_repeats: float | None = 4.0, budget: int | None = None,
                block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mixture reads them.

    Adds ``copy`` (1 for the first reading), ``block`` and ``place`` (the order
    within the block, from 1).  ``budget`` is in words and defaults to those of
    ``docs``.  Rows without a word are not part of a mixture; rows without a
    source form one source; rows with equal id and text stand side by side in
    their source's order.  An empty table gives no rows.  The three added
    columns replace columns of the same names.
    """
    hidden, own = set_aside(docs)
    text_hash = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    numbered = docs.select(
        *hidden, F.coalesce(F.col("source"), F.lit("")).alias("_source"),
        count_words(F.col("text")).alias("_tokens"),
        F.pmod(text_hash, F.lit(PLACES)).alias("_at")).filter("_tokens > 0")

    slice_ = F.floor(F.col("_at") / (PLACES // SLICES))
    slices = cut_lineage(numbered.groupBy("_source", slice_.alias("slice"))
                         .agg(F.sum("_tokens").alias("tokens")))
    totals = slices.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    whole = totals.agg(F.sum("tokens"), F.count("*")).first()
    all_tokens, n_sources = whole[0] or 0, whole[1]
    budget = budget or all_tokens
    shares = cut_lineage(totals.withColumn("share", F.col("tokens") / F.lit(max(all_tokens, 1))))
    exponent = find_exponent(shares, budget, n_sources, entropy_share, max_repeats) if all_tokens else 1.0
    norm = (shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0)

    # repeats: how often the source is read, the last time in part.
    plan = shares.select(
        "_source", (F.pow("share", F.lit(exponent)) / norm * budget / F.col("tokens")).alias("repeats"),
        (F.floor("repeats")).alias("full"),
        ((F.col("repeats") - F.col("full")) * F.col("tokens")).alias("rest"))

    # The slice in which the last, partial reading ends, and the place in it.
    by_slice = Window.partitionBy("_source").orderBy("slice")
    ends = (slices.withColumn("upto", F.sum("tokens").over(by_slice)).join(plan, "_source")
            .filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")))
            .select("_source", "slice", "repeats", "full",
                    (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    by_place = Window.partitionBy("_source").orderBy("_at")
    last = (numbered.select("_source", "_at", "_tokens", slice_.alias("slice"))
            .join(ends.select("_source", "slice", "left"), ["_source", "slice"])
            .withColumn("upto", F.sum("_tokens").over(by_place))
            .filter(F.col("upto") <= F.col("left"))
            .groupBy("_source").agg(F.max("_at").alias("last_at")))
    plan = cut_lineage(ends.join(last, "_source", "left").select(
        "_source", "repeats", "full",
        F.coalesce("last_at", F.col("slice") * (PLACES // SLICES) - 1).alias("last_at")))

    n_blocks = max(1, math.ceil(budget / block_tokens))
    copies = F.col("full") + (F.col("_at") <= F.col("last_at")).cast("int")
    along = (F.col("copy") - 1 + F.col("_at") / PLACES) / F.greatest("repeats", F.lit(1e-12))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("_at", "copy", F.lit(seed + 1)), own["doc_id"])
    return (numbered.join(plan, "_source")
            .withColumn("copies", copies.cast("int")).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("block", F.least(F.floor(along * n_blocks), F.lit(n_blocks - 1)).cast("bigint"))
            .withColumn("place", F.row_number().over(shuffled))
            .select(*[column for name, column in own.items() if name not in ("copy", "block", "place")], "copy", "block", "place"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The training order of all documents: doc_id, source, copy, block, place."""
    docs = read(spark, tables, "documents")
    return mix_sources(docs).select("doc_id", "source", "copy", "block", "place")
