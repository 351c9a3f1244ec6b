"""How late a flight may be, from small summaries that a stream stores per batch.

A summary is a KLL sketch of a key's delays.  Sketches of any batches merge into one of
all flights, so percentiles need neither the flights nor a pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.counters import COUNTER_KEY
from tarmac.sources.storage import read_written
from tarmac.streaming.jobs import COUNTERS, start_batches, stream_flights
from tarmac.streaming.sinks import write_batch_partition

SUMMARIES = "counter string, origin string, dest string, carrier string, total bigint, summary binary, batch_id bigint"
# Items that a sketch keeps; its ranks are then off by about 0.3 percentage points at most.
ACCURACY = 1000


def delay_summaries(flights: DataFrame) -> DataFrame:
    """For every key of the three delay counters, its flights and a sketch of their delays."""
    none = F.lit(None).cast("string")
    entries = flights.select(F.inline(F.array(*[
        F.struct(F.lit(counter).alias("counter"), F.col("origin"), (F.col("dest") if "dest" in keys else none).alias("dest"),
                 (F.col("carrier") if "carrier" in keys else none).alias("carrier"), F.col(measure).alias("delay"))
        for counter, (keys, measure, _, _) in COUNTERS.items()])))
    return entries.groupBy(*COUNTER_KEY).agg(
        F.count(F.lit(1)).alias("total"), F.kll_sketch_agg_bigint("delay", ACCURACY).alias("summary"))


def start_delay_summaries(feed_stream: DataFrame, summaries_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Store the delay summaries of each batch as the partition ``batch_id=N``; a batch that
    runs again replaces its own."""
    flights = stream_flights(feed_stream, ["origin", "dest", "carrier", "dep_delay", "arr_delay"])

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(delay_summaries(batch), summaries_dir, batch_id)

    return start_batches(flights, checkpoint, "append", store, trigger)


def delay_percentiles(spark: SparkSession, summaries_dir: str, percents: tuple[int, ...] = (50, 90, 95)) -> DataFrame:
    """Per counter key, its flights and percentiles ``p50``, ``p90``, ... of their delays."""
    merged = read_written(spark, summaries_dir, SUMMARIES).groupBy(*COUNTER_KEY).agg(
        F.sum("total").alias("total"), F.kll_merge_agg_bigint("summary", ACCURACY).alias("summary"))
    return merged.select(*COUNTER_KEY, "total", *[
        F.kll_sketch_get_quantile_bigint("summary", F.lit(p / 100)).alias(f"p{p}") for p in percents])
