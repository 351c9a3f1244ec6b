"""The flight feed: a table or stream of ``(feed_partition, msg_offset,
received_at, msg_key, value)`` messages.

A message is named by ``(feed_partition, msg_offset)``; a row that repeats
that pair is a copy of the same message (for example read twice) and counts
once.  The producer key carries nothing the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of feed messages stored as Parquet."""
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in schemas.FEED.fields])


def read_feed_stream(spark: SparkSession, directory: str,
                     file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages from Parquet files landing in ``directory``.

    ``file_glob`` restricts the files picked up (``pathGlobFilter``);
    ``max_files_per_trigger`` bounds the size of a micro-batch, which is the
    back-pressure knob of a file source.
    """
    reader = spark.readStream.schema(schemas.FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def feed_from_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Map rows shaped like Spark's Kafka source onto the feed schema.

    Kafka's ``partition``/``offset`` name a message exactly as
    ``feed_partition``/``msg_offset`` do, and its ``timestamp`` is the
    receipt time.  The value is decoded as UTF-8 text.
    """
    return kafka_rows.select(
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_feed_stream(spark: SparkSession, bootstrap_servers: str,
                           topic: str, starting_offsets: str = "earliest",
                           max_offsets_per_trigger: int | None = None
                           ) -> DataFrame:
    """Subscribe to a Kafka topic and return the feed schema.

    Needs the ``spark-sql-kafka`` package on the classpath.  Offsets are
    tracked in the query checkpoint, so each query resumes on its own; no
    consumer group is shared between jobs.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return feed_from_kafka(reader.load())


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Flight lines from plain text files: one ``value`` row per line.

    Line feed, carriage return and CR-LF all end a line and are dropped.
    """
    return spark.read.text(path)
