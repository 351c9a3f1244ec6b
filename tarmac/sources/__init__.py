"""Readers for the feed, stored tables and exported files."""

from tarmac.sources.feed import (
    feed_from_kafka,
    read_feed,
    read_feed_stream,
    read_kafka_feed_stream,
    read_text_lines,
)
from tarmac.sources.tables import read_table

__all__ = [
    "feed_from_kafka",
    "read_feed",
    "read_feed_stream",
    "read_kafka_feed_stream",
    "read_table",
    "read_text_lines",
]
