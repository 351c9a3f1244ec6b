"""Structured Streaming jobs over the flight feed.

Every job de-duplicates messages by ``(feed_partition, msg_offset)`` with
streaming state, keeps one checkpoint per query, and writes through
``foreachBatch`` sinks that are idempotent per batch id: a retried or
replayed batch replaces its own output instead of adding to it.  No job sets
a watermark, so late rows always count.
"""
