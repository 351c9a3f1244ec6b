"""DataFrame-to-DataFrame operators.

Decoding, de-duplication and the totals work on batch and streaming
DataFrames alike; rankings, joins with windows and the loaders are batch
operators (streaming jobs apply them per micro-batch inside ``foreachBatch``).
"""
