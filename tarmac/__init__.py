"""tarmac: airline on-time analytics on Spark DataFrames and Structured Streaming.

The library turns a raw feed of comma-separated flight records into a typed
flight table, keeps delay totals and rankings current (in batch or as streams),
maintains restartable counter and snapshot tables, and answers two-leg trip
requests.  Every job is a DataFrame plan: Catalyst chooses the physical
strategy, and Python only describes the plan.
"""

__version__ = "0.1.0"
