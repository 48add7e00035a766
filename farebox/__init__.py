"""farebox: taxi-trip analytics on Spark, for tables and live streams alike.

The library reads trip CSV files and JSON trip messages, turns them into typed
trips with ride durations and readable vendor, rate and payment labels, and
computes ride counts, distributions and event-time window counts. Every step is
a plain DataFrame function, so the same code runs on a batch table and on a
Structured Streaming query.
"""

__version__ = "0.1.0"
