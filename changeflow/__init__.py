"""changeflow: a Spark-native analytics engine for page-change events.

Raw broker records are validated and landed in a Bronze table, non-bot changes are
flattened into Silver, and mergeable Gold partial aggregates answer which pages change
most, which hosts are busiest, what happens per namespace and how traffic moves per
minute.  The same DataFrame operators run in batch jobs and under Structured Streaming.
"""

__version__ = "0.1.0"
