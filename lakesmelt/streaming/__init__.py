"""Incremental jobs built on Structured Streaming.

Each job processes the data that arrived since its last run, checkpoints its progress and stops, so it can be
scheduled at any interval. No job uses a watermark, so late data is never dropped. Spark's state store only holds
aggregates per period or per table; state that grows with the input row count is kept in partitioned tables.
"""
