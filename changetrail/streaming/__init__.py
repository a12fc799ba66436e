"""Streams that update results incrementally as files arrive.

Late rows must never be dropped, so no watermark is used. A stream keeps its state either in Spark's
RocksDB state store, where the cost of a batch is proportional to its size, or in its published
tables. Each batch is published exactly once, in a single commit.
"""
