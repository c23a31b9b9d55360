"""Structured Streaming jobs that keep warehouse tables up to date.

A ledger must not drop late data, which rules out watermarks, and without a watermark Spark's state
store would grow unbounded. The queries are therefore stateless and keep their state in the warehouse
tables. Each micro-batch is written idempotently, and Spark replays interrupted batches from the
checkpoint, which together give exactly-once semantics.
"""
