"""Structured Streaming jobs that update tables as new files arrive.

Lines can arrive weeks late and must not be dropped, so no job uses a watermark. Per-order state
is therefore kept in date-partitioned tables rather than an unbounded state store, and each
micro-batch reads only the affected partitions. All micro-batches are idempotent.
"""
