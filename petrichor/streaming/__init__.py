"""Structured Streaming jobs that keep tables current as rows arrive.

Each job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once file sink or an
idempotent ``foreachBatch``. Results depend only on the set of rows received,
so a stop and a restart from the checkpoint gives the same final table as one
uninterrupted run.
"""
