"""Keeping the result tables up to date from streams of log lines and status reports.

Every job reads its input with Structured Streaming, records progress in a
checkpoint folder and writes through a sink that is exactly-once across
restarts: either Spark's file sink (its commit log ignores partial output)
or ``foreachBatch`` writing each micro-batch to its own folder, which a
replayed batch simply overwrites.
"""
