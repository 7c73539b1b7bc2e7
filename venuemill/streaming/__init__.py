"""Structured Streaming versions of the jobs, which process a source table incrementally.

Each is called as ``job(spark, source, target, pace=...)``. Its checkpoint is stored in the target folder and each
micro-batch is published under its own label, so restarting a job neither loses nor duplicates rows.
"""
