"""Batch jobs that read tables from a source directory, publish tables to a target directory and report counts.

Every job is called as ``job(spark, source, target)`` and returns a ``JobResult``. Without a target it runs in place.
"""
