"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write
tables or reports accept an ``out_dir``, which defaults to a new shared directory.
"""
