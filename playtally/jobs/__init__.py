"""Batch jobs that publish tables and files.

Each job writes under its `target` and returns the published data. Without a target, it does a
trial run in a new directory under `spark.checkpoint.dir`. The source warehouse is never modified.
"""
