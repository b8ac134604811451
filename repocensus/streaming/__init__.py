"""Streaming jobs that incrementally update a stored table as files arrive in an input table's directory.

Like the batch jobs, each takes ``(spark, data_dir, out_dir)`` and returns its table. A job processes the available
data and stops, or keeps running if given a ``Pace`` with an interval. When restarted with the same
``out_dir``, it resumes from its checkpoint. All writes are idempotent, so replaying a batch creates no duplicates.
"""
